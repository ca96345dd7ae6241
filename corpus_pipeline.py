"""From raw documents to training batches.

Each stage takes what the one before it kept, is written to the shared work folder
and read again, so a lost machine repeats one stage at most. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm import decontamination, language, near_duplicates, packing, queries, secret_scan
from scrubjay.sources.storage import scratch_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return (language.identify(docs).filter(F.col("language") != language.UNKNOWN)
            .select("row.*").select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Items of a few words, which any text may
    hold by chance, drop none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(F.col("text"), benchmark)
    return (docs.select(F.struct("*").alias("row"), found.alias("found"))
            .filter(~F.exists("found", lambda m: m["n_words"] >= decontamination.SHINGLE))
            .select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = secret_scan.find_secrets(docs, queries.secret_ledger(spark, sf_dir))
    clean = secret_scan.redacted(F.col("row.text"), F.col("spans"))
    changed = {"text": clean, "n_chars": F.when(F.size("spans") > 0, F.length(clean))
               .otherwise(F.col("row.n_chars")).cast("bigint")}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's token sequences in training batches."""
    return packing.pack(docs, queries.document_tokens())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
