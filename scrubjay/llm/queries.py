"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm import (
    chat,
    decontamination,
    filter_audit,
    language,
    lm_score,
    near_duplicates,
    packing,
    periodic_runs,
    repeated_spans,
    secret_scan,
    toxicity,
    vector_graph,
    warc,
)
from scrubjay.sources.storage import job_dir, new_folder


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds


def _vocabulary(name: str) -> bytes:
    """A vocabulary file of the folder that the TOKENIZER_DIR setting names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens() -> Column:
    """Tokens of a document's text under a public multilingual vocabulary."""
    return packing.token_count(F.col("text"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def secret_ledger(spark: SparkSession, sf_dir: str) -> str:
    """The folder that remembers which texts of a corpus were scanned for secrets."""
    return job_dir(spark, "secret_ledger", sf_dir)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return vector_graph.nearest(_read(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three general kinds, and
    the spans of all kinds."""
    found = secret_scan.find_secrets(_read(spark, sf_dir, "documents"),
                                     secret_ledger(spark, sf_dir), keep=("doc_id",))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))
    return found.select(
        "row.doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likeliest language of every document, and whether it has one."""
    found = language.identify(_read(spark, sf_dir, "documents"), keep=("doc_id",))
    return found.select("row.doc_id", "language", "confidence",
                        (F.col("language") != language.UNKNOWN).alias("accepted"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likeliest language of every web page, from its text, the language that its markup
    declares, its host and the suffix of its address."""
    pages = language.page_evidence(_read(spark, sf_dir, "pages"))
    found = language.identify(pages, keep=("page_id", "lang"))
    return found.select("row.page_id", F.col("row.lang").alias("declared"), "language", "confidence")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its best place there."""
    found = decontamination.benchmark_matches(F.col("text"), _read(spark, sf_dir, "benchmark"))
    return (_read(spark, sf_dir, "documents").select("doc_id", F.explode(found).alias("match"))
            .select("doc_id", "match.*"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's token sequences in training batches."""
    return packing.pack(_read(spark, sf_dir, "documents"), document_tokens())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _read(spark, sf_dir, "documents"), _fold("doc_id", 4) == 2
    labels = _read(spark, sf_dir, "labels").filter(~held_out)
    scored = docs.select("doc_id", toxicity.score_toxicity(docs, labels).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives: how it is stored and what its
    payload is."""
    archives = warc.write_archives(_read(spark, sf_dir, "pages"), new_folder(spark, "warc"))
    return warc.read_archives(archives, with_payload=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every chat with its roles repaired, rendered for training."""
    return chat.format_chats(_read(spark, sf_dir, "conversations"))


def document_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    held_out = _fold("doc_id", 7) == 2
    scores = lm_score.score_documents(_read(spark, sf_dir, "documents"), ~held_out,
                                      _vocabulary("piece_bpe_32k.model"))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order."""
    return filter_audit.audit_text_filters(_read(spark, sf_dir, "documents"),
                                           _read(spark, sf_dir, "labels"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words without the passages that earlier documents hold, as a digest."""
    kept = repeated_spans.remove_repeated(_read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs in the texts of ``docs``: their number, the longest one, and digests of all
    of them and of the text with every run cut to its first period."""
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    listed = F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    length = -F.col("longest.length")
    return (found.select("doc_id", F.size(runs).cast("bigint").alias("n_runs"),
                         longest.alias("longest"),
                         F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                         F.sha2("found.kept", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                    F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
