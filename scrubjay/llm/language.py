"""Language of documents from several kinds of evidence, weighed by Bayes' rule.

- Text: how likely its letter triples are in each language, learned from the
  documents whose markup declares one.
- Declared language: how often each declaration goes with each language of the text.
- Address: how the languages are spread over the document's host. Hosts with few
  documents lean on their address suffix, and suffixes on the whole corpus.

The counts behind the last two come from grouped aggregation over all documents.
A further outcome, ``und``, stands for text that fits no language better than random
letters; a document that ends up there is rejected.

Defined results: NULL and empty texts have no letters and are ``und``; a NULL host
or declaration is no evidence; repeated rows count as often as they occur; without
any declared language everything is ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrubjay.llm.letters import BLANK, letter_codes, slots
from scrubjay.sources.storage import scratch_table

UNKNOWN = "und"
BITS = 15
#: Triples overlap and repeat, so a text speaks with the weight of this many at most.
WEIGHT = 50
#: Documents that a host or suffix needs for its own count to weigh as much as the
#: level above.
LEAN = 20


def declared_code(lang: Column) -> Column:
    """Two-letter code of a declared language such as ``pt-BR``; NULL for anything else."""
    code = F.regexp_extract(F.lower(F.trim(lang)), r"^([a-z]{2})([-_].*)?$", 1)
    return F.when(code != "", code)


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, ``text``, ``lang`` and ``source`` of raw pages: tags taken out, the
    language declared in the markup, and the host."""
    inner = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return pages.select(
        "page_id", inner.alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([A-Za-z_-]+)""", 1).alias("lang"),
        F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("source"))


def _triples(text: str | None) -> np.ndarray:
    codes = letter_codes(text)
    lone = codes[1:-1] == BLANK
    found = slots(codes, 3, BITS)
    # runs of blanks and marks say nothing
    return found[~(lone & ((codes[:-2] == BLANK) | (codes[2:] == BLANK)))]


def learn(docs: DataFrame, text: str, lang: Column) -> tuple[list[str], np.ndarray]:
    """Languages, and log10 probability of each letter triple's slot in each. The result is
    bounded by the two-letter codes and the slots, whatever the corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, code in zip(batch["text"], batch["lang"]):
                found = _triples(value)
                mine = total.setdefault(code, np.zeros(1 << BITS, dtype=np.int64))
                np.add.at(mine, found, 1)
        for code, mine in total.items():
            used = np.nonzero(mine)[0]
            yield pd.DataFrame({"lang": code, "slot": used, "count": mine[used]})

    counts = (docs.select(F.col(text).alias("text"), lang.alias("lang"))
              .filter(F.col("lang").isNotNull())
              .mapInPandas(count, "lang string, slot int, count bigint")
              .groupBy("lang", "slot").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(languages)), 0.5)
    table[counts["slot"], counts["lang"].map({c: i for i, c in enumerate(languages)})] += \
        counts["count"]
    return languages, np.log10(table / table.sum(axis=0)).astype(np.float32)


def text_evidence(text: Column, table: np.ndarray) -> Column:
    """log10 likelihood of the text in each language, then under random letters."""
    @pandas_udf("array<double>")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = []
            for value in batch:
                found = _triples(value)
                if len(found):
                    mean = np.append(table[found].mean(axis=0, dtype=np.float64),
                                     -BITS * math.log10(2))
                    rows.append(mean * min(len(found), WEIGHT))
                else:
                    rows.append(np.append(np.full(table.shape[1], -99.0), 0.0))
            yield pd.Series(rows, dtype="object")

    return weigh.asNondeterministic()(text)


def _winner(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def identify(docs: DataFrame, text: str = "text", lang: str = "lang", host: str = "source",
             keep: tuple[str, ...] | None = None) -> DataFrame:
    """``(row, language, confidence)`` for every row of ``docs``: its columns (or those in
    ``keep``), the likeliest language, and that outcome's probability."""
    declared = F.coalesce(declared_code(F.col(lang)), F.lit(""))
    languages, table = learn(docs, text, declared_code(F.col(lang)))
    outcomes = [*languages, UNKNOWN]
    suffix = F.coalesce(F.regexp_extract("host", r"\.([A-Za-z]+)$", 1), F.lit(""))
    site = F.coalesce(F.col(host), F.lit(""))

    tallies = scratch_table(
        docs.select(site.alias("host"), declared.alias("declared"),
                    text_evidence(F.col(text), table).alias("text"))
        .groupBy("host", "declared", _winner(F.col("text")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("docs"))
        .select(suffix.alias("suffix"), "*"))
    per_outcome = [F.sum(F.when(F.col("outcome") == i, F.col("docs")).otherwise(0))
                   for i in range(len(outcomes))]
    total = [n or 0 for n in tallies.agg(*per_outcome).first()]
    corpus = [(n + 1) / (sum(total) + len(outcomes)) for n in total]

    def spread(level: str, above: Column) -> Column:
        """Shares of the outcomes at a level, leaning on those of the level above."""
        return F.transform(F.arrays_zip(F.col(level).alias("n"), above.alias("p")), lambda o: (
            o["n"] + LEAN * o["p"]) / (F.aggregate(level, F.lit(0).cast("bigint"),
                                                   lambda a, n: a + n) + LEAN))

    whole = F.array(*[F.lit(p) for p in corpus])
    suffixes = (tallies.groupBy("suffix").agg(F.array(*per_outcome).alias("n_suffix"))
                .withColumn("suffix_share", F.when(F.col("suffix") != "",
                                                   spread("n_suffix", whole)).otherwise(whole)))
    # written, so that Spark knows how large the host table is before it joins
    hosts = scratch_table(
        tallies.groupBy("suffix", "host").agg(F.array(*per_outcome).alias("n_host"))
        .join(suffixes, "suffix")
        .select("host", F.when(F.col("host") != "", spread("n_host", F.col("suffix_share")))
                .otherwise(whole).alias("prior")))

    # probability of a declaration given the language of the text, at most 26 * 26 rows
    said = scratch_table(
        tallies.groupBy("declared").agg(F.array(*per_outcome).alias("n"))
        .select("declared", F.when(F.col("declared") != "", F.array(*[
            (F.col("n")[i] + 1) / (n + len(outcomes)) for i, n in enumerate(total)]))
            .otherwise(F.array(*[F.lit(1.0)] * len(outcomes))).alias("said")))

    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), site.alias("host"),
                       declared.alias("declared"),
                       text_evidence(F.col(text), table).alias("text"))
    score = F.transform(F.arrays_zip("text", "prior", "said"), lambda o: (
        o["text"] + F.log10(o["prior"]) + F.log10(o["said"])))
    likelihood = F.aggregate("score", F.lit(0.0), lambda a, s: (
        a + F.pow(F.lit(10.0), s - F.array_max("score"))))
    return (rows.join(hosts, "host").join(F.broadcast(said), "declared")
            .select("row", score.alias("score"))
            .select("row", F.array(*map(F.lit, outcomes))[_winner(F.col("score"))]
                    .alias("language"), (1 / likelihood).alias("confidence")))
