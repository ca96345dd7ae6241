"""Batches of similar length with little padding.

Documents are cut into sequences of at most ``max_length`` tokens. One histogram of
all lengths, which has no more entries than that, decides the bucket boundaries: a
dynamic program finds those with the least padding in total. Within a bucket,
sequences are numbered in a fixed random order and fill batches up to a token
budget, so every batch but a bucket's last is full. The numbering is shared out over
tasks, however many sequences a bucket has.

Defined results: every document ends with one end mark, so an empty or NULL text
is a sequence of length 1; repeated rows are packed as often as they occur; an
empty table gives no batch.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrubjay.sources.storage import scratch_table

#: How the byte-pair vocabulary's texts are split before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space as ``SPLIT`` knows it, in runs that its look-ahead takes too much memory for.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: Sequences of a bucket that one task numbers.
SHARE = 100_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("packing", pat_str=split, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def count_tokens(text: str, ranks: bytes) -> int:
    """Tokens of one text. Long runs of white space are taken out first: all of a run but its
    last character, which can belong to the next word, is always one piece."""
    encode, total, at = _encoding(ranks, SPLIT).encode_ordinary, 0, 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encode(text[at:run.start()]))
        total += len(_encoding(ranks, r"[\s\S]+").encode_ordinary(text[run.start():end]))
        at = end
    return total + len(encode(text[at:] if at else text))


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of whole texts under a vocabulary file's content."""
    @pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([count_tokens(t or "", ranks) for t in batch], dtype="int64")

    return count(text)


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper bounds that pad ``lengths`` (ascending, each with its
    count) least in total."""
    size = len(lengths)
    if size <= buckets:
        return [int(n) for n in lengths]
    lengths = lengths.astype(np.float64)
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    # padding[j]: least padding of the first j lengths with the buckets so far
    padding = np.concatenate([[0], np.full(size, np.inf)])
    chosen = []
    for _ in range(buckets):
        best, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=np.int64)
        for j in range(1, size + 1):
            cost = padding[:j] + lengths[j - 1] * (below[j] - below[:j]) - (tokens[j] - tokens[:j])
            cut[j] = np.argmin(cost)
            best[j] = cost[cut[j]]
        padding = best
        chosen.append(cut)
    bounds, end = [], size
    for cut in reversed(chosen):
        bounds.append(int(lengths[end - 1]))
        end = cut[end]
        if end == 0:
            break
    return bounds[::-1]


def pack(docs: DataFrame, n_tokens: Column, doc_id: str = "doc_id", max_length: int = 4096,
         buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """A row per sequence: ``doc_id``, ``part`` of the document, its ``first_token`` and
    ``length``, the ``padded_length`` of its bucket, and its ``slot`` in that bucket's
    ``batch``. A batch holds at most ``batch_tokens`` tokens, padding included."""
    counted = scratch_table(docs.select(F.col(doc_id).alias("doc_id"),
                                        (n_tokens + 1).alias("tokens")))
    parts = counted.select("doc_id", "tokens", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("tokens") - 1) / max_length))).alias("part"))
    parts = parts.select("doc_id", "part", (F.col("part") * max_length).alias("first_token"),
                         F.least(F.lit(max_length), F.col("tokens") - F.col("part") * max_length)
                         .cast("int").alias("length"))
    histogram = parts.groupBy("length").count().toPandas().sort_values("length")
    lengths, counts = histogram["length"].to_numpy(), histogram["count"].to_numpy()
    bounds = bucket_boundaries(lengths, counts, buckets) or [max_length]

    padded, shares = F.lit(bounds[-1]), F.lit(1)
    for bound, lower in zip(bounds[::-1], [*bounds[-2::-1], 0]):
        rows = int(counts[(lengths > lower) & (lengths <= bound)].sum())
        padded = F.when(F.col("length") <= bound, bound).otherwise(padded)
        shares = F.when(F.col("padded_length") == bound, rows // SHARE + 1).otherwise(shares)
    order = F.xxhash64("doc_id", "part")
    shared = parts.withColumn("padded_length", padded).withColumn("share", F.pmod(order, shares))
    earlier = Window.partitionBy("padded_length").orderBy("share").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (shared.groupBy("padded_length", "share").agg(F.count(F.lit(1)).alias("rows"))
               .select("padded_length", "share",
                       F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("padded_length", "share").orderBy(order, "doc_id", "part")
    place = F.col("offset") + F.col("number") - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return (shared.withColumn("number", F.row_number().over(within))
            .join(offsets, ["padded_length", "share"])
            .select("doc_id", "part", "first_token", "length", "padded_length",
                    F.floor(place / fits).alias("batch"), (place % fits).alias("slot")))
