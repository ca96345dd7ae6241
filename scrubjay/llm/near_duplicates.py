"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint: the majority of its word shingles' hash
bits. Two fingerprints are linked when few bits differ. To find every such pair
without comparing all, each fingerprint is filed in 2^(radius+1)-1 tables, under
the bits that the table's mask keeps. The masks are the words of a linear code,
built so that any ``radius`` bits are all dropped by one mask at least: a pair
within the radius always meets in some table.

Copies share one fingerprint, which is filed once. Inside a bucket a search from
neighbour to neighbour reports the links that hold the bucket's groups together,
never all pairs. A bucket over ``DIRECT`` fingerprints is filed again by the bits
that its mask dropped, which leaves at most 2^15 possible fingerprints together.

Defined results: NULL and empty texts have no shingle and the fingerprint zero,
which links like any other; a text with fewer words than a shingle is one
shingle; repeated rows fall into one group; rows without an id get a group by
their text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrubjay.operators.graph import link_components
from scrubjay.sources.storage import scratch_table

BITS = 64
SEED = 42
#: Fingerprints of a bucket that are compared at once without filing them again.
DIRECT = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions`` such that each choice of ``radius`` positions is
    missing from one mask at least. Position codes and mask numbers are vectors over
    {0, 1}; a mask keeps the positions whose code has an odd overlap with its number,
    and ``radius`` codes always leave a number that overlaps evenly with all."""
    numbers = range(1, 2 ** (radius + 1))
    code = {p: k % len(numbers) + 1 for k, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (code[p] & n).bit_count() % 2) for n in numbers]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what belongs together among distinct ``prints``: each print but
    the first of its group, with the neighbour that it was reached from."""
    left, found, via = prints.astype("<i8").view("<u8"), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= radius
            if near.any():
                reached, left = left[near], left[~near]
                found.append(reached)
                via.append(np.full(len(reached), here, dtype="<u8"))
                queue.extend(reached)
    if not found:
        return np.empty(0, "<i8"), np.empty(0, "<i8")
    return np.concatenate(found).view("<i8"), np.concatenate(via).view("<i8")


def similar_links(prints: DataFrame, radius: int, direct: int = DIRECT) -> DataFrame:
    """``(a, b)`` links between the distinct numbers in ``print`` that hold together
    everything connected by pairs of at most ``radius`` differing bits."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["prints"]:
                a, b = links_within(np.asarray(group), radius)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    every = list(range(BITS))
    masks = covering_masks(every, radius)
    again = [[m | extra for extra in covering_masks([p for p in every if not m >> p & 1], radius)]
             for m in masks]
    filed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"))
    bucket = Window.partitionBy("table", "key")
    shared = scratch_table(filed.withColumn("size", F.count(F.lit(1)).over(bucket))
                           .filter(F.col("size") > 1))
    # comparing takes far longer than the few bytes suggest, so the number of tasks is fixed:
    # Spark would merge them by size
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = (shared.filter(F.col("size") <= direct).repartition(tasks, "table", "key")
             .groupBy("table", "key")
             .agg(F.collect_list("print").alias("prints")).select("prints"))
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in row]) for row in again])
    large = (shared.filter(F.col("size") > direct)
             .select("table", "print", F.posexplode(finer[F.col("table")]).alias("part", "mask"))
             .groupBy("table", "part", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
             .agg(F.collect_list("print").alias("prints"))
             .filter(F.size("prints") > 1).select("prints"))
    return small.union(large).mapInPandas(links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, print, group, component_id)`` per row of ``docs``: its fingerprint, a
    fingerprint that names its group, and the smallest id in the group."""
    printed = scratch_table(docs.select(F.col(doc_id).alias("doc_id"),
                                        fingerprint(F.col(text), shingle_words).alias("print")))
    return printed.join(print_groups(printed, radius), "print")


def one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each group left: that with the smallest id."""
    printed = scratch_table(docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
        F.monotonically_increasing_id().alias("number"),
        fingerprint(F.col(text), shingle_words).alias("print")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")
    # per fingerprint first, so that a group's copies are spread over the tasks
    kept = (printed.groupBy("print").agg(first)
            .join(print_groups(printed.select("doc_id", "print"), radius), "print")
            .groupBy("group").agg(F.min("first").alias("first"))
            .select(F.col("first.number").alias("number")))
    return printed.join(kept, "number", "left_semi").select("row.*")


def print_groups(printed: DataFrame, radius: int) -> DataFrame:
    """``(print, group, component_id)`` of the distinct fingerprints in ``printed``."""
    first = scratch_table(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = link_components(similar_links(first.select("print"), radius), "a", "b")
    member = (first.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("group", F.coalesce("component", "print")))
    smallest = member.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return member.join(smallest, "group").select("print", "group", "component_id")
