"""Passages that an earlier document holds too, removed word by word.

Each run of ``length`` consecutive words is an edge of a De Bruijn graph: it leads from its
first words to its last ones. An edge repeats if several documents hold it. Long repeated
passages are paths without a branch, so edges are not looked up one by one:

1. A text is cut into paths where the smallest hash of ``ANCHOR`` words within an edge, its
   anchor, changes. The cut depends on the words alone, so documents cut what they share
   alike. A path is a row: its anchor, a hash of its edges, and where it lies.
2. Joined by anchor, most paths are settled at once. If no other document has the anchor, no
   edge of the path repeats. If the path is that of the first document with this anchor, all
   its edges repeat.
3. Where paths with one anchor branch, for instance where a passage ends, their edges are read
   from the sources again, at the coordinates found, and compared one by one.

Every edge found in a document with a smaller id counts, judged on the texts as given. Words
covered by one are removed.

Defined results: a NULL or empty text has no words; rows without an id keep all words and
take none from others; rows that repeat an id must repeat its text, and get the same result;
an empty table gives an empty one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.operators.placement import HOT_KEY_ROWS, fits_broadcast, join_split_hot
from scrubjay.sources.storage import scratch_table

#: Words of which an anchor is made.
ANCHOR = 5
#: Most stretches of words that are sent to every task, 16 bytes each.
SENT_STRETCHES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PATHS = "anchor bigint, path bigint, doc bigint, start int, edges int"


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive values."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * MIX + hashes[k:k + count]
    return _mixed(total)


def paths_of(words: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Per path of a text: anchor, hash of its edges, first edge and number of edges."""
    hashes = word_hashes(words)
    grams, edges = run_hashes(hashes, ANCHOR), run_hashes(hashes, length)
    anchors = grams[:len(edges)].copy()
    for k in range(1, length - ANCHOR + 1):
        np.minimum(anchors, grams[k:k + len(edges)], out=anchors)
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(start, append=len(edges))
    # equal edges in another order or number give another sum
    place = np.arange(len(edges)) - np.repeat(start, count)
    path = np.add.reduceat(_mixed(edges + place.astype(np.uint64) * MIX), start)
    return anchors[start], path, start, count


def _frames(parts: Iterator[dict]) -> Iterator[pd.DataFrame]:
    """Tables of many documents each, as a table per document would take long to send."""
    held, rows = [], 0
    for part in parts:
        held.append(pd.DataFrame(part))
        rows += len(held[-1])
        if rows > 200_000 or len(held) > 2000:
            yield pd.concat(held)
            held, rows = [], 0
    if held:
        yield pd.concat(held)


def _with_places(docs: DataFrame, places: DataFrame, name: str, how: str) -> DataFrame:
    """``docs`` joined with the stretches of edges in ``places``, a table of ``(doc, start,
    edges)``: adjacent ones are merged and gathered in one array per document."""
    by_doc = Window.partitionBy("doc").orderBy("start", "edges")
    reached = F.max(F.col("start") + F.col("edges")).over(
        by_doc.rowsBetween(Window.unboundedPreceding, -1))
    merged = scratch_table(
        places.withColumn("apart", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
        .withColumn("stretch", F.sum("apart").over(by_doc))
        .groupBy("doc", "stretch").agg(F.min("start").alias("start"),
                                       F.max(F.col("start") + F.col("edges")).alias("end"))
        .drop("stretch"))
    lists = merged.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias(name))
    return docs.join(F.broadcast(lists) if fits_broadcast(merged, SENT_STRETCHES) else lists,
                     "doc", how)


def _join_counted(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``groups`` to the rows that they count in ``rows_held``; those of groups too large
    for one task stay where they are read."""
    hot = groups.filter(F.col("rows_held") >= HOT_KEY_ROWS)
    return join_split_hot(rows, groups.drop("rows_held"), key, hot=hot)


def repeated_edges(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, start, edges)``: stretches of edges in ``docs``, a table of ``(doc, text)``, that
    documents with a smaller id hold too."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts() -> Iterator[dict]:
            for batch in batches:
                for doc, text in zip(batch["doc"], batch["text"]):
                    words = words_of(text)
                    if len(words) >= length:
                        anchor, path, start, edges = paths_of(words, length)
                        yield {"anchor": anchor.view("<i8"), "path": path.view("<i8"),
                               "doc": doc, "start": start, "edges": edges}

        return _frames(parts())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts() -> Iterator[dict]:
            for batch in batches:
                for doc, text, places in zip(batch["doc"], batch["text"], batch["places"]):
                    edges = run_hashes(word_hashes(words_of(text)), length).view("<i8")
                    at = np.concatenate([np.arange(p["start"], p["end"]) for p in places])
                    yield {"edge": edges[at], "doc": doc, "start": at}

        return _frames(parts())

    docs = docs.filter(F.col("doc").isNotNull())
    paths, held = docs.mapInPandas(cut, PATHS), F.count(F.lit(1)).alias("rows_held")
    anchors = scratch_table(
        paths.groupBy("anchor")
        .agg(F.min(F.struct("doc", "start", "path", "edges")).alias("first"),
             F.max("doc").alias("last"), held)
        .filter(F.col("first.doc") < F.col("last")).drop("last"))
    same = F.col("path") == F.col("first.path")
    shared = scratch_table(
        _join_counted(paths, anchors, "anchor").filter(~same | (F.col("doc") > F.col("first.doc")))
        .select("doc", "start", "edges", same.alias("same"), F.when(~same, F.col("first"))
                .alias("first")))
    branches = shared.filter(~F.col("same"))
    sources = (branches.select("doc", "start", "edges")
               .union(branches.select("first.doc", "first.start", "first.edges").distinct()))
    single = scratch_table(_with_places(docs, sources, "places", "inner")
                           .mapInPandas(compare, "edge bigint, doc bigint, start int"))
    earliest = scratch_table(
        single.groupBy("edge").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), held)
        .filter(F.col("first") < F.col("last")).drop("last"))
    return (shared.filter("same").select("doc", "start", "edges")
            .union(_join_counted(single, earliest, "edge").filter(F.col("doc") > F.col("first"))
                   .select("doc", "start", F.lit(1))))


def remove_repeated(docs: DataFrame, length: int = 13, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row of ``docs``: its words, how many of them
    lie in ``length`` consecutive words of a document with a smaller id, and the others,
    joined by single blanks."""
    if length < ANCHOR:
        raise ValueError(f"passages need {ANCHOR} words at least")
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, repeated in zip(batch["doc"], batch["text"], batch["repeated"]):
                words = words_of(text)
                if repeated is None or not len(repeated):
                    removed, kept = 0, words
                else:
                    left = np.ones(len(words), dtype=bool)
                    for p in repeated:
                        left[p["start"]:p["end"] + length - 1] = False
                    kept = [words[i] for i in np.flatnonzero(left)]
                    removed = len(words) - len(kept)
                out.append((doc, len(words), removed,
                            b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]
                               ).astype({"doc_id": "Int64"})

    return _with_places(rows, repeated_edges(rows, length), "repeated", "left").mapInPandas(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
