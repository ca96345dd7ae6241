"""Approximate nearest vectors by inner product, over sharded proximity graphs.

Vectors are dealt to shards of bounded size by a hash of their id. Each shard links
its vectors in a directed graph, inserted in growing batches: a greedy search from a
central vector proposes neighbours, and relaxed pruning drops a proposal that is
clearly nearer to an accepted neighbour than to the vector itself, so the edges that
stay lead in different directions. A query walks every shard's graph with a beam and
the shards' best are merged. The tasks that hold a graph read the queries from files, a
few at a time. Scores are computed anew in double precision.

Largest inner product becomes least distance by one more coordinate, which gives all
vectors of a graph the same length. That coordinate would outweigh the others where
lengths differ much, so a shard has a graph for each layer of similar lengths. Equal
vectors of a layer share one place in its graph, so copies neither crowd the beam nor
hide each other.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite numbers take
no part; exact repeats of a row count once; vectors of different length never meet;
a query with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.sources.storage import scratch_table

#: Neighbours kept by pruning, and places for edges: a vector is pruned again only once
#: edges from later vectors have filled all its places.
DEGREE, PLACES = 32, 48
#: Beam of a search while building, and for a query.
BUILD_BEAM, BEAM = 64, 96
RELAXED = 1.2
#: Vectors of a shard.
SHARD_ROWS = 20_000
#: How many times longer than its shortest vector a layer's longest may be.
LAYER_RATIO = 1.2
#: Searches that walk side by side.
SIDE_BY_SIDE = 2048


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances; all ``points`` have the length of the first."""
    level = points[0] @ points[0] + np.einsum("qd,qd->q", queries, queries)
    near = np.matmul(points[ids], queries[:, :, None])[:, :, 0]
    return np.maximum(level[:, None] - 2 * near, 0)


def beam_search(points: np.ndarray, graph: np.ndarray, start: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest points found from ``start`` along the graph,
    nearest first, and their squared distances; -1 and infinity where there are fewer."""
    count = len(queries)
    ids = np.full((count, beam), -1, dtype=np.int64)
    far = np.full((count, beam), np.inf, dtype=np.float32)
    ids[:, :len(start)] = start
    far[:, :len(start)] = _distances(points, ids[:, :len(start)], queries)
    done = ids < 0
    active = np.arange(count)
    while len(active):
        waiting = np.where(done[active], np.inf, far[active])
        pick = waiting.argmin(axis=1)
        go = np.isfinite(waiting[np.arange(len(active)), pick])
        active, pick = active[go], pick[go]
        if not len(active):
            break
        done[active, pick] = True
        new = graph[ids[active, pick]]
        known = (new < 0) | (new[:, :, None] == ids[active][:, None, :]).any(axis=2)
        reach = np.where(known, np.inf, _distances(points, new, queries[active]))
        all_far = np.hstack([far[active], reach.astype(np.float32)])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        take = lambda old, more: np.take_along_axis(np.hstack([old, more]), best, axis=1)
        ids[active] = take(ids[active], np.where(known, -1, new))
        done[active] = take(done[active], known)
        far[active] = np.take_along_axis(all_far, best, axis=1)
    return ids, far


def robust_prune(points: np.ndarray, own: np.ndarray, ids: np.ndarray, far: np.ndarray
                 ) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each point in ``own`` out of its candidates,
    nearest first."""
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)
    alive = np.isfinite(far) & (ids != own[:, None])
    out = np.full((len(own), PLACES), -1, dtype=np.int64)
    filled, rows = np.zeros(len(own), dtype=np.int64), np.arange(len(own))
    near = points[ids]
    apart = np.maximum(2 * (points[0] @ points[0]) - 2 * np.matmul(near, near.swapaxes(1, 2)), 0)
    apart *= RELAXED ** 2
    for _ in range(DEGREE):
        pick = alive.argmax(axis=1)
        rows = rows[alive[rows, pick[rows]]]
        if not len(rows):
            break
        chosen = pick[rows]
        out[rows, filled[rows]] = ids[rows, chosen]
        filled[rows] += 1
        alive[rows] &= apart[rows, chosen] > far[rows]
        alive[rows, chosen] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(graph, start)``: each point's neighbours (-1 where fewer), and where searches
    start. With no more points than a beam holds, a search starts from all."""
    size = len(points)
    graph = np.full((size, PLACES), -1, dtype=np.int64)
    if size <= BUILD_BEAM:
        return graph, np.arange(size)
    middle = points - points.mean(axis=0)
    start = np.array([np.einsum("nd,nd->n", middle, middle).argmin()])
    order = np.random.default_rng(0).permutation(size)
    order, at = order[order != start[0]], 0
    while at < len(order):
        batch = order[at:at + min(max(1, at), SIDE_BY_SIDE, size // 20 + 1)]
        at += len(batch)
        for some in np.array_split(batch, len(batch) // 512 + 1):
            ids, far = beam_search(points, graph, start, points[some], BUILD_BEAM)
            graph[some] = robust_prune(points, some, ids, far)
        _link_back(points, graph, batch)
    return graph, start


def _link_back(points: np.ndarray, graph: np.ndarray, batch: np.ndarray) -> None:
    """Give the neighbours of new points an edge back; prune those that have no place left."""
    target, source = graph[batch].ravel(), np.repeat(batch, PLACES)
    target, source = target[target >= 0], source[target >= 0]
    by = np.argsort(target, kind="stable")
    target, source = target[by], source[by]
    own, first, count = np.unique(target, return_index=True, return_counts=True)
    by = np.argsort(count, kind="stable")  # so that the rows of a step are about as wide
    own, first, count = own[by], first[by], count[by]
    for some in np.array_split(np.arange(len(own)), len(own) // 256 + 1):
        width = count[some].max()
        place = first[some, None] + np.arange(width)
        back = np.where(np.arange(width) < count[some, None],
                        source[np.minimum(place, len(source) - 1)], -1)
        ids = np.hstack([graph[own[some]], back])
        kept = np.take_along_axis(ids, np.argsort(ids < 0, axis=1, kind="stable"), axis=1)
        full = (ids >= 0).sum(axis=1) > PLACES
        kept = kept[:, :PLACES]
        if full.any():
            crowd, mine = ids[full], own[some][full]
            far = np.where(crowd < 0, np.inf, _distances(points, crowd, points[mine]))
            if width > 4 * PLACES:
                near = np.argsort(far, axis=1, kind="stable")[:, :4 * PLACES]
                crowd, far = np.take_along_axis(crowd, near, 1), np.take_along_axis(far, near, 1)
            kept[full] = robust_prune(points, mine, crowd, far)
        graph[own[some]] = kept


def layers(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Places of vectors of similar length, and of at least as many as a search can start from."""
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order, at = np.argsort(length, kind="stable"), 0
    length = length[order]
    while at < len(order):
        end = np.searchsorted(length, length[at] * LAYER_RATIO, side="right")
        end = max(end, at + BUILD_BEAM)
        yield order[at:end]
        at = end


def _packed(ids: np.ndarray, vectors: np.ndarray, limit: int) -> bytes:
    """A graph over the distinct ``vectors`` of a layer, as the content of one file. Of equal
    vectors, the ``limit`` smallest ids are those that a result can hold."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, place = np.unique(vectors, axis=0, return_inverse=True)
    by = np.argsort(place, kind="stable")
    first = np.searchsorted(place[by], np.arange(len(distinct) + 1))
    kept = np.arange(len(by)) - np.repeat(first[:-1], np.diff(first)) < limit
    first = np.concatenate([[0], np.cumsum(np.minimum(np.diff(first), limit))])
    square = np.einsum("nd,nd->n", distinct, distinct, dtype=np.float64)
    level = np.sqrt(np.maximum(square.max() - square, 0))
    points = np.hstack([distinct, level[:, None]]).astype(np.float32)
    graph, start = build_graph(points)
    out = io.BytesIO()
    np.savez(out, ids=ids[by][kept], first=first, vectors=distinct, points=points,
             graph=graph.astype(np.int32), start=start)
    return out.getvalue()


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors`` that ``queries``
    selects, its ``k`` nearest other rows found."""
    def index(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        ids, points = shard["vec_id"].to_numpy(), np.stack(shard["vector"])
        packed = [_packed(ids[some], points[some], k + 1) for some in layers(points)]
        return pd.DataFrame({"dim": key[0], "graph": packed})

    usable = (vectors.filter(_usable(F.col(vector)) & F.col(vec_id).isNotNull())
              .select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"),
                      F.size(vector).alias("dim"), F.coalesce(queries, F.lit(False)).alias("asks"))
              .distinct())
    shards = max(1, math.ceil(usable.count() / shard_rows))
    graphs = scratch_table(
        usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
        .groupBy("dim", "shard").applyInPandas(index, "dim int, graph binary"))
    # the key tells queries apart that have the same id but another vector
    asked = scratch_table(usable.filter("asks").select(
        "vec_id", F.xxhash64("vector").alias("query_key"), "dim", "vector")).inputFiles()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, packed in zip(batch["dim"], batch["graph"]):
                layer = dict(np.load(io.BytesIO(packed)))
                for queries in _read_queries(asked, dim):
                    yield search_layer(layer, queries, k)

    found = graphs.repartition(shards).mapInPandas(
        search, "query_id bigint, query_key bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _read_queries(files: list[str], dim: int) -> Iterator[pd.DataFrame]:
    """The queries of ``dim`` dimensions in Parquet files on shared storage, in parts."""
    for uri in files:
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as file:
            for part in ParquetFile(file).iter_batches(SIDE_BY_SIDE):
                queries = part.to_pandas()
                queries = queries[queries["dim"] == dim]
                if len(queries):
                    yield queries


def search_layer(layer: dict[str, np.ndarray], queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of each query in one graph."""
    ids, first, vectors = layer["ids"], layer["first"], layer["vectors"]
    asked = np.stack(queries["vector"])
    level = np.hstack([asked, np.zeros((len(asked), 1), asked.dtype)]).astype(np.float32)
    near, _ = beam_search(layer["points"], layer["graph"], layer["start"], level, max(BEAM, 2 * k))
    rows = []
    for query_id, key, places, query in zip(queries["vec_id"], queries["query_key"], near,
                                            asked.astype(np.float64)):
        places = places[places >= 0]
        scores = np.repeat(vectors[places].astype(np.float64) @ query, np.diff(first)[places])
        found = np.concatenate([ids[first[p]:first[p + 1]] for p in places])
        other = found != query_id
        found, scores = found[other], scores[other]
        best = np.lexsort((found, -scores))[:k]
        rows.append(pd.DataFrame({"query_id": query_id, "query_key": key, "vec_id": found[best],
                                  "score": scores[best]}))
    return pd.concat(rows)
