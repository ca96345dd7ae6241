"""Where rows go: broadcast size checks and hot keys.

A side is broadcast only after its row count has been checked against a
bound; beyond it Spark's shuffle join is used. A shuffle join sends every
row of a key to one task, so a key holding a third of all rows makes one
task do a third of the work. Such keys are found from a small sample (or
given exactly by the caller), their rows are joined map-side against a
broadcast copy of the other side's rows for those keys, and every other row
takes the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and Spark picks a
    shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# A key with more rows than this is treated as hot.
HOT_KEY_ROWS = 2_000_000
# Fraction of rows sampled to find hot keys.
HOT_KEY_SAMPLE = 0.001
# Most hot keys handled map-side; beyond it the plain shuffle join is used.
MAX_HOT_KEYS = 10_000

_SPLIT_JOINS = {"inner", "left", "left_outer", "left_semi", "left_anti"}


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS,
             fraction: float = HOT_KEY_SAMPLE, seed: int = 17) -> DataFrame:
    """Keys that probably hold at least ``min_rows`` rows, from a Bernoulli sample.

    A key with ``min_rows`` rows shows up about ``min_rows * fraction`` times in
    the sample; keys seen at least half that often are returned. The result
    holds at most ``2 / (min_rows * fraction)`` of the sampled rows' keys, so it
    stays small whatever the table size. Missing a hot key costs time, not
    correctness. NULL keys are left out (they match nothing in an equi-join).
    """
    seen = max(1, int(min_rows * fraction / 2))
    return (df.select(key).filter(F.col(key).isNotNull())
            .sample(fraction=min(1.0, fraction), seed=seed)
            .groupBy(key).agg(F.count(F.lit(1)).alias("_seen"))
            .filter(F.col("_seen") >= seen).select(key))


def hot_key_list(hot: DataFrame, key: str, max_keys: int = MAX_HOT_KEYS) -> list | None:
    """The distinct non-NULL values of ``hot[key]`` as a list, read in one job.

    Returns None when there are more than ``max_keys`` of them, so the caller
    falls back to a plain shuffle (where AQE's skew handling still applies).
    The list is bounded, so it is safe to hold on the driver and to ship to
    every task as an ``IN`` filter.
    """
    rows = (hot.select(key).filter(F.col(key).isNotNull()).distinct()
            .limit(max_keys + 1).collect())
    if len(rows) > max_keys:
        return None
    return [r[0] for r in rows]


def join_split_hot(big: DataFrame, side: DataFrame, key: str, how: str = "inner",
                   hot: DataFrame | list | None = None) -> DataFrame:
    """``big.join(side, key, how)`` with the rows of hot keys kept off the shuffle.

    ``hot`` lists the hot keys, as a frame or as a list already read with
    :func:`hot_key_list` (found with :func:`hot_keys` on ``big`` when not
    given). When there are none, or when the hot keys or the side's rows
    for them are too many to broadcast, this is the plain join. Otherwise the
    rows of ``big`` under hot keys join a broadcast copy of the side's rows
    for those keys inside the tasks that read them, and the other rows use
    the plain join; the two results are unioned. Only joins that keep or drop
    rows of ``big`` (inner, left, semi, anti) can be split this way.
    """
    if how not in _SPLIT_JOINS:
        raise ValueError(f"cannot split a {how} join around hot keys")
    if isinstance(hot, list):
        keys = hot
    else:
        keys = hot_key_list(hot_keys(big, key) if hot is None else hot, key)
    if not keys:
        return big.join(side, key, how)
    is_hot = F.col(key).isin(keys)
    side_hot = side.filter(is_hot)
    if not fits_broadcast(side_hot):
        return big.join(side, key, how)
    # the side's rows for hot keys can match only hot rows, so the cold join drops them
    not_hot = ~is_hot | F.col(key).isNull()
    cold = big.filter(not_hot).join(side.filter(not_hot), key, how)
    heavy = big.filter(is_hot).join(F.broadcast(side_hot), key, how)
    return cold.unionByName(heavy.select(*cold.columns))
