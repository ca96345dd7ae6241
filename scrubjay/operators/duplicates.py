"""Repeated keys: review, numbering, surplus rows and id marking.

Numbering rows within a key is a window partitioned by the key, which puts
all rows of a key in one task. Keys that hold very many rows are found from
a small sample first and numbered differently: their rows are range
partitioned on (key, order), numbered inside each range, and shifted by the
row counts of the earlier ranges of the same key. Blank keys never take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import broadcast_if_small
from scrubjay.operators.placement import hot_key_list, hot_keys
from scrubjay.sources.storage import scratch_table


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def spread_ordered(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Range partition rows by key and order, with the number of the range in ``_pid``. Rows
    equal in both are told apart by their place in the input, so they are spread as well."""
    parts = df.sparkSession.sparkContext.defaultParallelism * 4
    return (df.withColumn("_place", F.monotonically_increasing_id())
            .repartitionByRange(parts, F.col(key), *order, F.col("_place")).drop("_place")
            .withColumn("_pid", F.spark_partition_id()))


def number_within_key(df: DataFrame, key: str, order_by: Sequence[Column | str],
                      out: str = "_rn", hot: DataFrame | list | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each value of ``key`` in ``order_by`` order.

    ``hot`` lists keys to number over several tasks, as a frame or as a list (by
    default found with :func:`hot_keys`); all other keys use a window partitioned by
    the key.
    """
    order = _order_cols(order_by)
    keys = hot if isinstance(hot, list) else hot_key_list(hot_keys(df, key) if hot is None else hot, key)
    if not keys:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    is_hot = F.col(key).isin(keys)
    cold = df.filter(~is_hot | F.col(key).isNull())
    numbered_cold = cold.withColumn(
        out, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    ranged = spread_ordered(df.filter(is_hot), key, order)
    local = ranged.withColumn(
        "_lrn", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    local = scratch_table(local)
    sizes = local.groupBy("_pid", key).agg(F.max("_lrn").alias("_size"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    numbered_hot = (local.join(broadcast_if_small(offsets.select("_pid", key, "_off")),
                               ["_pid", key])
                    .withColumn(out, F.col("_lrn") + F.col("_off"))
                    .drop("_pid", "_lrn", "_off"))
    return numbered_cold.unionByName(numbered_hot.select(*numbered_cold.columns))


def rows_with_duplicate_key(df: DataFrame, keys: Sequence[str],
                            show: Sequence[str] | None = None) -> DataFrame:
    """Every row whose key (exact, NULL never matching) occurs in more than one row.

    A semi join against the repeated keys, found with a partial aggregate.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*keys))
    out = df.join(repeated, list(keys), "left_semi")
    return out if show is None else out.select(*show)


def number_occurrences(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                       out: str = "occurrence", only_repeated: bool = True) -> DataFrame:
    """Number rows sharing a non-NULL key 1, 2, ... in ``order_by`` order.

    With ``only_repeated`` the rows of keys held once are dropped, as the
    numbering is for reviewing repeats: a semi join against the repeated keys
    (found with a partial aggregate) keeps only those rows before numbering.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = df.filter(not_null)
    if only_repeated:
        repeated = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(*keys))
        rows = rows.join(repeated, list(keys), "left_semi")
    if len(keys) == 1:
        return number_within_key(rows, keys[0], order_by, out).withColumn(
            out, F.col(out).cast("long"))
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order_by))
    return rows.withColumn(out, F.row_number().over(w).cast("long"))


# Largest number of rows one output task expands from a single count.
SURPLUS_CHUNK = 100_000


def surplus_duplicates(df: DataFrame, keys: Sequence[str], order_col: str,
                       chunk: int = SURPLUS_CHUNK) -> DataFrame:
    """Second and later rows of each group of rows equal on ``keys`` (NULLs
    equal), in ``order_col`` order; output columns are ``keys`` and ``order_col``.

    Built from grouped counts instead of a window: rows are counted per
    ``(keys, order_col)``, the earliest value per group is found from those
    counts, and each count is expanded back into rows with one fewer at the
    earliest value. Rows equal on all output columns are interchangeable, so
    this equals dropping the first row of every group, and a group holding a
    huge share of the rows is pre-counted in every task. A count above
    ``chunk`` is cut into pieces of at most ``chunk`` rows that are spread
    over the tasks before expanding, so no task builds one huge array.
    """
    counted = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_c"))
    first = counted.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]) \
        .agg(F.min(order_col).alias("_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = counted.join(first, cond, "inner").select(*keys, order_col, "_c", "_first")
    keep = F.when(F.col(order_col).eqNullSafe(F.col("_first")), F.col("_c") - 1) \
        .otherwise(F.col("_c"))
    kept = (joined.withColumn("_keep", keep.cast("long")).filter(F.col("_keep") > 0)
            .select(*keys, order_col, "_keep"))
    small = kept.filter(F.col("_keep") <= chunk)
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_keep") - 1) / chunk).cast("long"))
    parts = df.sparkSession.sparkContext.defaultParallelism
    large = (kept.filter(F.col("_keep") > chunk)
             .select(*keys, order_col, "_keep", F.explode(pieces).alias("_piece"))
             .select(*keys, order_col,
                     F.least(F.lit(chunk).cast("long"),
                             F.col("_keep") - F.col("_piece") * chunk).alias("_keep"))
             .repartition(parts))
    return (small.unionByName(large)
            .select(*keys, order_col,
                    F.explode(F.array_repeat(F.lit(1), F.col("_keep").cast("int"))).alias("_one"))
            .drop("_one"))


def mark_duplicate_ids(df: DataFrame, col: str, order_by: Sequence[Column | str],
                       out: str | None = None, suffix: str = "_DUP",
                       offset: str | None = None, hot: list | None = None) -> DataFrame:
    """Make repeated ids unique without dropping rows.

    Rows sharing a non-blank id are numbered in ``order_by`` order:
    occurrence 1 keeps the id, 2 gets ``id + suffix``, k > 2 gets
    ``id + suffix + (k - 1)``. Numbering uses :func:`number_within_key`, so
    one id holding a huge share of the rows is numbered over many tasks.
    ``offset`` names a column holding how many
    rows of the same id were numbered before (for instance in earlier
    batches); numbering then continues after them. ``hot`` lists the ids known to
    hold very many rows, if they have been looked for. Blank ids are left as
    they are and skip the window. A suffixed id can still clash with a real
    id; the key check reports that.
    """
    out = out or f"{col}_clean"
    blank = tx.is_blank(col)
    keyed = number_within_key(df.filter(~blank), col, order_by, "_rn", hot)
    if offset is not None:
        keyed = keyed.withColumn("_rn", F.col("_rn") + F.coalesce(F.col(offset), F.lit(0)))
    marked = keyed.withColumn(
        out,
        F.when(F.col("_rn") == 1, F.col(col))
        .when(F.col("_rn") == 2, F.concat(F.col(col), F.lit(suffix)))
        .otherwise(F.concat(F.col(col), F.lit(suffix), (F.col("_rn") - 1).cast("string"))),
    ).drop("_rn")
    unkeyed = df.filter(blank).withColumn(out, F.col(col))
    return marked.unionByName(unkeyed)


def record_conflicts(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys held by several rows: row count, distinct row versions, and the
    other columns that take more than one value (NULL counted as a value).

    Rows are first reduced to distinct versions with their counts (partial
    aggregation), so an exported key repeated many times costs one row per
    version in the shuffle. Whether a column varies within a key is decided
    from its minimum, maximum and non-NULL count over the versions: two
    values differ when the minimum and maximum differ, or when some versions
    hold NULL and others do not. These buffers are a few values per key and
    combine inside each task, unlike distinct counts, which Spark plans by
    copying every row once per column.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    types = dict(df.dtypes)
    versions = df.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    varies: dict[str, Column] = {}
    for i, c in enumerate(columns):
        if types[c].startswith("map"):
            # maps have no ordering; a distinct count of the wrapped value stands in
            aggs.append(F.count_distinct(F.struct(F.col(c))).alias(f"_d{i}"))
            varies[c] = F.col(f"_d{i}") > 1
            continue
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                 F.count(c).alias(f"_nn{i}")]
        varies[c] = ((F.col(f"_lo{i}") != F.col(f"_hi{i}"))
                     | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_versions"))))
    per_key = versions.groupBy(key).agg(*aggs).filter(F.col("n_rows") > 1)
    differing = F.array_compact(F.array(*[
        F.when(varies[c], F.lit(c)) for c in sorted(columns)]))
    return per_key.select(key, F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
                          differing.alias("differing_columns"))
