"""Profiling: frequencies, domains, co-occurrence, formats and first looks.

Grouped counts use Spark's partial (map-side) aggregation, so a value that
holds a large share of the rows is pre-counted inside every task and never
lands in one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import BROADCAST_MAX_ROWS, fits_broadcast
from scrubjay.sources.storage import scratch_table


def value_counts(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """One row per distinct value (NULL and '' are separate groups): value, n."""
    return df.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """A column's domain; NULL appears once if present."""
    return df.select(F.col(col).alias(out)).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``.

    NULL keys form a group like any other value.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows per distinct ``(a, b)`` pair, NULLs kept as values."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def dependency_violations(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Determinant values mapped to more than one distinct non-NULL dependent.

    The distinct pairs are formed first (partially aggregated), so the
    per-determinant sets are built from pairs rather than raw rows.
    """
    pairs = (df.filter(F.col(determinant).isNotNull() & F.col(dependent).isNotNull())
             .select(determinant, dependent).distinct())
    return (pairs.groupBy(F.col(determinant).alias("determinant"))
            .agg(F.count(F.lit(1)).alias("n_dependents"),
                 F.array_sort(F.collect_list(dependent)).alias("dependents"))
            .filter(F.col("n_dependents") > 1))


def format_census(df: DataFrame, col: str, patterns: Mapping[str, str],
                  whole: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values matching each named pattern, in one pass (overlaps allowed).

    Patterns match anywhere in the value, except those named in ``whole``,
    which must match the whole value.
    """
    c = F.col(col)
    preds = {name: (tx.full_match(c, p) if name in whole else c.rlike(p))
             for name, p in patterns.items()}
    names = list(preds)
    counts = df.agg(*[F.count_if(F.coalesce(preds[n], F.lit(False))).alias(f"_p{i}")
                      for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("pattern"), F.col(f"_p{i}").alias("n"))
                     for i, n in enumerate(names)])
    return counts.select(F.inline(rows))


def day_month_order(df: DataFrame, col: str, shapes: Mapping[str, str]) -> DataFrame:
    """Per whole-value shape: values of that shape, and those whose first
    numeric field exceeds 12 (which rules out month first)."""
    c = F.col(col)
    aggs = []
    for i, pattern in enumerate(shapes.values()):
        match = F.coalesce(tx.full_match(c, pattern), F.lit(False))
        first = F.regexp_extract(c, r"\A([0-9]+)", 1).try_cast("int")
        aggs.append(F.count_if(match).alias(f"_n{i}"))
        aggs.append(F.count_if(match & F.coalesce(first > 12, F.lit(False))).alias(f"_g{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("shape"), F.col(f"_n{i}").alias("n"),
                              F.col(f"_g{i}").alias("n_first_gt_12"))
                     for i, s in enumerate(shapes)])
    return counts.select(F.inline(rows))


def preview(df: DataFrame, cols: Sequence[str], n: int = 100,
            order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """A first look: ``n`` rows projected on ``cols``; ordered if asked."""
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def lowest_values(df: DataFrame, col: str, n: int = 100,
                  show: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` lowest values, ascending with NULLs last (a top-k, not a full sort)."""
    out = df.orderBy(F.col(col).asc_nulls_last()).limit(n)
    return out if show is None else out.select(*show)


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None
                   ) -> DataFrame:
    """Per text column: rows, NULLs, blanks, exact distinct values, min and max length.

    The simple measures share one aggregate. Exact distinct counts are taken
    from one ``(column, value)`` stream deduplicated with partial aggregation,
    instead of one distinct aggregate per column.
    """
    columns = list(columns or [f.name for f in df.schema.fields
                               if f.dataType.simpleString() == "string"])
    simple = []
    for i, c in enumerate(columns):
        col = F.col(c)
        simple += [
            F.count_if(col.isNull()).alias(f"_null{i}"),
            F.count_if(col.isNotNull() & (F.trim(col, F.lit(" ")) == "")).alias(f"_blank{i}"),
            F.min(F.length(col)).alias(f"_min{i}"),
            F.max(F.length(col)).alias(f"_max{i}"),
        ]
    base = df.agg(F.count(F.lit(1)).alias("n_rows"), *simple)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_blank{i}").alias("n_blank"),
                 F.col(f"_min{i}").cast("int").alias("min_length"),
                 F.col(f"_max{i}").cast("int").alias("max_length"))
        for i, c in enumerate(columns)])
    measures = base.select("n_rows", F.inline(rows))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    distinct = (df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
                .distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("n_distinct")))
    return (measures.join(distinct, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_null",
                    "n_blank", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "min_length", "max_length"))


def approx_distinct_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None,
                            lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL values per text column, in one pass.

    Each task builds one HyperLogLog sketch per column (``2**lg_config_k``
    buckets, a few kilobytes) and only the sketches are merged, whatever the
    table size. With the default ``lg_config_k=12`` the relative standard
    error is about 1.6%, so estimates stay well within 10% of the exact count.
    """
    columns = list(columns or [f.name for f in df.schema.fields
                               if f.dataType.simpleString() == "string"])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    # the sketch skips empty strings; a fixed leading character keeps values
    # distinct and lets the empty string count (NULL stays NULL and is skipped)
    aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(c)),
                                                    lg_config_k)).alias(f"_d{i}")
             for i, c in enumerate(columns)]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"_d{i}").cast("double").alias("n_distinct_est"))
                     for i, c in enumerate(columns)])
    return (df.agg(*aggs).select(F.lit(table_name).alias("table_name"), "n_rows", F.inline(rows))
            .select("table_name", "column_name", "n_rows", "n_distinct_est"))


def approx_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna sketches merged across
    tasks); rank error about ``1/accuracy`` of the group size."""
    grouped = (df.filter(F.col(value).isNotNull()).groupBy(group)
               .agg(F.percentile_approx(value, list(qs), accuracy).alias("_qs"),
                    F.count(F.lit(1)).alias("n")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("_qs").alias("value"))
    return grouped.select(group, F.inline(pairs), "n")


# A partition's buffered values are reduced to value counts every this many rows.
_COMPACT_ROWS = 1_000_000


def _local_heavy_values(support: float):
    """Per partition: values holding at least ``support`` of the partition's
    rows, with their local counts. The partition's own row count rides along
    on one row with a NULL value (NULL is never a candidate)."""

    def run(batches):
        import pandas as pd

        total, pieces, buffered, n = None, [], 0, 0

        def compact(total, pieces):
            counts = pd.concat(pieces).value_counts(dropna=True)
            return counts if total is None else pd.concat([total, counts]).groupby(level=0).sum()

        for batch in batches:
            n += len(batch)
            pieces.append(batch["value"])
            buffered += len(batch)
            if buffered >= _COMPACT_ROWS:
                total, pieces, buffered = compact(total, pieces), [], 0
        if pieces:
            total = compact(total, pieces)
        if n == 0:
            return
        keep = total[total >= support * n]
        yield pd.DataFrame({"value": list(keep.index) + [None],
                            "n": [int(x) for x in keep.to_numpy()] + [n]})

    return run


def frequent_values(df: DataFrame, col: str, support: float = 0.01,
                    max_candidates: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Values holding at least ``support`` of all rows, with exact counts:
    value, n_est. NULL is never returned.

    Two passes, neither of which shuffles the column's distinct values. A
    value holding ``support`` of all rows holds ``support`` of the rows of at
    least one partition, so each partition proposes its own heavy values
    (at most ``1 / support`` of them, counted with pandas inside the task).
    The proposals and the partition row counts are written once; the
    proposals are broadcast after a size check and counted exactly in a
    second pass that keeps only their rows, so each task ships at most one
    pre-count per proposal. Should the proposals exceed ``max_candidates``,
    plain grouped counts are used instead.
    """
    values = df.select(F.col(col).alias("value"))
    vtype = values.schema["value"].dataType.simpleString()
    local = scratch_table(values.mapInPandas(_local_heavy_values(support),
                                             f"value {vtype}, n long"))
    total = local.filter(F.col("value").isNull()).agg(F.sum("n").alias("_total"))
    candidates = local.filter(F.col("value").isNotNull()).select("value").distinct()
    rows = values.filter(F.col("value").isNotNull())
    if fits_broadcast(candidates, max_candidates):
        rows = rows.join(F.broadcast(candidates), "value", "left_semi")
    counts = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n_est"))
    return (counts.join(F.broadcast(total), F.col("n_est") >= F.col("_total") * F.lit(support),
                        "inner")
            .select("value", F.col("n_est").cast("long")))
