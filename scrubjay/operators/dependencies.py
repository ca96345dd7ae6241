"""Which columns of a table determine which others."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.operators.placement import hot_key_list, hot_keys
from scrubjay.operators.rules import union_all

#: A column with more values than this has its rows brought together by value; pairs of other
#: columns repeat often enough to be counted inside the tasks that read them.
MANY_VALUES = 30_000
#: Rows that one task counts the values of, once they are brought together.
ROWS_PER_TASK = 100_000


def _per_value(counts: DataFrame, value: str) -> DataFrame:
    """Per determinant value: its ``rows``, and ``most``, those of its most frequent dependent."""
    return (counts.groupBy("determinant", "dependent", F.col(value).alias("value"))
            .agg(F.sum("rows").alias("rows"), F.max("rows").alias("most")))


def _totals(values: DataFrame) -> DataFrame:
    return values.groupBy("determinant", "dependent").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("most") < F.col("rows")).alias("n_violating"),
        F.sum(F.col("rows") - F.col("most")).alias("n_exceptions"))


def _among_few(hashed: DataFrame, few: list[int]) -> DataFrame:
    """Totals of all pairs of columns with few values, each counted once for both directions."""
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"h{i}").alias("a"),
                               F.col(f"h{j}").alias("b")) for i, j in combinations(few, 2)])
    counts = (hashed.select(F.inline(pairs)).groupBy("i", "j", "a", "b")
              .agg(F.count(F.lit(1)).alias("rows")))
    both = F.array(*[F.struct(F.col(i).alias("determinant"), F.col(j).alias("dependent"),
                              F.col(a).alias("value")) for i, j, a in (("i", "j", "a"), ("j", "i", "b"))])
    return _totals(_per_value(counts.select("rows", F.inline(both)), "value"))


def _with_many(df: DataFrame, hashes: list[Column], many: int, few: list[int], n_rows: int
               ) -> tuple[DataFrame, DataFrame]:
    """For the column number ``many``: its totals as a determinant, and per value of the columns
    in ``few`` the rows of the most frequent value that it has there.

    Rows are brought together by their value, so that pairs are counted where they are. A value
    held once breaks nothing and isn't paired. Very frequent values and NULL would fill a task;
    their pairs are counted where they are read.
    """
    name, others = df.columns[many], [i for i in range(len(df.columns)) if i != many]
    frequent = hot_key_list(hot_keys(df.select(F.col(f"`{name}`").alias("a")), "a"), "a")
    rows = df.select(F.col(f"`{name}`").alias("a"), *[hashes[i] for i in others])
    spread = F.col("a").isNull() | (F.col("a").isin(frequent) if frequent else F.lit(False))
    paired = F.array(*[F.struct(F.lit(i).alias("dependent"), F.col(f"h{i}").alias("b"))
                       for i in others])
    alone = F.array(F.struct(F.lit(None).cast("int").alias("dependent"),
                             F.lit(None).cast("bigint").alias("b")))
    together = (rows.filter(~spread).repartition(n_rows // ROWS_PER_TASK + 1, "a")
                .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("a"))))
    totals, most = [], []
    for pairs in (together.select("a", F.inline(F.when(F.col("n") > 1, paired).otherwise(alone))),
                  rows.filter(spread).select("a", F.inline(paired))):
        counts = (pairs.groupBy("a", "dependent", "b").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("determinant", F.lit(many)))
        totals.append(_totals(_per_value(counts, "a")))
        most.append(counts.filter(F.col("dependent").isin(few))
                    .groupBy(F.col("dependent").alias("determinant"), F.col("b").alias("value"))
                    .agg(F.max("rows").alias("most")))
    every = F.array(*[F.lit(i) for i in others])
    one = F.when(F.col("dependent").isNull(), every).otherwise(F.array("dependent"))
    return (union_all(totals).withColumn("dependent", F.explode(one)),
            union_all(most).withColumn("dependent", F.lit(many)))


def column_dependencies(df: DataFrame, many_values: int = MANY_VALUES) -> DataFrame:
    """One row per ordered pair of columns: how far the first determines the second.

    ``n_values`` counts the determinant's values, ``n_violating`` those with several
    dependent values, ``n_exceptions`` the fewest rows to remove so that none is left;
    ``holds`` says that this is 0. NULL is a value like any other. An empty table gives
    zeros, and every dependency holds.

    Columns with more than ``many_values`` values are paired with the others one by one, see
    :func:`_with_many`. Dependent values, and those of columns with few, are compared by hash.
    """
    names = df.columns
    hashes = [F.xxhash64(F.col(f"`{c}`")).alias(f"h{i}") for i, c in enumerate(names)]
    n_rows, *about = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(h) for h in hashes]).first()
    many = [i for i, n in enumerate(about) if n > many_values]
    few = [i for i in range(len(names)) if i not in many]
    found = [_among_few(df.select(*hashes), few)] if len(few) > 1 else []
    most = []
    for i in many:
        totals, frequent = _with_many(df, hashes, i, few, n_rows)
        found.append(totals)
        most.append(frequent)
    if few and many:
        values = (df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("determinant"), hashes[i].alias("value"))
                                               for i in few])))
                  .groupBy("determinant", "value").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("dependent", F.explode(F.array(*[F.lit(i) for i in many]))))
        key = ["determinant", "dependent", "value"]
        best = union_all(most).groupBy(*key).agg(F.max("most").alias("most"))
        found.append(_totals(values.join(best, key, "left").fillna(1, ["most"])))
    counts = ("n_values", "n_violating", "n_exceptions")
    summed = union_all(found).groupBy("determinant", "dependent").agg(*[F.sum(c).alias(c) for c in counts])
    named = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j],
        "i int, j int, determinant string, dependent string")
    return (named.join(summed.withColumnsRenamed({"determinant": "i", "dependent": "j"}), ["i", "j"], "left")
            .select("determinant", "dependent",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
            .withColumn("holds", F.col("n_exceptions") == 0))
