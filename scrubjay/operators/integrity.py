"""Key validation: primary keys, foreign keys and orphan references.

Spark tables carry no enforced constraints, so keys are validated by queries
whose empty result means the key holds. Child references are aggregated
before they meet the parent, so a reference shared by a huge share of the
child rows travels as one pre-counted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.placement import broadcast_if_small


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by several rows: keys, n, reason."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(_any_null(keys) | (F.col("n") > 1))
            .withColumn("reason", F.when(_any_null(keys), F.lit("null"))
                        .otherwise(F.lit("duplicate"))))


def _parent_keys(parent: DataFrame, parent_keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    return (parent.select(*[F.col(p).alias(n) for p, n in zip(parent_keys, names)])
            .filter(~_any_null(names)).distinct())


def check_foreign_key(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                      parent_keys: Sequence[str], show: Sequence[str] | None = None
                      ) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (NULL parent
    keys are ignored). Repeated child rows repeat.

    The orphan references are found first from pre-aggregated child keys
    (:func:`orphan_keys`); the child rows are then picked with a semi join
    against that set, broadcast when its size allows. A reference held by a
    huge share of the child rows therefore never meets the parent as raw rows.
    """
    orphans = orphan_keys(child, cols, parent, parent_keys).select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(cols)])
    side = broadcast_if_small(orphans)
    cond = [child[c] == side[f"_o{i}"] for i, c in enumerate(cols)]
    out = child.join(side, cond, "left_semi")
    return out if show is None else out.select(*show)


def orphan_keys(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                parent_keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL child references with no parent, and ``n`` child rows each."""
    names = [f"_pk{i}" for i in range(len(cols))]
    counted = (child.filter(~_any_null(cols)).groupBy(*cols)
               .agg(F.count(F.lit(1)).alias("n")))
    parents = _parent_keys(parent, parent_keys, names)
    cond = [counted[c] == parents[n] for c, n in zip(cols, names)]
    return counted.join(parents, cond, "left_anti")
