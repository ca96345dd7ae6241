"""Named row rules and the one-pass counters behind every audit.

A rule is a name plus a boolean ``Column``; a row violates the rule when the
predicate is true (NULL counts as no violation). Many rules are counted with a
single aggregate over a single scan: each partition emits one row of partial
counts, so only a handful of bytes per partition crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDINGS_COLUMNS = ["table_name", "column_name", "rule", "n_violations", "n_rows"]


@dataclass(frozen=True)
class Rule:
    """A row-level check on one column."""

    column_name: str
    rule: str
    predicate: Column

    @property
    def code(self) -> str:
        return f"{self.column_name}:{self.rule}"


def _hits(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows hitting each named rule, in one pass: ``(rule, n, total)``.

    An empty input yields one row per rule with zero counts.
    """
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(_hits(rules[n])).alias(f"_r{i}") for i, n in enumerate(names)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("n"))
        for i, n in enumerate(names)
    ])
    return (counts.select(F.inline(rows), F.col("_total").alias("total"))
            .select("rule", "n", "total"))


def rule_findings(df: DataFrame, table_name: str, rules: Iterable[Rule]) -> DataFrame:
    """Findings rows for row-level rules, counted in one pass over ``df``."""
    rules = list(rules)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(_hits(r.predicate)).alias(f"_r{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r.column_name).alias("column_name"), F.lit(r.rule).alias("rule"),
                 F.col(f"_r{i}").alias("n_violations"))
        for i, r in enumerate(rules)
    ])
    return counts.select(
        F.lit(table_name).alias("table_name"), F.inline(rows), F.col("_total").alias("n_rows")
    ).select(*FINDINGS_COLUMNS)


def finding(counts: DataFrame, table_name: str, column_name: str, rule: str,
            n_violations: Column, n_rows: Column) -> DataFrame:
    """One findings row from a single aggregate over ``counts``."""
    return counts.agg(
        F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(n_violations.cast("long"), F.lit(0).cast("long")).alias("n_violations"),
        F.coalesce(n_rows.cast("long"), F.lit(0).cast("long")).alias("n_rows"),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_flags(rules: Iterable[Rule]) -> Column:
    """Sorted array of the ``column:rule`` codes a row violates."""
    codes = [F.when(_hits(r.predicate), F.lit(r.code)) for r in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
