"""Table-level repairs: add repaired columns and append literal rows.

The column repairs themselves live in :mod:`scrubjay.functions`; these
helpers apply them as one projection so a whole table is repaired in a single
narrow pass that keeps the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame


def with_repairs(df: DataFrame, repairs: Mapping[str, Column],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Project ``keep`` (default: all columns) plus one column per repair."""
    base = list(df.columns if keep is None else keep)
    return df.select(*base, *[expr.alias(name) for name, expr in repairs.items()])


def append_rows(df: DataFrame, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Append literal rows (in the column order of ``df``), even if a key already exists."""
    extra = df.sparkSession.createDataFrame([tuple(r) for r in rows], df.schema)
    return df.unionByName(extra)
