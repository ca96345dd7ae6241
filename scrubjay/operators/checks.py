"""Audit checks: each returns the offending rows, projected on chosen columns.

All checks are narrow transformations (filter + project). Catalyst pushes the
column selection into the Parquet scan; equality and NULL tests are pushed
down as Parquet filters, pattern tests run right after the scan in the same
codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import text as tx


def _show(df: DataFrame, show: Sequence[str] | None) -> DataFrame:
    return df if show is None else df.select(*show)


def find_missing(df: DataFrame, col: str, show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value is NULL, empty or only spaces."""
    return _show(df.filter(tx.is_blank(col)), show)


def find_values(df: DataFrame, col: str, values: Iterable[str],
                show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value equals one of ``values`` exactly."""
    return _show(df.filter(F.col(col).isin(list(values))), show)


def find_uniform_case(df: DataFrame, col: str, case: str = "upper",
                      show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value equals its own upper (or lower) case mapping."""
    if case not in ("upper", "lower"):
        raise ValueError("case must be 'upper' or 'lower'")
    pred = tx.is_upper(col) if case == "upper" else tx.is_lower(col)
    return _show(df.filter(pred), show)


def find_containing(df: DataFrame, col: str, needles: Iterable[str],
                    show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value holds any of ``needles`` (case-sensitive); each row once."""
    return _show(df.filter(tx.contains_any(col, needles)), show)


def find_lacking(df: DataFrame, col: str, needle: str,
                 show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL value does not contain ``needle``."""
    return _show(df.filter(~F.col(col).contains(needle)), show)


def find_format_violations(df: DataFrame, col: str, pattern: str,
                           show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL value does not match ``pattern`` as a whole."""
    return _show(df.filter(~tx.full_match(col, pattern)), show)


def find_format_matches(df: DataFrame, col: str, pattern: str,
                        show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL value contains a match of ``pattern``."""
    return _show(df.filter(F.col(col).rlike(pattern)), show)


def find_excess_delimiters(df: DataFrame, col: str, char: str = ",", allowed: int = 1,
                           show: Sequence[str] | None = None, count_as: str = "n_commas"
                           ) -> DataFrame:
    """Rows holding ``char`` more than ``allowed`` times, with the count."""
    out = df.withColumn(count_as, tx.count_char(col, char)).filter(F.col(count_as) > allowed)
    return out if show is None else out.select(*show, count_as)


def find_too_short(df: DataFrame, col: str, min_len: int = 8,
                   show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL value has fewer than ``min_len`` characters."""
    return _show(df.filter(F.length(col) < min_len), show)


def find_future_dates(df: DataFrame, cols: Sequence[str], as_of: Column,
                      labels: Sequence[str] | None = None, show: Sequence[str] | None = None,
                      which: str = "which") -> DataFrame:
    """Rows where any of the date columns lies after ``as_of``.

    ``which`` names the offending column (by its label), or ``both`` when
    two columns are in the future.
    """
    labels = list(labels or cols)
    hits = [F.coalesce(F.col(c) > as_of, F.lit(False)) for c in cols]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    names = F.array_compact(F.array(*[F.when(h, F.lit(lbl)) for h, lbl in zip(hits, labels)]))
    label = F.when(F.size(names) > 1, F.lit("both" if len(cols) == 2 else "several")) \
        .otherwise(names[0])
    out = df.filter(any_hit).withColumn(which, label)
    return out if show is None else out.select(*show, which)


def find_out_of_sequence(df: DataFrame, earlier: str, later: str,
                         show: Sequence[str] | None = None) -> DataFrame:
    """Rows where both values are present and ``later`` is strictly before ``earlier``."""
    return _show(df.filter(F.col(later) < F.col(earlier)), show)


def find_below(df: DataFrame, col: str, bound: float = 0,
               show: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value is below ``bound``; NULL never matches."""
    return _show(df.filter(F.col(col) < bound), show)
