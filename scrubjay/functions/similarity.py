"""Texts that differ by one typing error, found with equi-joins.

Two texts are one edit apart if a character is inserted, deleted, replaced or swapped with
its neighbour. Then some text can be made from both by deleting at most one character from
each. So texts are joined on these shorter forms, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_deleted(text: Column) -> Column:
    """``text`` and all texts made from it by deleting one character, each once."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, F.array_distinct(F.concat(F.array(text), shorter))
                  ).otherwise(F.array(text))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether ``a`` and ``b`` are equal or one edit apart."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
        F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    # two swapped neighbours count as two replaced characters
    apart = F.levenshtein(a, b)
    return (apart <= 1) | F.when(
        (apart == 2) & (F.length(a) == F.length(b)), swapped).otherwise(False)
