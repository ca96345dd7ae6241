"""Column expressions for raw numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.text import ColumnOrName, _col

_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def decimal_from_comma(c: ColumnOrName, scale: int = 2, precision: int = 18) -> Column:
    """Every comma read as a decimal point; a plain decimal number is rounded
    half away from zero to ``scale`` places, anything else gives NULL.

    ``1.299,00`` holds two points after the swap and so gives NULL.
    """
    x = F.translate(_col(c), ",", ".")
    return F.when(x.rlike(_PLAIN_DECIMAL), x.try_cast(f"decimal({precision},{scale})"))


def parse_price(c: ColumnOrName, scale: int = 2, precision: int = 18) -> Column:
    """:func:`decimal_from_comma`, with zero prices turned into NULL."""
    v = decimal_from_comma(c, scale, precision)
    return F.when(v != 0, v)


def is_zero_price(c: ColumnOrName, scale: int = 2, precision: int = 18) -> Column:
    """The raw price parses to zero (``0``, ``0,00``)."""
    return F.coalesce(decimal_from_comma(c, scale, precision) == 0, F.lit(False))
