"""Column expressions that turn raw date text into ``DateType``.

Each parser first checks the shape with a regular expression, puts year, month
and day in order and only then casts the value, which is several times faster than
reading it by a format. A value of the wrong shape or an impossible date
(``31.04.2021``) gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.text import ColumnOrName, _col, is_blank

# day.month.year with any single non-digit as separator; 1-2 digit fields, 4-digit year.
# Any other text matches as a whole with empty groups, which leaves no date to cast.
_LOOSE_DMY = r"(?s)\A(?:([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})|.*)\z"


def parse_day_first(c: ColumnOrName) -> Column:
    """``D.M.YYYY`` where any non-digit character separates the fields."""
    return F.regexp_replace(_col(c), _LOOSE_DMY, "$3-$2-$1").try_cast("date")


def parse_month_first(c: ColumnOrName) -> Column:
    """``M-D-YYYY`` where any non-digit character separates the fields."""
    return F.regexp_replace(_col(c), _LOOSE_DMY, "$3-$1-$2").try_cast("date")


def parse_purchase_date(c: ColumnOrName) -> Column:
    """Raw purchase dates: blank gives NULL; a value holding ``-`` keeps its text
    before the first space (dropping a time of day) and is read month first;
    anything else is read day first."""
    c = _col(c)
    before_space = F.substring_index(c, " ", 1)
    return (F.when(is_blank(c), F.lit(None).cast("date"))
            .when(c.contains("-"), parse_month_first(before_space))
            .otherwise(parse_day_first(c)))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Strict ``YYYY-MM-DD``; other shapes and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  c.try_cast("date"))


def parse_by_shape(c: ColumnOrName) -> Column:
    """Three whole-value shapes with two-digit day and month: ``MM/DD/YYYY``
    (month first), ``DD.MM.YYYY`` (day first) and ``YYYY-MM-DD``."""
    c = _col(c)
    year, first, second = F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2)
    return (F.when(c.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                   F.concat_ws("-", year, first, second).try_cast("date"))
            .when(c.rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"),
                  F.concat_ws("-", year, second, first).try_cast("date"))
            .when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date")))


def null_before_years(d: ColumnOrName, as_of: Column, max_years: int = 120) -> Column:
    """NULL for a date strictly before ``as_of`` minus ``max_years`` calendar
    years (29 February falls back to 28); other dates, future ones included,
    are kept."""
    d = _col(d)
    return F.when(d >= F.add_months(as_of, -12 * max_years), d)


def as_of_column(as_of: str | None) -> Column:
    """The reference date: a literal ``YYYY-MM-DD`` or, when None, today."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")
