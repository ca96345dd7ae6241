"""Column expressions for text checks and text repairs.

Every function takes and returns a ``Column`` built from Spark's built-in
expressions, so the work stays inside the JVM and within whole-stage codegen
(the lambda in :func:`title_case` is the one interpreted step).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, the empty string, or a value made only of spaces (U+0020).

    Tabs and other white space do not count as blank.
    """
    c = _col(c)
    return c.isNull() | (F.trim(c, F.lit(" ")) == F.lit(""))


def is_upper(c: ColumnOrName) -> Column:
    """The value equals its own Unicode upper-case mapping (NULL gives NULL)."""
    c = _col(c)
    return c == F.upper(c)


def is_lower(c: ColumnOrName) -> Column:
    """The value equals its own Unicode lower-case mapping (NULL gives NULL)."""
    c = _col(c)
    return c == F.lower(c)


def contains_any(c: ColumnOrName, needles: Iterable[str]) -> Column:
    """Case-sensitive test for any of several literal substrings."""
    c = _col(c)
    needles = list(needles)
    if not needles:
        return F.lit(False)
    cond = c.contains(needles[0])
    for n in needles[1:]:
        cond = cond | c.contains(n)
    return cond


def full_match(c: ColumnOrName, pattern: str) -> Column:
    """The whole value matches ``pattern``; a trailing newline is not accepted."""
    return _col(c).rlike(rf"\A(?:{pattern})\z")


def count_char(c: ColumnOrName, char: str) -> Column:
    """Occurrences of one literal character, as an int."""
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))).cast("int")


def title_case(c: ColumnOrName) -> Column:
    """Lower-case the value, then upper-case its first character and every
    character that follows a character which is neither a letter nor a digit.

    Spark's ``initcap`` only starts words after white space; this variant also
    starts them after hyphens and apostrophes (``Anna-Lena O'Neil``). Where a value
    holds nothing but ASCII letters, digits and spaces, both agree and ``initcap``
    is used, as it is several times faster.
    """
    c = _col(c)
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}\p{N}])")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(c.rlike(r"\A[A-Za-z0-9 ]*\z"), F.initcap(c)).otherwise(F.array_join(capped, ""))


def clean_name(c: ColumnOrName) -> Column:
    """Collapse every run of commas and spaces into one space, then title case."""
    return title_case(F.regexp_replace(_col(c), "[, ]+", " "))


def extract_street(c: ColumnOrName) -> Column:
    """Street and house number from an address laid out as ``street number, city``.

    Commas become spaces; the text through the last digit (plus one ASCII
    letter directly after it) is kept, or all of it when there is no digit;
    then title case and a single left-to-right pass turning double spaces
    into one.
    """
    x = F.translate(_col(c), ",", " ")
    street = F.regexp_extract(x, r"(?s)\A(.*[0-9][A-Za-z]?|[^0-9]*\z)", 1)
    return F.replace(title_case(street), F.lit("  "), F.lit(" "))


def extract_city(c: ColumnOrName) -> Column:
    """City from an address laid out as ``street number, city``.

    Commas are deleted; the leading non-digits, the first digit run, one
    optional ASCII letter and any white space after it are removed; then
    title case.
    """
    x = F.translate(_col(c), ",", "")
    return title_case(F.regexp_replace(x, r"\A[^0-9]*[0-9]+[A-Za-z]?\s*", ""))


def repair_email(
    c: ColumnOrName,
    typos: Mapping[str, str] | Iterable[tuple[str, str]],
    providers: Iterable[str],
) -> Column:
    """Lower-case, replace each known typo everywhere, and insert a missing
    ``@`` directly before a known provider that ends the value."""
    x = F.lower(_col(c))
    pairs = typos.items() if isinstance(typos, Mapping) else typos
    for wrong, right in pairs:
        x = F.replace(x, F.lit(wrong), F.lit(right))
    providers = list(providers)
    if not providers:
        return x
    alternation = "|".join(re.escape(p) for p in providers)
    with_at = F.regexp_replace(x, rf"({alternation})\z", "@$1")
    return F.when(x.contains("@"), x).otherwise(with_at)


def normalize_phone(c: ColumnOrName, min_len: int = 8) -> Column:
    """Keep ASCII digits and ``+``; a leading ``00`` becomes ``+``; NULL when
    the result has fewer than ``min_len`` characters."""
    digits = F.regexp_replace(_col(c), "[^0-9+]+", "")
    prefixed = F.regexp_replace(digits, r"\A00", "+")
    return F.when(F.length(prefixed) >= min_len, prefixed)


def standardize_flag(c: ColumnOrName, yes: Iterable[str], no: Iterable[str],
                     yes_value: str = "Yes", no_value: str = "No") -> Column:
    """Map the given variants to ``yes_value``/``no_value``, case-sensitively;
    all other values (NULL included) pass through."""
    c = _col(c)
    return F.when(c.isin(list(no)), F.lit(no_value)).when(
        c.isin(list(yes)), F.lit(yes_value)).otherwise(c)


def canonicalize_prefix(c: ColumnOrName, prefix: str, canonical: str) -> Column:
    """Replace a value starting with ``prefix`` (case-sensitive) by ``canonical``."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.lit(canonical)).otherwise(c)


def fill_blank(c: ColumnOrName, value: str = "unknown") -> Column:
    """A blank value becomes ``value``; others stay exactly as written."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def blank_to_null(c: ColumnOrName) -> Column:
    """A blank value becomes NULL; others stay exactly as written."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def recode(c: ColumnOrName, mapping: Mapping[str, str], blank: str | None = None) -> Column:
    """Exact, case-sensitive recoding; ``blank`` (if given) replaces blank values;
    unmapped values pass through."""
    c = _col(c)
    expr = None
    if blank is not None:
        expr = F.when(is_blank(c), F.lit(blank))
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)
