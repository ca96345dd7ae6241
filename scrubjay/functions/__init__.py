"""Column-level building blocks: predicates, parsers and repairs."""

from scrubjay.functions.dates import (
    as_of_column,
    null_before_years,
    parse_by_shape,
    parse_day_first,
    parse_iso_date,
    parse_month_first,
    parse_purchase_date,
)
from scrubjay.functions.numbers import decimal_from_comma, is_zero_price, parse_price
from scrubjay.functions.text import (
    blank_to_null,
    canonicalize_prefix,
    clean_name,
    contains_any,
    count_char,
    extract_city,
    extract_street,
    fill_blank,
    full_match,
    is_blank,
    is_lower,
    is_upper,
    normalize_phone,
    recode,
    repair_email,
    standardize_flag,
    title_case,
)

__all__ = [
    "as_of_column", "blank_to_null", "canonicalize_prefix", "clean_name", "contains_any",
    "count_char", "decimal_from_comma", "extract_city", "extract_street", "fill_blank",
    "full_match", "is_blank", "is_lower", "is_upper", "is_zero_price", "normalize_phone",
    "null_before_years", "parse_by_shape", "parse_day_first", "parse_iso_date",
    "parse_month_first", "parse_price", "parse_purchase_date", "recode", "repair_email",
    "standardize_flag", "title_case",
]
