"""The customer export: cleaning and audit.

Cleaning is one narrow projection of repairs, then the dialling-code
enrichment: the cleaned orders are reduced to one code per user (a partial
aggregate, so a user with a huge share of the orders is cheap) and joined
back to the customers with a left join that keeps the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import dates as dt
from scrubjay.functions import text as tx
from scrubjay.operators.enrich import impute_phone_prefix
from scrubjay.operators.rules import Rule, rule_findings, union_all
from scrubjay.plans import defaults as d
from scrubjay.plans.orders import duplicate_key_finding

CUSTOMER_TABLE = "customer_data"

CLEAN_CUSTOMER_COLUMNS = [
    "user_id", "name_clean", "address_street_clean", "address_city_clean", "email_clean",
    "phone_number_clean", "birth_date_clean", "registration_date_clean", "bonus_member_clean",
]


def email_clean(c: str = "email") -> Column:
    return tx.repair_email(c, d.EMAIL_TYPOS, d.EMAIL_PROVIDERS)


def phone_normalized(c: str = "phone_number", min_len: int = d.PHONE_MIN_LEN) -> Column:
    return tx.normalize_phone(c, min_len)


def birth_date(c: str = "birth_date") -> Column:
    return dt.parse_iso_date(c)


def registration_date(c: str = "registration_date") -> Column:
    return dt.parse_by_shape(c)


def customer_repairs(as_of: Column, max_years: int = d.MAX_AGE_YEARS) -> dict[str, Column]:
    """Per-column repairs of the customer export; the phone is only normalized here."""
    return {
        "name_clean": tx.clean_name("name"),
        "address_street_clean": tx.extract_street("address"),
        "address_city_clean": tx.extract_city("address"),
        "email_clean": email_clean("email"),
        "phone_normalized": phone_normalized("phone_number"),
        "birth_date_clean": dt.null_before_years(birth_date("birth_date"), as_of, max_years),
        "registration_date_clean": registration_date("registration_date"),
        "bonus_member_clean": tx.standardize_flag("bonus_member", d.FLAG_YES, d.FLAG_NO),
    }


def build_clean_customers(customers: DataFrame, clean_orders: DataFrame, codes: DataFrame,
                          as_of: Column, max_years: int = d.MAX_AGE_YEARS) -> DataFrame:
    """The cleaned customer table: one row per raw row, phones prefixed with
    the dialling code of the customer's earliest order country."""
    repaired = customers.select(
        "user_id", *[e.alias(n) for n, e in customer_repairs(as_of, max_years).items()])
    enriched = impute_phone_prefix(repaired, "phone_normalized", clean_orders, codes)
    return enriched.select(*CLEAN_CUSTOMER_COLUMNS)


def customer_rules(as_of: Column) -> list[Rule]:
    """Single-row rules of the raw customer export."""
    name, address, email, phone = (F.col(c) for c in ("name", "address", "email",
                                                       "phone_number"))
    birth = birth_date("birth_date")
    reg = registration_date("registration_date")
    rules = []
    for c in ("name", "address", "email"):
        rules += [Rule(c, "upper_case", tx.is_upper(c)), Rule(c, "lower_case", tx.is_lower(c))]
    rules += [
        Rule("name", "comma", name.contains(",")),
        Rule("name", "double_space", name.contains("  ")),
        Rule("name", "bad_format", ~tx.full_match(name, d.NAME_PATTERN)),
        Rule("address", "excess_commas", tx.count_char(address, ",") > 1),
        Rule("email", "lacks_at", ~email.contains("@")),
        Rule("email", "typo", tx.contains_any(email, d.EMAIL_TYPO_NEEDLES)),
        Rule("phone_number", "bad_format", ~tx.full_match(phone, d.PHONE_PATTERN)),
        Rule("phone_number", "too_short", F.length(phone) < d.PHONE_MIN_LEN),
        Rule("phone_number", "has_letter", phone.rlike("[A-Za-z]")),
        Rule("birth_date", "placeholder", F.col("birth_date") == d.BIRTH_PLACEHOLDER),
        Rule("birth_date", "future", birth > as_of),
        Rule("registration_date", "future", reg > as_of),
        Rule("registration_date", "non_iso",
             ~tx.full_match("registration_date", d.ISO_DATE_SHAPE)),
        Rule("registration_date", "before_birth", reg < birth),
        Rule("bonus_member", "nonstandard", ~F.col("bonus_member").isin("Yes", "No")),
    ]
    return rules


def audit_customer_findings(customers: DataFrame, as_of: Column) -> DataFrame:
    """Findings rows for every known defect of the raw customer export."""
    single = rule_findings(customers, CUSTOMER_TABLE, customer_rules(as_of))
    dup = duplicate_key_finding(customers, CUSTOMER_TABLE, "user_id", skip_blank=False)
    return union_all([single, dup])
