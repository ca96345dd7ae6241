"""After cleaning: re-checks, key validation and the quality log.

The three cleaned tables are written once (which also cuts their lineage),
and every later check reads the written copies instead of recomputing the
cleaning windows and joins for each check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.integrity import check_primary_key, orphan_keys
from scrubjay.operators.rules import FINDINGS_COLUMNS, Rule, finding, rule_findings, union_all
from scrubjay.plans import defaults as d
from scrubjay.plans.customers import (
    CUSTOMER_TABLE,
    audit_customer_findings,
    build_clean_customers,
    customer_repairs,
    customer_rules,
)
from scrubjay.plans.exports import ShopExports, as_of
from scrubjay.plans.orders import (
    ORDER_TABLE,
    audit_order_findings,
    build_clean_orders,
    duplicate_key_finding,
    no_region_finding,
    order_repairs,
    order_rules,
)
from scrubjay.plans.regions import REGION_TABLE, audit_region_findings, build_clean_regions
from scrubjay.sources import storage

ORDERS_CLEAN = "order_data_clean"
CUSTOMERS_CLEAN = "customer_data_clean"
REGIONS_CLEAN = "region_data_clean"
DIALLING_TABLE = "dialling_codes"


@dataclass
class CleanTables:
    orders: DataFrame
    customers: DataFrame
    regions: DataFrame
    dialling: DataFrame


def build_clean_tables(ex: ShopExports, as_of_date: str | None, base_dir: str) -> CleanTables:
    """Clean orders first (customers need them), then customers and regions;
    each is written to ``base_dir`` and read back."""
    orders = storage.write_and_read(build_clean_orders(ex.orders()), f"{base_dir}/{ORDERS_CLEAN}")
    customers = storage.write_and_read(
        build_clean_customers(ex.customers(), orders, ex.dialling(), as_of(as_of_date)),
        f"{base_dir}/{CUSTOMERS_CLEAN}")
    regions = storage.write_and_read(build_clean_regions(ex.regions()),
                                     f"{base_dir}/{REGIONS_CLEAN}")
    return CleanTables(orders, customers, regions, ex.dialling())


# ------------------------------------------------------------------ re-checks

def _code_set(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).alias("_code")).filter(F.col("_code").isNotNull()).distinct()


def _unmatched_codes(orders: DataFrame, parent: DataFrame, key: str, rule: str) -> DataFrame:
    counts = orders.groupBy(F.col("country_code_clean").alias("_cc")).agg(
        F.count(F.lit(1)).alias("_n"))
    joined = counts.join(_code_set(parent, key), F.col("_cc") == F.col("_code"), "left")
    return finding(joined, ORDERS_CLEAN, "country_code_clean", rule,
                   F.sum(F.when(F.col("_cc").isNotNull() & F.col("_code").isNull(), F.col("_n"))),
                   F.sum("_n"))


def recheck_findings(t: CleanTables, as_of_col: Column) -> DataFrame:
    """Defects left after cleaning, as findings over the cleaned tables."""
    cust = rule_findings(t.customers, CUSTOMERS_CLEAN, [
        Rule("email_clean", "lacks_at", ~F.col("email_clean").contains("@")),
        Rule("phone_number_clean", "lacks_plus", ~F.col("phone_number_clean").contains("+")),
        Rule("registration_date_clean", "future", F.col("registration_date_clean") > as_of_col),
        Rule("registration_date_clean", "before_birth",
             F.col("registration_date_clean") < F.col("birth_date_clean")),
    ])
    orders = rule_findings(t.orders, ORDERS_CLEAN, [
        Rule("days_to_ship", "negative", F.col("days_to_ship") < 0)])
    return union_all([
        cust, orders,
        _unmatched_codes(t.orders, t.regions, "country_code", "no_region"),
        _unmatched_codes(t.orders, t.dialling, "country_code", "no_dialling_code"),
    ])


# ------------------------------------------------------------ key validation

def _pk(df: DataFrame, table: str, key: str) -> DataFrame:
    return check_primary_key(df.select(key), [key]).select(
        F.lit(f"{table}.{key}").alias("constraint_name"),
        F.col(key).cast("string").alias("key_value"), F.col("n").cast("long"), "reason")


def _fk(child: DataFrame, child_table: str, col: str, parent: DataFrame, parent_table: str,
        key: str) -> DataFrame:
    return orphan_keys(child.select(col), [col], parent, [key]).select(
        F.lit(f"{child_table}.{col}->{parent_table}.{key}").alias("constraint_name"),
        F.col(col).cast("string").alias("key_value"), F.col("n").cast("long"),
        F.lit("orphan").alias("reason"))


def key_violations(t: CleanTables) -> DataFrame:
    """Every violation of the four primary and three foreign keys."""
    return union_all([
        _pk(t.orders, ORDERS_CLEAN, "order_id_clean"),
        _pk(t.customers, CUSTOMERS_CLEAN, "user_id"),
        _pk(t.regions, REGIONS_CLEAN, "country_code"),
        _pk(t.dialling, DIALLING_TABLE, "country_code"),
        _fk(t.orders, ORDERS_CLEAN, "user_id", t.customers, CUSTOMERS_CLEAN, "user_id"),
        _fk(t.orders, ORDERS_CLEAN, "country_code_clean", t.dialling, DIALLING_TABLE,
            "country_code"),
        _fk(t.orders, ORDERS_CLEAN, "country_code_clean", t.regions, REGIONS_CLEAN,
            "country_code"),
    ])


# --------------------------------------------------------------- quality log

def before_findings(ex: ShopExports, as_of_col: Column) -> DataFrame:
    orders, regions = ex.orders(), ex.regions()
    return union_all([audit_order_findings(orders, regions),
                      audit_customer_findings(ex.customers(), as_of_col),
                      audit_region_findings(regions, orders)])


#: Rules on text that cleaning turns into a date or a number.
TEXT_RULES = {"hyphen_format", "unparseable", "non_iso"}


def lost_text_findings(ex: ShopExports, as_of_col: Column) -> DataFrame:
    """The rules that only raw text can break, counted where the value was lost: raw rows that
    break the rule and have no cleaned value."""
    def lost(rules: list[Rule], repairs: dict[str, Column]) -> list[Rule]:
        return [Rule(r.column_name, r.rule, r.predicate & repairs[f"{r.column_name}_clean"].isNull())
                for r in rules if r.rule in TEXT_RULES]

    return rule_findings(ex.orders(), ORDER_TABLE, lost(order_rules(), order_repairs())).unionByName(
        rule_findings(ex.customers(), CUSTOMER_TABLE,
                      lost(customer_rules(as_of_col), customer_repairs(as_of_col))))


def after_findings(ex: ShopExports, t: CleanTables, as_of_col: Column) -> DataFrame:
    """The audit rules after cleaning, reported under the raw (table, column, rule): on the
    cleaned columns, or for rules on raw text as in :func:`lost_text_findings`."""
    o, c, r = t.orders, t.customers, t.regions
    order_rules = [
        Rule("order_id", "blank_value", tx.is_blank("order_id_clean")),
        Rule("user_id", "blank_value", tx.is_blank("user_id")),
        Rule("purchase_ts", "blank_value", F.col("purchase_ts_clean").isNull()),
        Rule("usd_price", "blank_value", F.col("usd_price_clean").isNull()),
        Rule("marketing_channel", "blank_value", tx.is_blank("marketing_channel_clean")),
        Rule("account_creation_method", "blank_value",
             tx.is_blank("account_creation_method_clean")),
        Rule("country_code", "blank_value", tx.is_blank("country_code_clean")),
        Rule("ship_ts", "shipped_before_purchase",
             F.col("ship_ts_clean") < F.col("purchase_ts_clean")),
        Rule("product_name", "misspelt_name",
             F.col("product_name_clean").startswith(d.MISSPELT_PREFIX)),
        Rule("usd_price", "zero_price", F.col("usd_price_clean") == 0),
        Rule("marketing_channel", "unknown_value", F.col("marketing_channel_clean") == d.UNKNOWN),
        Rule("account_creation_method", "unknown_value",
             F.col("account_creation_method_clean") == d.UNKNOWN),
    ]
    exact = o.groupBy("order_id_clean", "user_id", "product_id", "purchase_ts_clean") \
        .agg(F.count(F.lit(1)).alias("_n"))
    names = o.groupBy("product_id", "product_name_clean").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("product_id").agg(F.count("product_name_clean").alias("_names"),
                                   F.sum("_n").alias("_n"))
    ordered = union_all([
        rule_findings(o, ORDER_TABLE, order_rules),
        duplicate_key_finding(o, ORDER_TABLE, "order_id_clean")
        .withColumn("column_name", F.lit("order_id")),
        finding(exact, ORDER_TABLE, "order_id", "exact_duplicate", F.sum(F.col("_n") - 1),
                F.sum("_n")),
        finding(names, ORDER_TABLE, "product_id", "several_names",
                F.count_if(F.col("product_id").isNotNull() & (F.col("_names") > 1)),
                F.sum("_n")),
        no_region_finding(o, r, ORDER_TABLE, "country_code_clean")
        .withColumn("column_name", F.lit("country_code")),
    ])
    name, email, phone = F.col("name_clean"), F.col("email_clean"), F.col("phone_number_clean")
    birth, reg = F.col("birth_date_clean"), F.col("registration_date_clean")
    address = F.concat("address_street_clean", F.lit(", "), "address_city_clean")
    cleaned_customer_rules = [
        Rule("address", "upper_case", tx.is_upper(address)),
        Rule("address", "lower_case", tx.is_lower(address)),
        Rule("address", "excess_commas", tx.count_char(address, ",") > 1),
        Rule("name", "upper_case", tx.is_upper(name)),
        Rule("name", "lower_case", tx.is_lower(name)),
        Rule("name", "comma", name.contains(",")),
        Rule("name", "double_space", name.contains("  ")),
        Rule("name", "bad_format", ~tx.full_match(name, d.NAME_PATTERN)),
        Rule("email", "upper_case", tx.is_upper(email)),
        Rule("email", "lower_case", tx.is_lower(email)),
        Rule("email", "lacks_at", ~email.contains("@")),
        Rule("email", "typo", tx.contains_any(email, d.EMAIL_TYPO_NEEDLES)),
        Rule("phone_number", "bad_format", ~tx.full_match(phone, d.PHONE_PATTERN)),
        Rule("phone_number", "too_short", F.length(phone) < d.PHONE_MIN_LEN),
        Rule("phone_number", "has_letter", phone.rlike("[A-Za-z]")),
        Rule("birth_date", "placeholder", birth == F.lit(d.BIRTH_PLACEHOLDER).cast("date")),
        Rule("birth_date", "future", birth > as_of_col),
        Rule("registration_date", "future", reg > as_of_col),
        Rule("registration_date", "before_birth", reg < birth),
        Rule("bonus_member", "nonstandard", ~F.col("bonus_member_clean").isin("Yes", "No")),
    ]
    known = list(d.STANDARD_REGIONS) + list(d.REGION_MAPPING)
    region = F.col("region_clean")
    region_rules = [
        Rule("country_code", "blank_value", tx.is_blank("country_code")),
        Rule("region", "blank_value", tx.is_blank("region_clean")),
        Rule("region", "invalid_value", region == "X.x"),
        Rule("region", "alias_value", region == "North America"),
        Rule("region", "nonstandard", ~tx.is_blank("region_clean") & ~region.isin(known)),
    ]
    return union_all([
        ordered,
        rule_findings(c, CUSTOMER_TABLE, cleaned_customer_rules),
        lost_text_findings(ex, as_of_col),
        duplicate_key_finding(c, CUSTOMER_TABLE, "user_id", skip_blank=False),
        rule_findings(r, REGION_TABLE, region_rules),
        duplicate_key_finding(r, REGION_TABLE, "country_code", skip_blank=False),
        no_region_finding(o, r, REGION_TABLE, "country_code_clean", skip_blank=False)
        .withColumn("column_name", F.lit("country_code")),
    ])


def _strip_clean(c: Column) -> Column:
    return F.regexp_replace(c, "_clean$", "")


def build_quality_log(before: DataFrame, after: DataFrame, recheck: DataFrame,
                      notes: DataFrame) -> DataFrame:
    """One row per issue known from the audit or the hand-kept notes, with the
    counts before and after cleaning, the note's impact and action, and
    whether nothing is left."""
    key = ["table_name", "column_name", "rule"]
    mapped = recheck.select(_strip_clean(F.col("table_name")).alias("table_name"),
                            _strip_clean(F.col("column_name")).alias("column_name"),
                            "rule", "n_violations")
    after_all = (after.select(*key, "n_violations").unionByName(mapped)
                 .groupBy(*key).agg(F.max("n_violations").alias("n_after")))
    before_k = before.groupBy(*key).agg(F.max("n_violations").alias("n_before"))
    notes_k = notes.groupBy(*key).agg(F.first("impact").alias("impact"),
                                      F.first("action").alias("action"))
    issues = before_k.join(notes_k, key, "full")
    return (issues.join(after_all, key, "left")
            .select(*key, F.col("n_before").cast("long"), F.col("n_after").cast("long"),
                    "impact", "action",
                    F.when(F.col("n_after").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.col("n_after") == 0).alias("resolved")))


# ---------------------------------------------------------------------- jobs

def recheck_clean(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                  ) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    t = build_clean_tables(ex, as_of_date, ex.job_dir("recheck_clean", as_of_date))
    return recheck_findings(t, as_of(as_of_date)).select(*FINDINGS_COLUMNS)


def validate_keys(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                  ) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    t = build_clean_tables(ex, as_of_date, ex.job_dir("validate_keys", as_of_date))
    return key_violations(t)


def quality_log(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                ) -> DataFrame:
    """Build the cleaned tables, compare findings before and after, and write
    the quality log."""
    ex = ShopExports(spark, tables_dir)
    base = ex.job_dir("quality_log", as_of_date)
    t = build_clean_tables(ex, as_of_date, base)
    a = as_of(as_of_date)
    log = build_quality_log(before_findings(ex, a), after_findings(ex, t, a),
                            recheck_findings(t, a), ex.notes())
    return storage.write_and_read(log, f"{base}/quality_log")
