"""The order export: cleaning and audit.

``build_clean_orders`` is the cleaning job: one narrow projection that parses
dates and prices and repairs categories, and one window that marks repeated
order ids. The window is the job's only shuffle; blank ids skip it.

``order_rules`` holds the single-row audit rules. The audit counts all of them
in one pass and adds the rules that need grouping (repeated ids, exact
repeats, product ids with several names, countries without a region), each
computed from a pre-aggregated grouping instead of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import dates as dt
from scrubjay.functions import numbers as num
from scrubjay.functions import text as tx
from scrubjay.operators.duplicates import mark_duplicate_ids
from scrubjay.operators.placement import broadcast_if_small
from scrubjay.operators.rules import Rule, finding, row_flags, rule_findings, union_all
from scrubjay.plans import defaults as d

ORDER_TABLE = "order_data"

CLEAN_ORDER_COLUMNS = [
    "user_id", "order_id_clean", "purchase_ts_clean", "ship_ts_clean", "product_name_clean",
    "product_id", "usd_price_clean", "marketing_channel_clean", "purchase_platform",
    "account_creation_method_clean", "country_code_clean", "days_to_ship",
]

# Output columns that order rows with equal loaded_at when ids are numbered.
TIE_COLUMNS = [
    "user_id", "product_id", "purchase_platform", "purchase_ts_clean", "ship_ts_clean",
    "product_name_clean", "usd_price_clean", "marketing_channel_clean",
    "account_creation_method_clean", "country_code_clean",
]


def purchase_date(c: str = "purchase_ts") -> Column:
    return dt.parse_purchase_date(c)


def ship_date(c: str = "ship_ts") -> Column:
    return dt.parse_day_first(c)


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(end, start).cast("int")


def order_repairs(prefix: str = d.MISSPELT_PREFIX, canonical: str = d.CANONICAL_MONITOR,
                  scale: int = d.PRICE_SCALE, fill: str = d.UNKNOWN) -> dict[str, Column]:
    """The per-column repairs of the order export (everything but the ids)."""
    return {
        "purchase_ts_clean": purchase_date("purchase_ts"),
        "ship_ts_clean": ship_date("ship_ts"),
        "product_name_clean": tx.canonicalize_prefix("product_name", prefix, canonical),
        "usd_price_clean": num.parse_price("usd_price", scale),
        "marketing_channel_clean": tx.fill_blank("marketing_channel", fill),
        "account_creation_method_clean": tx.fill_blank("account_creation_method", fill),
        "country_code_clean": tx.blank_to_null("country_code"),
    }


def build_clean_orders(orders: DataFrame, prefix: str = d.MISSPELT_PREFIX,
                       canonical: str = d.CANONICAL_MONITOR, scale: int = d.PRICE_SCALE,
                       fill: str = d.UNKNOWN, carry: Sequence[str] = (),
                       tiebreak: str | None = None, offset: str | None = None,
                       hot: list | None = None) -> DataFrame:
    """The cleaned order table: one row per raw row.

    Repeated non-blank ids are suffixed in ``loaded_at`` order (``_DUP``,
    ``_DUP2``, ...); dates and prices are typed; the misspelt product name is
    replaced; blank categories become ``unknown``; blank countries NULL;
    ``days_to_ship`` is ship minus purchase in days. ``tiebreak`` names a
    column (such as a landed row id) that orders rows with equal
    ``loaded_at``, making the suffixes repeatable. ``carry`` lists input
    columns passed through to the output; ``offset`` names an input column
    with the number of earlier occurrences of each id, and ``hot`` lists ids
    with very many rows (see
    :func:`scrubjay.operators.duplicates.mark_duplicate_ids`).
    """
    extra = [tiebreak] if tiebreak else []
    passed = [c for c in [*carry, *([offset] if offset else [])]
              if c not in ("order_id", "loaded_at", *extra)]
    repaired = orders.select(
        "user_id", "order_id", "product_id", "purchase_platform", "loaded_at", *extra, *passed,
        *[e.alias(n) for n, e in order_repairs(prefix, canonical, scale, fill).items()])
    # rows equal on every ordering column are identical in the output, so the
    # suffixes they receive are interchangeable and the result is repeatable
    order = [F.col("loaded_at"), *[F.col(c) for c in extra], *[F.col(c) for c in TIE_COLUMNS]]
    marked = mark_duplicate_ids(repaired, "order_id", order, out="order_id_clean", offset=offset,
                                hot=hot)
    cols = [F.col(c) for c in CLEAN_ORDER_COLUMNS[:-1]]
    cols.append(days_between(F.col("purchase_ts_clean"), F.col("ship_ts_clean"))
                .alias("days_to_ship"))
    cols += [F.col(c) for c in carry]
    return marked.select(*cols)


# ---------------------------------------------------------------- audit rules

def order_rules(prefix: str = d.MISSPELT_PREFIX, scale: int = d.PRICE_SCALE,
                include_user_blank: bool = True) -> list[Rule]:
    """Single-row rules of the raw order export."""
    purchase = purchase_date("purchase_ts")
    ship = ship_date("ship_ts")
    blank_cols = ["order_id", "user_id", "purchase_ts", "usd_price", "marketing_channel",
                  "account_creation_method", "country_code"]
    if not include_user_blank:
        blank_cols.remove("user_id")
    rules = [Rule(c, "blank_value", tx.is_blank(c)) for c in blank_cols]
    rules += [
        Rule("purchase_ts", "hyphen_format", F.col("purchase_ts").contains("-")),
        Rule("purchase_ts", "unparseable", ~tx.is_blank("purchase_ts") & purchase.isNull()),
        Rule("ship_ts", "unparseable", ~tx.is_blank("ship_ts") & ship.isNull()),
        Rule("ship_ts", "shipped_before_purchase", ship < purchase),
        Rule("product_name", "misspelt_name", F.col("product_name").startswith(prefix)),
        Rule("usd_price", "zero_price", num.is_zero_price("usd_price", scale)),
        Rule("usd_price", "unparseable",
             ~tx.is_blank("usd_price") & num.decimal_from_comma("usd_price", scale).isNull()),
        Rule("marketing_channel", "unknown_value", F.col("marketing_channel") == d.UNKNOWN),
        Rule("account_creation_method", "unknown_value",
             F.col("account_creation_method") == d.UNKNOWN),
    ]
    return rules


def region_code_set(regions: DataFrame, key: str = "country_code") -> DataFrame:
    """Distinct non-NULL region codes, as ``_code``."""
    return regions.select(F.col(key).alias("_code")).filter(F.col("_code").isNotNull()).distinct()


def no_region_finding(orders: DataFrame, regions: DataFrame, table_name: str = ORDER_TABLE,
                      column: str = "country_code", skip_blank: bool = True) -> DataFrame:
    """Order rows whose country matches no region code (blank codes skipped,
    or with ``skip_blank=False`` only NULL codes skipped)."""
    counts = orders.groupBy(F.col(column).alias("_cc")).agg(F.count(F.lit(1)).alias("_n"))
    codes = broadcast_if_small(region_code_set(regions))
    joined = counts.join(codes, F.col("_cc") == F.col("_code"), "left")
    eligible = ~tx.is_blank("_cc") if skip_blank else F.col("_cc").isNotNull()
    return finding(joined, table_name, column, "no_region",
                   F.sum(F.when(eligible & F.col("_code").isNull(), F.col("_n"))),
                   F.sum("_n"))


def duplicate_key_finding(df: DataFrame, table_name: str, key: str,
                          skip_blank: bool = True) -> DataFrame:
    """Distinct non-NULL (and, with ``skip_blank``, non-blank) key values held
    by more than one row."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    eligible = ~tx.is_blank("_k") if skip_blank else F.col("_k").isNotNull()
    return finding(counts, table_name, key, "duplicate_key",
                   F.count_if(eligible & (F.col("_n") > 1)), F.sum("_n"))


def audit_order_findings(orders: DataFrame, regions: DataFrame,
                         prefix: str = d.MISSPELT_PREFIX, scale: int = d.PRICE_SCALE
                         ) -> DataFrame:
    """Findings rows for every known defect of the raw order export."""
    single = rule_findings(orders, ORDER_TABLE, order_rules(prefix, scale))
    dup_key = duplicate_key_finding(orders, ORDER_TABLE, "order_id")
    exact = orders.groupBy("order_id", "user_id", "product_id", "purchase_ts") \
        .agg(F.count(F.lit(1)).alias("_n"))
    exact_dup = finding(exact, ORDER_TABLE, "order_id", "exact_duplicate",
                        F.sum(F.col("_n") - 1), F.sum("_n"))
    names = orders.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    per_id = names.groupBy("product_id").agg(
        F.count("product_name").alias("_names"), F.sum("_n").alias("_n"))
    several = finding(per_id, ORDER_TABLE, "product_id", "several_names",
                      F.count_if(F.col("product_id").isNotNull() & (F.col("_names") > 1)),
                      F.sum("_n"))
    no_region = no_region_finding(orders, regions)
    return union_all([single, dup_key, exact_dup, several, no_region])


def flag_order_rows(orders: DataFrame, regions: DataFrame, prefix: str = d.MISSPELT_PREFIX,
                    scale: int = d.PRICE_SCALE) -> DataFrame:
    """Raw order rows breaking at least one single-row rule, with a sorted
    array of ``column:rule`` flags. The region lookup is size-checked and
    broadcast, so the flags need no shuffle of the orders."""
    codes = broadcast_if_small(region_code_set(regions))
    tagged = orders.join(codes, orders["country_code"] == codes["_code"], "left")
    rules = order_rules(prefix, scale) + [
        Rule("country_code", "no_region", ~tx.is_blank("country_code") & F.col("_code").isNull())]
    flagged = tagged.select("user_id", "order_id", "loaded_at", row_flags(rules).alias("flags"))
    return flagged.filter(F.size("flags") > 0)
