"""Jobs over the raw order export. Each takes a Spark session and the folder
holding the exports and returns a DataFrame (lazy unless the job writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import numbers as num
from scrubjay.functions import text as tx
from scrubjay.operators import checks, profile
from scrubjay.operators import duplicates as dup
from scrubjay.operators.enrich import lookup_join
from scrubjay.operators.integrity import orphan_keys
from scrubjay.plans import defaults as d
from scrubjay.plans import sql_fragments as q
from scrubjay.plans.exports import ShopExports, write_checked
from scrubjay.plans.orders import (
    audit_order_findings,
    build_clean_orders,
    days_between,
    flag_order_rows,
    order_repairs,
    purchase_date,
    ship_date,
)
from scrubjay.sources import storage


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and key-check the cleaned order table (one row per raw row)."""
    ex = ShopExports(spark, tables_dir)
    raw = ex.orders()
    return write_checked(build_clean_orders(raw), ex.job_dir("clean_orders") + "/order_data_clean",
                         "order_data_clean", ["order_id_clean"], expected_rows=raw)


def shipped_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders shipped before they were bought, with the negative days."""
    clean = build_clean_orders(ShopExports(spark, tables_dir).orders())
    return checks.find_below(clean, "days_to_ship", 0, show=[
        "order_id_clean", "user_id", "purchase_ts_clean", "ship_ts_clean", "days_to_ship"])


def find_missing_purchase_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders whose purchase date is blank."""
    return checks.find_missing(ShopExports(spark, tables_dir).orders(), "purchase_ts",
                               show=["user_id", "order_id", "purchase_ts", "loaded_at"])


def mark_duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ids next to their unique, suffixed form."""
    orders = ShopExports(spark, tables_dir).orders().select("order_id", "user_id", "loaded_at")
    return dup.mark_duplicate_ids(orders, "order_id", ["loaded_at"], out="order_id_clean") \
        .select("order_id", "order_id_clean", "user_id", "loaded_at")


def parse_purchase_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id", "purchase_ts", purchase_date("purchase_ts").alias("purchase_ts_clean"))


def parse_ship_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id", "ship_ts", ship_date("ship_ts").alias("ship_ts_clean"))


def parse_prices(spark: SparkSession, tables_dir: str, scale: int = d.PRICE_SCALE) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id", "usd_price",
                    num.parse_price("usd_price", scale).alias("usd_price_clean"))


def canonicalize_product_names(spark: SparkSession, tables_dir: str,
                               prefix: str = d.MISSPELT_PREFIX,
                               canonical: str = d.CANONICAL_MONITOR) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id", "product_id", tx.canonicalize_prefix(
        "product_name", prefix, canonical).alias("product_name_clean"))


def fill_blank_categories(spark: SparkSession, tables_dir: str, value: str = d.UNKNOWN
                          ) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id",
                    tx.fill_blank("marketing_channel", value).alias("marketing_channel_clean"),
                    tx.fill_blank("account_creation_method", value)
                    .alias("account_creation_method_clean"))


def blank_country_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return o.select("order_id", tx.blank_to_null("country_code").alias("country_code_clean"))


def add_days_to_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    parsed = o.select("order_id", purchase_date("purchase_ts").alias("purchase_ts_clean"),
                      ship_date("ship_ts").alias("ship_ts_clean"))
    return parsed.withColumn("days_to_ship", days_between(F.col("purchase_ts_clean"),
                                                          F.col("ship_ts_clean")))


def rows_with_duplicate_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    return dup.rows_with_duplicate_key(
        o, ["order_id"], show=["user_id", "order_id", "purchase_ts", "product_id", "loaded_at"])


def marketing_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(ShopExports(spark, tables_dir).orders(), "marketing_channel")


def purchase_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(ShopExports(spark, tables_dir).orders(), "purchase_platform")


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.pair_counts(ShopExports(spark, tables_dir).orders(),
                               "product_name", "product_id")


def product_dependency_violations(spark: SparkSession, tables_dir: str,
                                  determinant: str = "product_name",
                                  dependent: str = "product_id") -> DataFrame:
    return profile.dependency_violations(ShopExports(spark, tables_dir).orders(),
                                         determinant, dependent)


def order_id_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders().select("order_id", "user_id", "loaded_at")
    return dup.number_occurrences(o, ["order_id"], ["loaded_at"])


def surplus_order_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["order_id", "user_id", "product_id", "purchase_ts"]
    o = ShopExports(spark, tables_dir).orders().select(*keys, "loaded_at")
    return dup.surplus_duplicates(o, keys, "loaded_at")


def orphan_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return orphan_keys(ex.orders(), ["country_code"], ex.regions(), ["country_code"])


def audit_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return audit_order_findings(ex.orders(), ex.regions())


def order_row_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag raw rows by the rules they break and write them to a quarantine table."""
    ex = ShopExports(spark, tables_dir)
    flagged = flag_order_rows(ex.orders(), ex.regions())
    return storage.write_and_read(flagged, ex.job_dir("order_row_flags") + "/order_quarantine")


def defects_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw country code: rows and the counts of the main order defects."""
    o = ShopExports(spark, tables_dir).orders()
    purchase = purchase_date("purchase_ts")
    days = days_between(purchase, ship_date("ship_ts"))
    return o.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(purchase.isNull()).alias("n_bad_purchase"),
        F.count_if(num.parse_price("usd_price").isNull()).alias("n_bad_price"),
        F.count_if(F.coalesce(days < 0, F.lit(False))).alias("n_before_purchase"),
        F.count_if(tx.is_blank("marketing_channel")).alias("n_blank_channel"))


def days_to_ship_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    days = days_between(purchase_date("purchase_ts"), ship_date("ship_ts")).alias("days_to_ship")
    return o.groupBy(days).agg(F.count(F.lit(1)).alias("n"))


def late_arrival_rows(orders: DataFrame, max_days: int = 7) -> DataFrame:
    """Rows whose landing date is more than ``max_days`` after the purchase date.

    A stateless filter, so it runs unchanged on a batch or a streaming frame.
    """
    purchase = purchase_date("purchase_ts")
    late = F.datediff(F.to_date("loaded_at"), F.col("purchase_date")).cast("int")
    return (orders.select("order_id", "user_id", purchase.alias("purchase_date"), "loaded_at")
            .withColumn("days_late", late)
            .filter(F.col("days_late") > max_days))


def late_arrivals(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    return late_arrival_rows(ShopExports(spark, tables_dir).orders(), max_days)


def customers_multi_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose orders carry several distinct non-blank country codes.

    ``(user, country)`` pairs are counted first, so the shared guest account
    reaches the per-user step as a handful of pre-counted rows.
    """
    o = ShopExports(spark, tables_dir).orders().filter(~tx.is_blank("country_code"))
    pairs = o.groupBy("user_id", "country_code").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_countries"), F.sum("_n").alias("n_orders"),
        F.array_sort(F.collect_list("country_code")).alias("countries"))
        .filter(F.col("n_countries") > 1))


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank order ids that appear under more than one user."""
    o = ShopExports(spark, tables_dir).orders().filter(~tx.is_blank("order_id"))
    pairs = o.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("order_id").agg(
        F.sum("_n").alias("n_rows"), F.count("user_id").alias("n_users"),
        F.array_sort(F.collect_list("user_id")).alias("users"))
        .filter(F.col("n_users") > 1))


def approx_price_quantiles(spark: SparkSession, tables_dir: str,
                           qs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    o = ShopExports(spark, tables_dir).orders()
    rep = order_repairs()
    prices = o.select(rep["product_name_clean"].alias("product_name_clean"),
                      rep["usd_price_clean"].alias("usd_price_clean"))
    out = profile.approx_quantiles(prices, "product_name_clean", "usd_price_clean", qs)
    return out.select("product_name_clean", "q", F.col("value").alias("price"),
                      F.col("n").cast("long"))


def frequent_accounts(spark: SparkSession, tables_dir: str, column: str = "user_id",
                      support: float = 0.01) -> DataFrame:
    return profile.frequent_values(ShopExports(spark, tables_dir).orders(), column, support)


def sample_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.001,
                      seed: int = 7) -> DataFrame:
    """Independent draw of raw orders; same input and seed give the same rows.

    A row's place in its file decides, so neither the cluster nor the way the
    scan is split changes the sample, and equal rows are drawn independently.
    """
    o = ShopExports(spark, tables_dir).orders()
    drawn = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)),
                   F.lit(2 ** 53)) < F.lit(int(fraction * 2 ** 53))
    return o.filter(drawn).select("user_id", "order_id", "purchase_ts", "usd_price", "loaded_at")


def attach_dialling_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders with the dialling code of their country (inner join)."""
    ex = ShopExports(spark, tables_dir)
    clean = build_clean_orders(ex.orders()).select("order_id_clean", "user_id",
                                                   "country_code_clean")
    codes = ex.dialling().select("country_code", "phone_code")
    return lookup_join(clean, codes, "country_code_clean", "country_code") \
        .select("order_id_clean", "user_id", "country_code_clean", "phone_code")


# ------------------------------------------------- DuckDB reference queries
# The same questions stated in DuckDB SQL over the raw ``shop_orders`` and
# ``country_regions`` views; the tests compare them with the Spark jobs.

SHIPPED_BEFORE_PURCHASE_SQL = f"""
WITH {q.CLEAN_ORDERS_CTE}
SELECT order_id_clean, user_id, purchase_ts_clean, ship_ts_clean, days_to_ship
FROM clean_orders WHERE days_to_ship < 0
"""

CLEAN_ORDERS_SQL = f"WITH {q.CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"

# Rows after the first (by loaded_at) of each group equal on the four columns.
SURPLUS_DUPLICATES_SQL = """
SELECT order_id, user_id, product_id, purchase_ts, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, user_id, product_id, purchase_ts
        ORDER BY loaded_at NULLS LAST) AS rn
      FROM shop_orders)
WHERE rn > 1
"""

MISSING_PURCHASE_DATES_SQL = f"""
SELECT user_id, order_id, purchase_ts, loaded_at FROM shop_orders WHERE {q.blank('purchase_ts')}
"""

PARSED_PURCHASE_DATES_SQL = f"""
SELECT order_id, purchase_ts, {q.purchase_date('purchase_ts')} AS purchase_ts_clean
FROM shop_orders
"""

PARSED_SHIP_DATES_SQL = f"""
SELECT order_id, ship_ts, {q.day_first('ship_ts')} AS ship_ts_clean FROM shop_orders
"""

PARSED_PRICES_SQL = f"""
SELECT order_id, usd_price, {q.price('usd_price')} AS usd_price_clean FROM shop_orders
"""

DAYS_TO_SHIP_DISTRIBUTION_SQL = f"""
SELECT CAST(date_diff('day', {q.purchase_date('purchase_ts')}, {q.day_first('ship_ts')})
            AS INTEGER) AS days_to_ship, count(*) AS n
FROM shop_orders GROUP BY ALL
"""

DEFECTS_BY_COUNTRY_SQL = f"""
SELECT country_code, count(*) AS n_rows,
       count(*) FILTER (WHERE {q.purchase_date('purchase_ts')} IS NULL) AS n_bad_purchase,
       count(*) FILTER (WHERE {q.price('usd_price')} IS NULL) AS n_bad_price,
       count(*) FILTER (WHERE {q.day_first('ship_ts')} < {q.purchase_date('purchase_ts')})
         AS n_before_purchase,
       count(*) FILTER (WHERE {q.blank('marketing_channel')}) AS n_blank_channel
FROM shop_orders GROUP BY country_code
"""

LATE_ARRIVALS_SQL = f"""
SELECT * FROM (
  SELECT order_id, user_id, {q.purchase_date('purchase_ts')} AS purchase_date, loaded_at,
         CAST(date_diff('day', {q.purchase_date('purchase_ts')}, CAST(loaded_at AS DATE))
              AS INTEGER) AS days_late
  FROM shop_orders) WHERE days_late > 7
"""

CUSTOMERS_MULTI_COUNTRY_SQL = f"""
SELECT user_id, count(DISTINCT country_code) AS n_countries, count(*) AS n_orders,
       list_sort(list_distinct(list(country_code))) AS countries
FROM shop_orders WHERE NOT {q.blank('country_code')}
GROUP BY user_id HAVING count(DISTINCT country_code) > 1
"""

ORDER_ID_CONFLICTS_SQL = f"""
SELECT order_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       list_sort(list_distinct(list(user_id))) AS users
FROM shop_orders WHERE NOT {q.blank('order_id')}
GROUP BY order_id HAVING count(DISTINCT user_id) > 1
"""

ORPHAN_COUNTRY_CODES_SQL = """
SELECT country_code, count(*) AS n FROM shop_orders
WHERE country_code IS NOT NULL AND country_code NOT IN (
  SELECT country_code FROM country_regions WHERE country_code IS NOT NULL)
GROUP BY country_code
"""

MARKETING_CHANNEL_COUNTS_SQL = """
SELECT marketing_channel AS value, count(*) AS n FROM shop_orders GROUP BY marketing_channel
"""

PURCHASE_PLATFORMS_SQL = "SELECT DISTINCT purchase_platform AS value FROM shop_orders"

PRODUCT_PAIR_COUNTS_SQL = """
SELECT product_name, product_id, count(*) AS n FROM shop_orders GROUP BY ALL
"""

PRODUCT_DEPENDENCY_VIOLATIONS_SQL = """
SELECT product_name AS determinant, count(DISTINCT product_id) AS n_dependents,
       list_sort(list_distinct(list(product_id))) AS dependents
FROM shop_orders WHERE product_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""

ROWS_WITH_DUPLICATE_ORDER_ID_SQL = """
SELECT user_id, order_id, purchase_ts, product_id, loaded_at FROM shop_orders
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                   GROUP BY order_id HAVING count(*) > 1)
"""

SURPLUS_ORDER_DUPLICATES_COUNT_SQL = """
SELECT sum(n - 1) AS surplus FROM (
  SELECT count(*) AS n FROM shop_orders GROUP BY order_id, user_id, product_id, purchase_ts)
"""

AUDIT_ORDERS_SQL = f"""
WITH o AS (
  SELECT *, {q.purchase_date('purchase_ts')} AS p, {q.day_first('ship_ts')} AS s,
         {q.decimal_from_comma('usd_price')} AS pr
  FROM shop_orders
), single AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE {q.blank('order_id')}) AS order_id_blank,
    count(*) FILTER (WHERE {q.blank('user_id')}) AS user_id_blank,
    count(*) FILTER (WHERE {q.blank('purchase_ts')}) AS purchase_blank,
    count(*) FILTER (WHERE {q.blank('usd_price')}) AS price_blank,
    count(*) FILTER (WHERE {q.blank('marketing_channel')}) AS channel_blank,
    count(*) FILTER (WHERE {q.blank('account_creation_method')}) AS method_blank,
    count(*) FILTER (WHERE {q.blank('country_code')}) AS country_blank,
    count(*) FILTER (WHERE contains(purchase_ts, '-')) AS hyphen,
    count(*) FILTER (WHERE NOT {q.blank('purchase_ts')} AND p IS NULL) AS purchase_bad,
    count(*) FILTER (WHERE NOT {q.blank('ship_ts')} AND s IS NULL) AS ship_bad,
    count(*) FILTER (WHERE s < p) AS before_purchase,
    count(*) FILTER (WHERE starts_with(product_name, '27inches')) AS misspelt,
    count(*) FILTER (WHERE pr = 0) AS zero_price,
    count(*) FILTER (WHERE NOT {q.blank('usd_price')} AND pr IS NULL) AS price_bad,
    count(*) FILTER (WHERE marketing_channel = 'unknown') AS channel_unknown,
    count(*) FILTER (WHERE account_creation_method = 'unknown') AS method_unknown
  FROM o
), multi AS (
  SELECT
    (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE NOT {q.blank('order_id')}
                           GROUP BY order_id HAVING count(*) > 1)) AS dup_key,
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shop_orders
       GROUP BY order_id, user_id, product_id, purchase_ts)) AS exact_dup,
    (SELECT count(*) FROM (SELECT product_id FROM shop_orders WHERE product_id IS NOT NULL
       GROUP BY product_id HAVING count(DISTINCT product_name) > 1)) AS several,
    (SELECT count(*) FROM shop_orders WHERE NOT {q.blank('country_code')}
       AND country_code NOT IN (SELECT country_code FROM country_regions
                                WHERE country_code IS NOT NULL)) AS no_region
)
SELECT 'order_data' AS table_name, column_name, rule, CAST(n AS BIGINT) AS n_violations,
       CAST(n_rows AS BIGINT) AS n_rows
FROM single, multi,
LATERAL (VALUES
  ('order_id', 'blank_value', order_id_blank), ('user_id', 'blank_value', user_id_blank),
  ('purchase_ts', 'blank_value', purchase_blank), ('usd_price', 'blank_value', price_blank),
  ('marketing_channel', 'blank_value', channel_blank),
  ('account_creation_method', 'blank_value', method_blank),
  ('country_code', 'blank_value', country_blank), ('purchase_ts', 'hyphen_format', hyphen),
  ('purchase_ts', 'unparseable', purchase_bad), ('ship_ts', 'unparseable', ship_bad),
  ('ship_ts', 'shipped_before_purchase', before_purchase),
  ('product_name', 'misspelt_name', misspelt), ('usd_price', 'zero_price', zero_price),
  ('usd_price', 'unparseable', price_bad),
  ('marketing_channel', 'unknown_value', channel_unknown),
  ('account_creation_method', 'unknown_value', method_unknown),
  ('order_id', 'duplicate_key', dup_key), ('order_id', 'exact_duplicate', exact_dup),
  ('product_id', 'several_names', several), ('country_code', 'no_region', no_region)
) AS t(column_name, rule, n)
"""

DIALLING_CODES_OF_ORDERS_SQL = f"""
WITH {q.CLEAN_ORDERS_CTE}
SELECT order_id_clean, user_id, country_code_clean, phone_code
FROM clean_orders JOIN dialling_codes ON country_code_clean = country_code
"""
