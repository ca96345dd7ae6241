"""Reports over the cleaned orders: revenue per region, and what wrong ship dates go along with."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators.placement import broadcast_if_small
from scrubjay.plans import sql_fragments as q
from scrubjay.plans.exports import ShopExports
from scrubjay.plans.orders import days_between, order_repairs
from scrubjay.plans.region_jobs import CLEAN_REGIONS_SQL
from scrubjay.plans.regions import build_clean_regions
from scrubjay.sources.storage import scratch_table

#: What the export repeats when it sends one sale several times.
SALE = ["order_id", "user_id", "product_id", "purchase_ts"]


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per region, over all order rows and over sales counted once.

    Rows without a date or a known region form groups of their own. A sale sent
    several times counts at its highest price.
    """
    ex, clean = ShopExports(spark, tables_dir), order_repairs()
    regions = (build_clean_regions(ex.regions()).groupBy("country_code")
               .agg(F.min("region_clean").alias("region")))
    rows = ex.orders().select(*SALE, clean["country_code_clean"].alias("country_code"),
                              F.trunc(clean["purchase_ts_clean"], "month").alias("month"),
                              clean["usd_price_clean"].alias("price"))
    sales = (rows.join(broadcast_if_small(regions), "country_code", "left")
             .groupBy("month", "region", *SALE)
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("all_prices"),
                  F.max("price").alias("price")))
    return sales.groupBy("month", "region").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("all_prices").cast("decimal(28,2)").alias("revenue_rows"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"))


def trace_ship_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often orders are shipped before their purchase, per value of each order
    attribute and of each two attributes, beside the share among all orders.

    Orders are counted once per combination of all attributes; only those counts are
    regrouped for the single attributes and the pairs.
    """
    clean = order_repairs()
    purchase = clean["purchase_ts_clean"]
    attributes = {
        "account_creation_method": clean["account_creation_method_clean"],
        "country_code": clean["country_code_clean"],
        "marketing_channel": clean["marketing_channel_clean"],
        "product_id": F.col("product_id"),
        "purchase_month": F.date_format(purchase, "yyyy-MM"),
        "purchase_platform": F.col("purchase_platform"),
        "ship_separator": F.nullif(F.regexp_extract("ship_ts", "[^0-9]", 0), F.lit("")),
    }
    counts = scratch_table(
        ShopExports(spark, tables_dir).orders()
        .select(*[c.alias(name) for name, c in attributes.items()],
                days_between(purchase, clean["ship_ts_clean"]).alias("days"))
        .filter(F.col("days").isNotNull()).groupBy(*attributes)
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("days") < 0).alias("n_wrong")))
    total = counts.agg(F.sum("n_orders").alias("orders"), F.sum("n_wrong").alias("wrong")).first()
    share = total.wrong / total.orders if total.wrong else None

    def group(a: str, b: str | None = None):
        return F.struct(F.lit(a).alias("attribute_a"), F.col(a).alias("value_a"),
                        F.lit(b).cast("string").alias("attribute_b"),
                        (F.col(b) if b else F.lit(None).cast("string")).alias("value_b"))

    groups = F.array(*[group(a) for a in attributes],
                     *[group(a, b) for a, b in combinations(attributes, 2)])
    rate = F.col("n_wrong") / F.col("n_orders")
    return (counts.select(F.inline(groups), "n_orders", "n_wrong")
            .groupBy("attribute_a", "value_a", "attribute_b", "value_b")
            .agg(F.sum("n_orders").alias("n_orders"), F.sum("n_wrong").alias("n_wrong"))
            .select("*", rate.alias("wrong_rate"),
                    (rate / F.lit(share).cast("double")).alias("lift")))


# The same questions in DuckDB SQL over the raw views.

REVENUE_BY_REGION_SQL = f"""
WITH regions AS (
  SELECT country_code, min(region_clean) AS region FROM ({CLEAN_REGIONS_SQL}) GROUP BY ALL),
priced AS (
  SELECT CAST(date_trunc('month', {q.purchase_date()}) AS DATE) AS month, region, order_id, user_id,
         product_id, purchase_ts, {q.price()} AS price
  FROM shop_orders o LEFT JOIN regions r ON {q.blank_to_null('o.country_code')} = r.country_code),
sales AS (SELECT month, region, max(price) AS price
          FROM priced GROUP BY month, region, order_id, user_id, product_id, purchase_ts),
by_row AS (SELECT month, region, count(*) AS n_rows, sum(price) AS revenue_rows
           FROM priced GROUP BY ALL),
by_sale AS (SELECT month, region, count(*) AS n_sales, sum(price) AS revenue,
                   count(*) FILTER (WHERE price IS NULL) AS n_unpriced FROM sales GROUP BY ALL)
SELECT a.month, a.region, n_rows, CAST(revenue_rows AS DECIMAL(28,2)) AS revenue_rows, n_sales,
       CAST(revenue AS DECIMAL(28,2)) AS revenue, n_unpriced
FROM by_row a JOIN by_sale b
  ON a.month IS NOT DISTINCT FROM b.month AND a.region IS NOT DISTINCT FROM b.region
"""

_ATTRIBUTES = ["account_creation_method", "country_code", "marketing_channel", "product_id",
               "purchase_month", "purchase_platform", "ship_separator"]
_SINGLE = [f"SELECT '{a}' AS attribute_a, {a} AS value_a, NULL AS attribute_b, NULL AS value_b, "
           "wrong FROM shipped" for a in _ATTRIBUTES]
_PAIRS = [f"SELECT '{a}', {a}, '{b}', {b}, wrong FROM shipped"
          for a, b in combinations(_ATTRIBUTES, 2)]

SHIP_ERROR_TRACES_SQL = f"""
WITH dated AS (
  SELECT {q.fill_blank('account_creation_method')} AS account_creation_method,
         {q.blank_to_null('country_code')} AS country_code,
         {q.fill_blank('marketing_channel')} AS marketing_channel, product_id,
         strftime({q.purchase_date()}, '%Y-%m') AS purchase_month, purchase_platform,
         regexp_extract(ship_ts, '[^0-9]') AS ship_separator,
         {q.day_first('ship_ts')} < {q.purchase_date()} AS wrong
  FROM shop_orders),
shipped AS (SELECT * FROM dated WHERE wrong IS NOT NULL),
grouped AS ({' UNION ALL '.join(_SINGLE + _PAIRS)})
SELECT attribute_a, value_a, attribute_b, value_b, count(*) AS n_orders,
       count(*) FILTER (WHERE wrong) AS n_wrong,
       count(*) FILTER (WHERE wrong) / count(*) AS wrong_rate,
       count(*) FILTER (WHERE wrong) / count(*)
         / nullif((SELECT count(*) FILTER (WHERE wrong) / count(*) FROM shipped), 0) AS lift
FROM grouped GROUP BY attribute_a, value_a, attribute_b, value_b
"""
