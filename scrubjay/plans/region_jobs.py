"""Jobs over the region lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators import checks
from scrubjay.operators.placement import broadcast_if_small
from scrubjay.operators.integrity import check_foreign_key
from scrubjay.plans import defaults as d
from scrubjay.plans import sql_fragments as q
from scrubjay.plans.exports import ShopExports, write_checked
from scrubjay.plans.orders import build_clean_orders, order_repairs
from scrubjay.plans.regions import (
    append_regions,
    audit_region_findings,
    build_clean_regions,
    recode_regions,
)
from scrubjay.sources import storage


def suspect_region_values(spark: SparkSession, tables_dir: str,
                          values: tuple[str, ...] = ("X.x", "North America")) -> DataFrame:
    return checks.find_values(ShopExports(spark, tables_dir).regions(), "region", values,
                              show=["country_code", "region"])


def audit_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return audit_region_findings(ex.regions(), ex.orders())


def clean_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the cleaned region lookup, then check its primary key and
    the foreign key from the cleaned order countries."""
    ex = ShopExports(spark, tables_dir)
    base = ex.job_dir("clean_regions")
    written = write_checked(build_clean_regions(ex.regions()), base + "/region_data_clean",
                            "region_data_clean", ["country_code"])
    orders = ex.orders().select(
        "order_id", order_repairs()["country_code_clean"].alias("country_code_clean"))
    storage.write_table(check_foreign_key(orders, ["country_code_clean"], written,
                                          ["country_code"]), base + "/order_region_fk_check")
    return written


def recode_region_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recode_regions(ShopExports(spark, tables_dir).regions())


def append_missing_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return append_regions(ShopExports(spark, tables_dir).regions(), d.EXTRA_REGIONS)


def orders_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders per cleaned region; unresolved or NULL countries form region NULL.

    Orders are counted per country first, so only one row per country meets
    the (size-checked, broadcast) lookup.
    """
    ex = ShopExports(spark, tables_dir)
    per_country = (build_clean_orders(ex.orders()).groupBy("country_code_clean")
                   .agg(F.count(F.lit(1)).alias("_n")))
    regions = broadcast_if_small(build_clean_regions(ex.regions()))
    joined = per_country.join(regions, per_country["country_code_clean"]
                              == regions["country_code"], "left")
    return joined.groupBy(F.col("region_clean").alias("region")).agg(
        F.sum("_n").cast("long").alias("n_orders"))


# ------------------------------------------------- DuckDB reference queries
# The same questions in DuckDB SQL over the raw ``country_regions`` and
# ``shop_orders`` views.

SUSPECT_REGION_VALUES_SQL = """
SELECT country_code, region FROM country_regions WHERE region IN ('X.x', 'North America')
"""

_RECODE = f"""CASE WHEN {q.blank('region')} THEN 'EMEA' WHEN region = 'X.x' THEN 'APAC'
     WHEN region = 'North America' THEN 'NA' ELSE region END"""

RECODED_REGIONS_SQL = f"SELECT country_code, {_RECODE} AS region_clean FROM country_regions"

CLEAN_REGIONS_SQL = f"""
SELECT country_code, {_RECODE} AS region_clean FROM country_regions
UNION ALL SELECT * FROM (VALUES ('AP', 'APAC'), ('EU', 'EMEA')) v(country_code, region_clean)
"""

APPENDED_REGIONS_SQL = """
SELECT country_code, region FROM country_regions
UNION ALL SELECT * FROM (VALUES ('AP', 'APAC'), ('EU', 'EMEA')) v(country_code, region)
"""

ORDERS_PER_REGION_SQL = f"""
WITH o AS (SELECT {q.blank_to_null('country_code')} AS cc FROM shop_orders),
r AS ({CLEAN_REGIONS_SQL})
SELECT r.region_clean AS region, count(*) AS n_orders
FROM o LEFT JOIN r ON o.cc = r.country_code GROUP BY ALL
"""

AUDIT_REGIONS_SQL = f"""
WITH s AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE {q.blank('country_code')}) AS code_blank,
    count(*) FILTER (WHERE {q.blank('region')}) AS region_blank,
    count(*) FILTER (WHERE region = 'X.x') AS invalid,
    count(*) FILTER (WHERE region = 'North America') AS alias,
    count(*) FILTER (WHERE NOT {q.blank('region')}
                     AND region NOT IN ('EMEA', 'APAC', 'LATAM', 'NA', 'X.x', 'North America'))
      AS nonstandard,
    (SELECT count(*) FROM (SELECT country_code FROM country_regions WHERE country_code IS NOT NULL
                           GROUP BY country_code HAVING count(*) > 1)) AS dup
  FROM country_regions
), o AS (
  SELECT count(*) AS n_orders,
         count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN (
           SELECT country_code FROM country_regions WHERE country_code IS NOT NULL)) AS orphans
  FROM shop_orders
)
SELECT 'region_data' AS table_name, column_name, rule, CAST(n AS BIGINT) AS n_violations,
       CAST(total AS BIGINT) AS n_rows
FROM s, o, LATERAL (VALUES
  ('country_code', 'duplicate_key', dup, n_rows), ('country_code', 'blank_value', code_blank, n_rows),
  ('region', 'blank_value', region_blank, n_rows), ('region', 'invalid_value', invalid, n_rows),
  ('region', 'alias_value', alias, n_rows), ('region', 'nonstandard', nonstandard, n_rows),
  ('country_code', 'no_region', orphans, n_orders)) AS t(column_name, rule, n, total)
"""
