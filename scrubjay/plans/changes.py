"""What cleaning changed: every old value beside the new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.enrich import impute_phone_prefix
from scrubjay.operators.rules import union_all
from scrubjay.plans import defaults as d
from scrubjay.plans.customers import CUSTOMER_TABLE, customer_repairs
from scrubjay.plans.exports import ShopExports, as_of
from scrubjay.plans.orders import ORDER_TABLE, build_clean_orders, order_repairs
from scrubjay.plans.regions import REGION_TABLE
from scrubjay.sources.storage import scratch_table, write_and_read


def changed_values(rows: DataFrame, table_name: str, changes: dict[str, tuple[str, Column]]) -> DataFrame:
    """Count the rows per changed value. ``changes`` names, per reported column, the column with
    the old value and the new value; values are compared as text, and NULL equals only NULL.

    ``kind`` is ``lost`` if text became NULL, ``filled`` if a blank became text, else ``rewritten``.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(old).alias("old_value"),
                               new.cast("string").alias("new_value"))
                      for name, (old, new) in changes.items()])
    kind = (F.when(~tx.is_blank("old_value") & F.col("new_value").isNull(), "lost")
            .when(tx.is_blank("old_value") & ~tx.is_blank("new_value"), "filled").otherwise("rewritten"))
    return (rows.select(F.inline(pairs)).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "old_value", "new_value",
                    "n_rows", kind.alias("kind")))


def order_changes(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Changes of the order export; ``clean`` holds each order id beside its unique form."""
    repairs = {name.removesuffix("_clean"): new for name, new in order_repairs().items()}
    return changed_values(orders, ORDER_TABLE, {c: (c, new) for c, new in repairs.items()}).unionByName(
        changed_values(clean, ORDER_TABLE, {"order_id": ("order_id", F.col("order_id_clean"))}))


def customer_changes(customers: DataFrame, clean_orders: DataFrame, codes: DataFrame,
                     as_of_col: Column) -> DataFrame:
    """Changes of the customer export. The new address is street and city, joined by a comma."""
    repaired = impute_phone_prefix(customers.withColumns(customer_repairs(as_of_col)),
                                   "phone_normalized", clean_orders, codes)
    new = {c: F.col(f"{c}_clean") for c in ("name", "email", "phone_number", "birth_date",
                                            "registration_date", "bonus_member")}
    new["address"] = F.concat("address_street_clean", F.lit(", "), "address_city_clean")
    return changed_values(repaired, CUSTOMER_TABLE, {c: (c, value) for c, value in new.items()})


def region_changes(regions: DataFrame) -> DataFrame:
    """Changes of the region lookup, with both columns of each added country."""
    added = regions.sparkSession.createDataFrame(
        [(None, None, *row) for row in d.EXTRA_REGIONS],
        "country_code string, region string, new_code string, new_region string")
    recoded = regions.select("country_code", "region", F.col("country_code").alias("new_code"),
                             tx.recode("region", d.REGION_MAPPING, d.REGION_BLANK).alias("new_region"))
    return changed_values(recoded.unionByName(added), REGION_TABLE, {
        "country_code": ("country_code", F.col("new_code")), "region": ("region", F.col("new_region"))})


def cleaning_change_log(spark: SparkSession, tables_dir: str, as_of_date: str | None = None) -> DataFrame:
    """Write a log of all values that cleaning changes in orders, customers and regions.

    Order ids and phone numbers depend on other rows; all other values are compared while the
    export is read.
    """
    ex = ShopExports(spark, tables_dir)
    clean = scratch_table(build_clean_orders(ex.orders(), carry=["order_id"]).select(
        "order_id", "order_id_clean", "user_id", "purchase_ts_clean", "country_code_clean"))
    log = union_all([order_changes(ex.orders(), clean),
                     customer_changes(ex.customers(), clean, ex.dialling(), as_of(as_of_date)),
                     region_changes(ex.regions())])
    return write_and_read(log, f"{ex.job_dir('cleaning_change_log', as_of_date)}/change_log")
