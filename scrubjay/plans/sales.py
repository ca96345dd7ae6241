"""One row per sale out of an export that re-sends lines, and values that other orders supply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import hot_key_list, hot_keys, join_split_hot
from scrubjay.plans import defaults as d
from scrubjay.plans.exports import ShopExports
from scrubjay.plans.orders import order_repairs
from scrubjay.sources.storage import scratch_table, write_and_read, write_table
from scrubjay.sources.tables import ORDER_TEXT_COLUMNS

SALE_KEY = ["order_id", "user_id", "product_id", "purchase_ts"]


def sales_of_orders(orders: DataFrame) -> DataFrame:
    """One row per sale: the rows that agree in the raw text of ``SALE_KEY`` (NULLs equal).

    Every other column takes the cleaned value that was loaded last, the smallest one if
    several were loaded at once; NULL and ``unknown`` give way to any value. Equal lines are
    counted before their sale is put together, so a line may repeat any number of times.
    """
    fix = order_repairs()
    known = lambda c: F.when(fix[c] != d.UNKNOWN, fix[c])
    values = {
        "ship_date": fix["ship_ts_clean"], "product_name": fix["product_name_clean"],
        "usd_price": fix["usd_price_clean"], "marketing_channel": known("marketing_channel_clean"),
        "purchase_platform": F.col("purchase_platform"),
        "account_creation_method": known("account_creation_method_clean"),
        "country_code": fix["country_code_clean"]}
    versions = orders.groupBy(*ORDER_TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"))
    # the later a version was loaded, the smaller is its age
    age = F.expr("timestamp_ntz'2100-01-01' - last")
    latest = lambda v: F.min(F.when(v.isNotNull(), F.struct(age.isNull(), age, v.alias("value"))))
    sales = versions.groupBy(*SALE_KEY).agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"),
        *[latest(v)["value"].alias(name) for name, v in values.items()])
    return sales.fillna(d.UNKNOWN, ["marketing_channel", "account_creation_method"])


def sales_with_id_users(orders: DataFrame) -> DataFrame:
    """The sales of ``orders`` with ``n_id_users``: how many users have sales under the order id.

    Rows of an order id are brought together once; lines, sales and users are then counted
    where they are. Very frequent ids and NULL would fill a task: their lines are counted
    where they are read, and their few numbers of users are joined to the sales.
    """
    frequent = hot_key_list(hot_keys(orders, "order_id"), "order_id")
    spread = F.col("order_id").isNull() | (
        F.col("order_id").isin(frequent) if frequent else F.lit(False))
    an_id = Window.partitionBy("order_id")
    nth_user = F.dense_rank().over(an_id.orderBy(F.col("user_id").asc_nulls_last()))
    users = F.max(F.when(F.col("user_id").isNotNull(), F.col("n_id_users"))).over(an_id)
    together = sales_of_orders(orders.filter(~spread).repartition("order_id"))
    apart = orders.filter(spread)
    known = (apart.select("order_id", "user_id").distinct().groupBy(F.col("order_id").alias("id"))
             .agg(F.count("user_id").alias("n_id_users")))
    # a sale without an order id shares it with nobody
    alone = F.col("user_id").isNotNull().cast("long")
    together = (together.withColumn("n_id_users", nth_user)
                .withColumn("n_id_users", F.coalesce(users, F.lit(0)).cast("long")))
    return together.unionByName(
        sales_of_orders(apart).join(F.broadcast(known), F.col("order_id") == F.col("id"), "left")
        .withColumn("n_id_users", F.coalesce("n_id_users", alone)).drop("id"))


def consolidate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per sale with its latest known values, and apart from them, for review, the
    sales whose order id has several users."""
    ex = ShopExports(spark, tables_dir)
    base = ex.job_dir("consolidate_orders")
    counted = sales_with_id_users(ex.orders())
    first = [*SALE_KEY, "n_rows", "n_versions", "n_id_users"]
    sales = write_and_read(counted.select(*first, *[c for c in counted.columns if c not in first]),
                           f"{base}/sales")
    write_table(sales.filter("n_id_users > 1"), f"{base}/sales_under_shared_ids")
    return sales


def _favourite(value: str, which: Column | None = None) -> Column:
    """The most frequent ``value`` of a group of counted values (``n``), the smallest of equally
    frequent ones, with its count and that of all; ``which`` picks some of the group's rows."""
    which = F.lit(True) if which is None else which
    top = F.min(F.when(which, F.struct((-F.col("n")).alias("less"), F.col(value).alias("value"))))
    return F.struct(top["value"].cast("string").alias("new_value"), (-top["less"]).alias("n_agree"),
                    F.sum(F.when(which, F.col("n"))).alias("n_evidence"))


def _listed(**values: Column) -> Column:
    """Rows ``(column_name, value)``, for ``select``."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value"))
                              for name, value in values.items()]))


def missing_order_values(orders: DataFrame) -> DataFrame:
    """A row per missing country, account-creation method and price of each order row, with the
    value that most other orders give.

    Countries and methods come from orders of the same user, prices from those of the same
    product in the same month, or in any month if that has none. Evidence is counted per
    distinct value first, so a user or product with a large share of the orders stays small.
    """
    fix = order_repairs()
    rows = orders.select(
        "order_id", "user_id", "product_id", "loaded_at",
        F.trunc(fix["purchase_ts_clean"], "month").cast("string").alias("month"),
        fix["country_code_clean"].alias("country"), fix["usd_price_clean"].alias("price"),
        F.when(fix["account_creation_method_clean"] != d.UNKNOWN,
               fix["account_creation_method_clean"]).alias("method"))
    names = {"country_code": "country", "account_creation_method": "method", "usd_price": "price"}
    per_user = scratch_table(
        rows.select("user_id", _listed(country=F.col("country"), method=F.col("method")))
        .filter("user_id IS NOT NULL AND value IS NOT NULL")
        .groupBy("user_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id").agg(*[_favourite("value", F.col("column_name") == c).alias(f"by_{c}")
                                  for c in ("country", "method")]))
    # the empty month stands for all months
    per_product = scratch_table(
        rows.filter(F.col("price").isNotNull() & ~tx.is_blank("product_id"))
        .groupBy("product_id", "month", "price").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("month", F.explode(F.array_compact(F.array(F.col("month"), F.lit("")))))
        .groupBy("product_id", "month", "price").agg(F.sum("n").alias("n"))
        .groupBy("product_id", "month").agg(_favourite("price").alias("best"))
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "best"))).alias("by_month")))
    missing = rows.withColumn("missing", F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(name)) for name, c in names.items()]))
        ).filter(F.size("missing") > 0).drop(*names.values())
    known = join_split_hot(join_split_hot(missing, per_user, "user_id", "left"),
                           per_product, "product_id", "left")
    price = F.coalesce(F.try_element_at("by_month", F.col("month")),
                       F.try_element_at("by_month", F.lit("")))
    found = (F.when(F.col("column_name") == "country_code", F.col("by_country"))
             .when(F.col("column_name") == "usd_price", price).otherwise(F.col("by_method")))
    return (known.withColumn("column_name", F.explode("missing")).withColumn("found", found)
            .select("order_id", "user_id", "product_id", "loaded_at", "column_name", "found.new_value",
                    *[F.coalesce(f"found.{n}", F.lit(0)).alias(n) for n in ("n_agree", "n_evidence")]))


def recover_missing_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing countries, account-creation methods and prices of orders, as other orders give them."""
    return missing_order_values(ShopExports(spark, tables_dir).orders())
