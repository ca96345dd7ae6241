"""A gate for the monthly deliveries of orders: defects that became unusually frequent hold a
delivery back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import broadcast_if_small
from scrubjay.plans.exports import ShopExports
from scrubjay.plans.orders import flag_order_rows, order_rules
from scrubjay.sources.storage import write_and_read, write_table

#: Earlier months that a delivery is compared with.
MONTHS_BEFORE = 12
#: Standard deviations, and rows on top of them, that a defect may exceed its expected count by.
DEVIATIONS, SPARE_ROWS = 3, 3


def _month() -> Column:
    return F.trunc("loaded_at", "month").alias("delivery_month")


def rows_of_new_values(orders: DataFrame, key: str) -> DataFrame:
    """``(delivery_month, n)``: rows whose non-blank ``key`` is in no earlier delivery."""
    return (orders.filter(~tx.is_blank(key)).groupBy(key, _month()).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(key).agg(F.min(F.struct("delivery_month", "n")).alias("first"))
            .groupBy("first.delivery_month").agg(F.sum("first.n").alias("n")))


def delivery_checks(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per delivery and check: how many rows it hits, the share expected from the twelve
    months before, and whether it fails.

    The checks are the row rules of the audit, product ids never delivered before, and order ids
    delivered before. Everything is counted inside the tasks first; what is compared over time
    has a row per month and check. Rows without a load time belong to no delivery.
    """
    dated = orders.filter("loaded_at IS NOT NULL")
    new_orders, new_products = (rows_of_new_values(dated, c) for c in ("order_id", "product_id"))
    totals = dated.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~tx.is_blank("order_id")).alias("with_id"))
    seen = (totals.join(new_orders, "delivery_month", "left")
            .select("delivery_month", F.lit("order_id:seen_before").alias("check_name"),
                    (F.col("with_id") - F.coalesce("n", F.lit(0))).alias("n")))
    flags = (flag_order_rows(dated, regions).select(_month(), F.explode("flags").alias("check_name"))
             .groupBy("delivery_month", "check_name").agg(F.count(F.lit(1)).alias("n")))
    hits = flags.unionByName(seen).unionByName(
        new_products.withColumn("check_name", F.lit("product_id:new_value")))
    names = [*[r.code for r in order_rules()], "country_code:no_region", "product_id:new_value",
             "order_id:seen_before"]
    number = F.year("delivery_month") * 12 + F.month("delivery_month")
    before = Window.partitionBy("check_name").orderBy(number).rangeBetween(-MONTHS_BEFORE, -1)
    n, p = F.col("n_rows"), F.col("expected_rate")
    most = n * p + DEVIATIONS * F.sqrt(n * p * (1 - p)) + SPARE_ROWS
    return (totals.select("delivery_month", "n_rows", F.explode(F.array(*map(F.lit, names))).alias("check_name"))
            .join(hits, ["delivery_month", "check_name"], "left")
            .withColumn("n_violations", F.coalesce("n", F.lit(0)))
            .withColumn("expected_rate", F.sum("n_violations").over(before) / F.sum("n_rows").over(before))
            .select("delivery_month", "check_name", "n_rows", "n_violations", "expected_rate",
                    (F.col("n_violations") > most).alias("failed")))


def gate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every monthly delivery of orders; write all order rows once, those of deliveries with
    a failed check under ``status=quarantined``, the others under ``status=accepted``.

    Both parts become visible together. Rows without a load time are quarantined.
    """
    ex = ShopExports(spark, tables_dir)
    base, orders = ex.job_dir("gate_deliveries"), ex.orders()
    checks = write_and_read(delivery_checks(orders, ex.regions()), f"{base}/checks")
    held = broadcast_if_small(checks.filter("failed").select("delivery_month").distinct()
                              .withColumn("held", F.lit(True)))
    status = F.when(F.col("held") | F.col("delivery_month").isNull(), "quarantined").otherwise("accepted")
    write_table(orders.withColumn("delivery_month", _month()).join(held, "delivery_month", "left")
                .select(*orders.columns, status.alias("status")), f"{base}/orders", ["status"])
    return checks
