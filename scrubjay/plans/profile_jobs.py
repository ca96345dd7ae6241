"""First-look profiles of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators.dependencies import column_dependencies
from scrubjay.operators.profile import approx_distinct_profile, column_profile
from scrubjay.operators.rules import union_all
from scrubjay.plans.exports import ShopExports
from scrubjay.sources.tables import CUSTOMERS, DIALLING, ORDERS, REGIONS


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, exact distinct values and lengths of every text column."""
    ex = ShopExports(spark, tables_dir)
    return union_all([
        column_profile(ex.orders(), ORDERS), column_profile(ex.customers(), CUSTOMERS),
        column_profile(ex.regions(), REGIONS), column_profile(ex.dialling(), DIALLING)])


def approx_distinct_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per text column of the two large exports."""
    ex = ShopExports(spark, tables_dir)
    return approx_distinct_profile(ex.orders(), ORDERS).unionByName(
        approx_distinct_profile(ex.customers(), CUSTOMERS))


def discover_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the orders and of the customers determine which others."""
    ex = ShopExports(spark, tables_dir)
    named = [column_dependencies(table).select(F.lit(name).alias("table_name"), "*")
             for name, table in ((ORDERS, ex.orders()), (CUSTOMERS, ex.customers()))]
    return named[0].unionByName(named[1])
