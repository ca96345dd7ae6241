"""Access to one folder of raw shop exports, plus the write-and-check steps
that every cleaning job shares."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.dates import as_of_column
from scrubjay.operators.integrity import check_primary_key
from scrubjay.sources import storage
from scrubjay.sources.tables import (
    CUSTOMERS,
    DIALLING,
    NOTES,
    OLD_CUSTOMERS,
    ORDERS,
    REGIONS,
    VISITS,
    read_table,
)

log = logging.getLogger("scrubjay")


class ShopExports:
    """The raw tables of one export folder, read with explicit schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def orders(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, ORDERS)

    def customers(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, CUSTOMERS)

    def old_customers(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, OLD_CUSTOMERS)

    def regions(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, REGIONS)

    def dialling(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, DIALLING)

    def notes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, NOTES)

    def visits(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, VISITS)

    def job_dir(self, job: str, *params: object) -> str:
        return storage.job_dir(self.spark, job, self.tables_dir, *params)


def as_of(value: str | None) -> Column:
    return as_of_column(value)


def write_checked(df: DataFrame, table_dir: str, table_name: str, keys: list[str] | None,
                  expected_rows: DataFrame | None = None) -> DataFrame:
    """Write a cleaned table as a new version that passed its checks.

    * ``keys``: the primary key check is written beside the table
      (``<table_dir>_key_check``) and its violations are logged.
    * ``expected_rows``: the written row count must equal this frame's count,
      otherwise the job fails and readers keep seeing the version before.
    """
    spark = df.sparkSession

    def same_count(written: DataFrame) -> None:
        got, want = written.count(), expected_rows.count()
        if got != want:
            raise RuntimeError(f"{table_name}: wrote {got} rows, input has {want}")

    written = spark.read.parquet(storage.write_table(
        df, table_dir, check=None if expected_rows is None else same_count))
    if keys:
        report = storage.write_and_read(check_primary_key(written, keys),
                                        f"{table_dir}_key_check")
        bad = report.agg(F.count(F.lit(1))).first()[0]
        if bad:
            log.warning("%s: primary key %s has %d violating values", table_name, keys, bad)
    return spark.read.parquet(storage.latest_version(spark, table_dir))
