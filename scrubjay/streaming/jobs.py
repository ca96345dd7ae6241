"""Checks over the raw order feed read as a stream.

The order export is read with the file stream source, so each new file that
lands is one more micro-batch. Results are committed per batch (see
:mod:`scrubjay.streaming.sinks`) under the job's folder; each call processes
what has arrived since the previous call and returns the result over all
rows so far, which equals the same question asked of the table at rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import broadcast_if_small
from scrubjay.plans.order_jobs import late_arrival_rows
from scrubjay.plans.orders import order_rules
from scrubjay.sources import storage
from scrubjay.sources.tables import DIALLING, REGIONS, read_order_stream, read_table
from scrubjay.streaming.sinks import read_batches, run_available

# Single-row order rules tracked per arrival day.
STREAM_RULES = [
    ("order_id", "blank_value"), ("purchase_ts", "blank_value"), ("usd_price", "blank_value"),
    ("marketing_channel", "blank_value"), ("account_creation_method", "blank_value"),
    ("country_code", "blank_value"), ("purchase_ts", "hyphen_format"),
    ("purchase_ts", "unparseable"), ("ship_ts", "unparseable"),
    ("ship_ts", "shipped_before_purchase"), ("product_name", "misspelt_name"),
    ("usd_price", "zero_price"),
]


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch for each key (update-mode output)."""
    newest = df.groupBy(*keys).agg(F.max("_batch_id").alias("_batch_id"))
    return df.join(newest, [*keys, "_batch_id"], "left_semi").drop("_batch_id")


def stream_defect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-arrival-day counts of single-row order defects.

    The state is one row per arrival day (a few thousand rows for years of
    data), updated by every micro-batch.
    """
    rules = {(r.column_name, r.rule): r for r in order_rules()}
    chosen = [rules[k] for k in STREAM_RULES]
    stream = read_order_stream(spark, tables_dir)
    counts = stream.groupBy(F.to_date("loaded_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"r{i}")
          for i, r in enumerate(chosen)])
    out = storage.job_dir(spark, "stream_defect_counts", tables_dir)
    run_available(counts, out, output_mode="update")
    schema = "arrival_day date, n_rows long, " + ", ".join(f"r{i} long" for i in range(len(chosen)))
    latest = _latest_per_key(read_batches(spark, out, schema), ["arrival_day"])
    rows = F.array(*[F.struct(F.lit(r.column_name).alias("column_name"),
                              F.lit(r.rule).alias("rule"), F.col(f"r{i}").alias("n_violations"))
                     for i, r in enumerate(chosen)])
    return latest.select("arrival_day", F.inline(rows), "n_rows")


def stream_orphan_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order country codes that the region or dialling lookup cannot resolve.

    Both lookups are static and size-checked before they are broadcast into
    the stream; the state is one row per distinct country code.
    """
    regions = read_table(spark, tables_dir, REGIONS).select(F.col("country_code").alias("_r")) \
        .filter(F.col("_r").isNotNull()).distinct()
    dialling = read_table(spark, tables_dir, DIALLING) \
        .select(F.col("country_code").alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    stream = read_order_stream(spark, tables_dir).filter(F.col("country_code").isNotNull())
    tagged = (stream.join(broadcast_if_small(regions), F.col("country_code") == F.col("_r"), "left")
              .join(broadcast_if_small(dialling), F.col("country_code") == F.col("_d"), "left"))
    counts = tagged.groupBy("country_code").agg(
        F.bool_or(F.col("_r").isNotNull()).alias("in_regions"),
        F.bool_or(F.col("_d").isNotNull()).alias("in_dialling"),
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded_at"))
    out = storage.job_dir(spark, "stream_orphan_countries", tables_dir)
    run_available(counts, out, output_mode="update")
    schema = ("country_code string, in_regions boolean, in_dialling boolean, n long, "
              "first_loaded_at timestamp_ntz")
    latest = _latest_per_key(read_batches(spark, out, schema), ["country_code"])
    return latest.filter(~F.col("in_regions") | ~F.col("in_dialling"))


def stream_duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank order ids held by more than one row, however late the repeat.

    Each micro-batch stores only its pre-aggregated ``(order_id, user_id)``
    counts; the answer merges them. No id is ever dropped from state by a
    watermark, and a hot id costs one row per user and batch.
    """
    stream = read_order_stream(spark, tables_dir).filter(~tx.is_blank("order_id"))

    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_id", "user_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"))

    out = storage.job_dir(spark, "stream_duplicate_order_ids", tables_dir)
    run_available(stream.select("order_id", "user_id", "loaded_at"), out, output_mode="append",
                  per_batch=partials)
    schema = ("order_id string, user_id string, n long, first_loaded_at timestamp_ntz, "
              "last_loaded_at timestamp_ntz")
    parts = read_batches(spark, out, schema).drop("_batch_id")
    per_user = parts.groupBy("order_id", "user_id").agg(
        F.sum("n").alias("n"), F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))
    return (per_user.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("n"), F.count("user_id").cast("long").alias("n_users"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))
        .filter(F.col("n") > 1))


def stream_late_arrivals(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """The late-arrival filter run over the order stream (stateless)."""
    stream = read_order_stream(spark, tables_dir)
    out = storage.job_dir(spark, "stream_late_arrivals", tables_dir, max_days)
    run_available(late_arrival_rows(stream, max_days), out, output_mode="append")
    schema = ("order_id string, user_id string, purchase_date date, "
              "loaded_at timestamp_ntz, days_late int")
    return read_batches(spark, out, schema).drop("_batch_id")

