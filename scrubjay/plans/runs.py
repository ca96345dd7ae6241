"""Restartable runs: landing, the full cleaning run and incremental cleaning.

Every step writes its table as a committed version (see
:mod:`scrubjay.sources.storage`). A run keeps its tables in a folder keyed by
its input files and parameters; running it again after a stop reuses the
committed steps and redoes only the unfinished ones, so no output is doubled.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import fits_broadcast, hot_key_list, hot_keys, join_split_hot
from scrubjay.operators.rules import union_all
from scrubjay.plans import quality
from scrubjay.plans.customers import build_clean_customers
from scrubjay.plans.exports import ShopExports, as_of
from scrubjay.plans.orders import CLEAN_ORDER_COLUMNS, build_clean_orders
from scrubjay.plans.regions import build_clean_regions
from scrubjay.sources import storage
from scrubjay.sources.tables import (
    CUSTOMERS,
    DIALLING,
    NOTES,
    ORDERS,
    REGIONS,
    read_table,
    table_path,
    with_row_id,
)

LANDED_TABLES = [ORDERS, CUSTOMERS, REGIONS, DIALLING]


def _step(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Reuse the committed table in ``folder`` or build, write and commit it."""
    path = storage.latest_version(spark, folder)
    if path is None:
        path = storage.write_table(build(), folder)
    return spark.read.parquet(path)


def land_tables(spark: SparkSession, tables_dir: str, target_dir: str,
                reuse: bool = False) -> dict[str, DataFrame]:
    """Land each raw export with its explicit schema and a ``row_id`` as a new
    committed version (or reuse a committed one with ``reuse``)."""
    landed = {}
    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: with_row_id(read_table(spark, tables_dir, name))

    for name in LANDED_TABLES:
        folder = f"{target_dir}/{name}"
        build = reader(name)
        if reuse:
            landed[name] = _step(spark, folder, build)
        else:
            landed[name] = storage.write_and_read(build(), folder)
    return landed


def land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the four raw exports unchanged plus a row identity; returns the
    landed orders. A rerun writes a new version that replaces the old one."""
    job = storage.job_dir(spark, "land_raw_exports", tables_dir)
    return land_tables(spark, tables_dir, job)[ORDERS]


# -------------------------------------------------------------- full run

def full_cleaning_run(spark: SparkSession, tables_dir: str, as_of_date: str | None = None,
                      stop_after: str | None = None) -> DataFrame:
    """Land, audit, clean orders, then customers and regions, validate keys,
    re-check and write the quality log - resuming after any stop.

    Returns one row per written table with its row count and the number of
    key violations whose constraint starts with that table. ``stop_after``
    ends the run early after the named step (used to exercise restarts).
    """
    as_of_date = as_of_date or _dt.date.today().isoformat()
    sig = storage.input_signature(
        spark, [table_path(tables_dir, t) for t in LANDED_TABLES + [NOTES]])
    run = storage.job_dir(spark, "full_cleaning_run", tables_dir, as_of_date, sig)
    a = as_of(as_of_date)

    landed = land_tables(spark, tables_dir, f"{run}/landed", reuse=True)
    ex = _LandedExports(spark, tables_dir, landed)
    if stop_after == "land":
        return _summary(spark, {}, None)
    before = _step(spark, f"{run}/audit_findings", lambda: quality.before_findings(ex, a))
    if stop_after == "audit":
        return _summary(spark, {}, None)
    orders = _step(spark, f"{run}/order_data_clean",
                   lambda: build_clean_orders(landed[ORDERS], tiebreak="row_id"))
    if stop_after == "clean_orders":
        return _summary(spark, {}, None)
    customers = _step(spark, f"{run}/customer_data_clean", lambda: build_clean_customers(
        landed[CUSTOMERS], orders, landed[DIALLING], a))
    regions = _step(spark, f"{run}/region_data_clean",
                    lambda: build_clean_regions(landed[REGIONS]))
    t = quality.CleanTables(orders, customers, regions, landed[DIALLING])
    keys = _step(spark, f"{run}/key_violations", lambda: quality.key_violations(t))
    if stop_after == "validate_keys":
        return _summary(spark, {}, None)
    recheck = _step(spark, f"{run}/recheck_findings", lambda: quality.recheck_findings(t, a))
    log = _step(spark, f"{run}/quality_log", lambda: quality.build_quality_log(
        before, quality.after_findings(ex, t, a), recheck, ex.notes()))
    tables = {quality.ORDERS_CLEAN: orders, quality.CUSTOMERS_CLEAN: customers,
              quality.REGIONS_CLEAN: regions, "quality_log": log}
    return _summary(spark, tables, keys)


class _LandedExports(ShopExports):
    """Exports served from the landed copies (notes come from the source)."""

    def __init__(self, spark: SparkSession, tables_dir: str, landed: dict[str, DataFrame]):
        super().__init__(spark, tables_dir)
        self._landed = landed

    def orders(self) -> DataFrame:
        return self._landed[ORDERS].drop("row_id")

    def customers(self) -> DataFrame:
        return self._landed[CUSTOMERS].drop("row_id")

    def regions(self) -> DataFrame:
        return self._landed[REGIONS].drop("row_id")

    def dialling(self) -> DataFrame:
        return self._landed[DIALLING].drop("row_id")


def _summary(spark: SparkSession, tables: dict[str, DataFrame], keys: DataFrame | None
             ) -> DataFrame:
    schema = "table_name string, n_rows long, n_key_violations long"
    if not tables:
        return spark.createDataFrame([], schema)
    counts = union_all([df.agg(F.lit(name).alias("table_name"),
                               F.count(F.lit(1)).alias("n_rows"))
                        for name, df in tables.items()])
    per_table = keys.groupBy(F.substring_index("constraint_name", ".", 1).alias("table_name")) \
        .agg(F.count(F.lit(1)).alias("_kv"))
    return (counts.join(per_table, "table_name", "left")
            .select("table_name", F.col("n_rows").cast("long"),
                    F.when(F.col("table_name") == "quality_log", F.lit(0))
                    .otherwise(F.coalesce("_kv", F.lit(0))).cast("long")
                    .alias("n_key_violations")))


# ------------------------------------------------------ incremental cleaning

_UNTIL = "_UNTIL-"
_MOMENT = "%Y%m%dT%H%M%S%f"


def _landed(after: _dt.datetime | None, until: _dt.datetime | None = None) -> Column:
    """Rows landed after one moment and up to another."""
    def at(moment: _dt.datetime) -> Column:
        return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")

    rows = F.lit(True) if after is None else F.col("loaded_at") > at(after)
    return rows if until is None else rows & (F.col("loaded_at") <= at(until))


def incremental_clean_orders(spark: SparkSession, tables_dir: str, batch_days: int = 365,
                             max_batches: int | None = None) -> DataFrame:
    """Bring the cleaned order table up to date, batch by batch of ``loaded_at``.

    Only rows landed after the last committed batch are cleaned. A backlog is cut
    into batches of at most ``batch_days`` days of arrival; each is cleaned, written
    and committed before the next one starts, so a stop costs one batch at most. An
    id seen in earlier batches continues its count from the id counts kept beside
    each batch. If rows have been added since to the span of the newest batch, that
    batch is cleaned again in place. ``max_batches`` handles at most that many
    pending batches (a planned stop). Returns the cleaned table as committed.
    """
    state = storage.job_dir(spark, "incremental_clean_orders", tables_dir, batch_days)
    raw = read_table(spark, tables_dir, ORDERS)
    done = _committed_batches(spark, state)
    ends = sorted(done)
    window = F.floor(F.unix_date(F.to_date("loaded_at")) / batch_days)
    pending = sorted(r["until"] for r in raw.filter(_landed(ends[-1] if ends else None))
                     .groupBy(window).agg(F.max("loaded_at").alias("until")).collect())
    if ends:
        newest = raw.filter(_landed(ends[-2] if len(ends) > 1 else None, ends[-1]))
        if newest.count() != spark.read.parquet(f"{done[ends[-1]]}/rows").count():
            pending.insert(0, ends.pop())
    pending = pending[:max_batches]
    if pending:
        backlog = raw.filter(_landed(ends[-1] if ends else None, pending[-1]))
        hot = hot_key_list(hot_keys(backlog, "order_id"), "order_id") or []
    for until in pending:
        # cleaning reads a batch several times, the whole export only once
        rows, scratch = storage.scratch_write(raw.filter(_landed(ends[-1] if ends else None, until)))
        done[until] = _clean_batch(spark, rows, until, state, [done[e] for e in ends], hot)
        storage.drop_scratch(spark, scratch)
        ends.append(until)
    if not done:
        return spark.createDataFrame([], build_clean_orders(raw).schema)
    return (spark.read.parquet(*[f"{folder}/rows" for folder in done.values()])
            .select(*CLEAN_ORDER_COLUMNS))


def _committed_batches(spark: SparkSession, state: str) -> dict[_dt.datetime, str]:
    """Folder of each committed batch by its last ``loaded_at`` (latest commit wins)."""
    out: dict[_dt.datetime, str] = {}
    for name in sorted(storage.list_names(spark, f"{state}/progress")):
        if name.startswith(_UNTIL):
            until, stamp = name[len(_UNTIL):].split("-", 1)
            out[_dt.datetime.strptime(until, _MOMENT)] = f"{state}/attempts/{stamp}"
    return out


def _clean_batch(spark: SparkSession, rows: DataFrame, until: _dt.datetime, state: str,
                 earlier: list[str], hot: list) -> str:
    """Clean and commit one batch; returns its folder. ``hot`` lists ids with very many rows."""
    stamp = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    folder = f"{state}/attempts/{stamp}"
    counts = (rows.filter(~tx.is_blank("order_id")).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("n")))
    counts.write.mode("errorifexists").parquet(f"{folder}/ids")
    if earlier:
        prior = spark.read.parquet(*[f"{path}/ids" for path in earlier])
        ids = spark.read.parquet(f"{folder}/ids").select("order_id")
        if fits_broadcast(ids):
            # a small batch picks its ids from the long history before that is shuffled
            prior = prior.join(F.broadcast(ids), "order_id", "left_semi")
        prior = prior.groupBy("order_id").agg(F.sum("n").alias("_prior"))
        rows = join_split_hot(rows, prior, "order_id", "left", hot)
    cleaned = build_clean_orders(rows, offset="_prior" if earlier else None, hot=hot)
    cleaned.write.mode("errorifexists").parquet(f"{folder}/rows")
    storage.mark(spark, f"{state}/progress", f"{_UNTIL}{until.strftime(_MOMENT)}-{stamp}")
    return folder
