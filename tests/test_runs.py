"""Restartable runs: incremental cleaning, the full run, landing and streams."""

import tempfile

import pytest
from pyspark.sql import functions as F

from scrubjay.plans import order_jobs, runs
from scrubjay.plans.orders import CLEAN_ORDER_COLUMNS, build_clean_orders
from scrubjay.plans.exports import ShopExports
from scrubjay.sources.tables import ORDER_TEXT_COLUMNS
from scrubjay.streaming import jobs as stream_jobs
from tests.compare import rows_of_spark


@pytest.fixture()
def fresh_work(spark):
    """A new work folder for jobs that keep state between calls."""
    spark.conf.set("scrubjay.work.dir", tempfile.mkdtemp(prefix="scrubjay-run-"))
    yield
    spark.conf.unset("scrubjay.work.dir")


def test_incremental_equals_full_rebuild_with_stops(spark, sf0001, fresh_work):
    full = build_clean_orders(ShopExports(spark, sf0001).orders())
    # a planned stop after every two batches, resumed until nothing is pending
    for _ in range(40):
        got = runs.incremental_clean_orders(spark, sf0001, batch_days=60, max_batches=2)
        if got.count() == full.count():
            break
    again = runs.incremental_clean_orders(spark, sf0001, batch_days=60)
    assert rows_of_spark(again) == rows_of_spark(full.select(*CLEAN_ORDER_COLUMNS))


def _write_orders(orders, folder):
    orders.write.mode("append").parquet(f"{folder}/shop_orders.parquet")


def test_incremental_in_one_call_matches_other_batching(spark, sf0001, fresh_work, tmp_path):
    # all rows in their order, but landed within months, so that weeks are few
    start = F.lit("2019-01-01").cast("timestamp")
    pace = F.timestamp_micros(F.unix_micros(start) + F.floor(
        (F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(start)) / 40))
    _write_orders(ShopExports(spark, sf0001).orders()
                  .withColumn("loaded_at", pace.cast("timestamp_ntz")), tmp_path)
    a = runs.incremental_clean_orders(spark, str(tmp_path), batch_days=7)
    b = runs.incremental_clean_orders(spark, str(tmp_path), batch_days=1000)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_incremental_keeps_the_first_batch_when_the_second_fails(spark, sf0001, fresh_work,
                                                                 monkeypatch):
    mark, marked = runs.storage.mark, []

    def fail_on_second(spark, folder, name):
        if marked:
            raise RuntimeError("stopped")
        marked.append(name)
        mark(spark, folder, name)

    monkeypatch.setattr(runs.storage, "mark", fail_on_second)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.incremental_clean_orders(spark, sf0001, batch_days=1000)
    monkeypatch.undo()
    orders = ShopExports(spark, sf0001).orders()
    kept = runs.incremental_clean_orders(spark, sf0001, batch_days=1000, max_batches=0).count()
    assert 0 < kept < orders.count()
    full = runs.incremental_clean_orders(spark, sf0001, batch_days=1000)
    assert rows_of_spark(full) == rows_of_spark(build_clean_orders(orders))


def test_incremental_cleans_only_what_landed_since(spark, sf0001, fresh_work, tmp_path,
                                                   monkeypatch):
    orders = ShopExports(spark, sf0001).orders()
    late = F.col("loaded_at") >= F.lit("2024-12-01").cast("timestamp_ntz")
    _write_orders(orders.filter(~late), tmp_path)
    runs.incremental_clean_orders(spark, str(tmp_path), batch_days=3000)
    cleaned, clean = [], runs.build_clean_orders

    def watched(rows, **options):
        cleaned.append(rows.count())
        return clean(rows, **options)

    monkeypatch.setattr(runs, "build_clean_orders", watched)
    _write_orders(orders.filter(late), tmp_path)
    got = runs.incremental_clean_orders(spark, str(tmp_path), batch_days=3000)
    assert sum(cleaned) == orders.filter(late).count() > 0
    assert rows_of_spark(got) == rows_of_spark(clean(orders))

    # a row added to the span of the newest batch is taken up too, once
    newest = orders.orderBy(F.desc("loaded_at")).limit(1)
    _write_orders(newest.withColumn("order_id", F.lit("made-up-id")), tmp_path)
    again = runs.incremental_clean_orders(spark, str(tmp_path), batch_days=3000)
    assert again.count() == orders.count() + 1


def test_incremental_batches_read_only_their_own_rows(spark, sf0001, fresh_work, monkeypatch):
    read, clean = [], runs.build_clean_orders

    def watched(rows, **options):
        read.append(rows)
        assert not [file for file in rows.inputFiles() if "shop_orders.parquet" in file]
        return clean(rows, **options)

    monkeypatch.setattr(runs, "build_clean_orders", watched)
    got = runs.incremental_clean_orders(spark, sf0001, batch_days=700)
    assert len(read) > 2
    assert rows_of_spark(got) == rows_of_spark(clean(ShopExports(spark, sf0001).orders()))


@pytest.mark.parametrize("largest", [0, 1000])
def test_incremental_takes_up_rows_inside_and_after_the_newest_batch(
        spark, fresh_work, tmp_path, monkeypatch, largest):
    """The rows are made up; ids come again in later batches, some are blank."""
    monkeypatch.setattr(runs, "fits_broadcast", lambda ids: ids.count() <= largest)

    def land(*days_and_ids):
        rows = [(f"u{k}", i, f"2024-01-{day:02d} 00:00:00") for k, (day, i) in enumerate(days_and_ids)]
        df = spark.createDataFrame(rows, "user_id string, order_id string, loaded_at string")
        _write_orders(df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).select(
            *[c if c in df.columns else F.lit(None).cast("string").alias(c) for c in ORDER_TEXT_COLUMNS],
            "loaded_at"), tmp_path)

    land((1, "a"), (2, "b"), (3, "a"), (11, "a"), (12, " "), (14, "c"))
    assert runs.incremental_clean_orders(spark, str(tmp_path), batch_days=10).count() == 6
    land((13, "a"), (13, "b"), (15, "a"), (15, ""), (28, "c"), (29, "b"))
    got = runs.incremental_clean_orders(spark, str(tmp_path), batch_days=10)
    assert rows_of_spark(got) == rows_of_spark(build_clean_orders(ShopExports(spark, str(tmp_path)).orders()))


def test_incremental_stop_inside_batch_leaves_nothing_visible(spark, sf0001, fresh_work):
    first = runs.incremental_clean_orders(spark, sf0001, batch_days=365, max_batches=1)
    n_first = first.count()
    # rerunning with the same stop does not add or double rows
    assert runs.incremental_clean_orders(spark, sf0001, batch_days=365, max_batches=0).count() \
        == n_first
    full = runs.incremental_clean_orders(spark, sf0001, batch_days=365)
    assert full.count() == ShopExports(spark, sf0001).orders().count()
    assert full.select("order_id_clean").distinct().count() == full.count()


def test_full_run_restarts_without_doubling(spark, sf0001, fresh_work):
    for step in ["land", "audit", "clean_orders", "validate_keys"]:
        assert runs.full_cleaning_run(spark, sf0001, "2025-01-01", stop_after=step).count() == 0
    summary = {r.table_name: r for r in runs.full_cleaning_run(spark, sf0001, "2025-01-01")
               .collect()}
    again = {r.table_name: r for r in runs.full_cleaning_run(spark, sf0001, "2025-01-01")
             .collect()}
    assert summary == again
    ex = ShopExports(spark, sf0001)
    assert summary["order_data_clean"].n_rows == ex.orders().count()
    assert summary["customer_data_clean"].n_rows == ex.customers().count()
    assert summary["region_data_clean"].n_rows == ex.regions().count() + 2
    assert summary["quality_log"].n_key_violations == 0


def test_land_keeps_rows_and_gives_unique_ids(spark, sf0001, fresh_work):
    landed = runs.land_raw_exports(spark, sf0001)
    raw = ShopExports(spark, sf0001).orders()
    assert landed.count() == raw.count()
    assert landed.select("row_id").distinct().count() == raw.count()
    assert rows_of_spark(landed.drop("row_id")) == rows_of_spark(raw)
    # landing again replaces the landed copy instead of appending to it
    assert runs.land_raw_exports(spark, sf0001).count() == raw.count()


def test_streams_equal_the_table_at_rest(spark, sf0001, fresh_work):
    orders = ShopExports(spark, sf0001).orders()
    late = stream_jobs.stream_late_arrivals(spark, sf0001)
    assert rows_of_spark(late) == rows_of_spark(order_jobs.late_arrivals(spark, sf0001))

    dups = stream_jobs.stream_duplicate_order_ids(spark, sf0001)
    rest = (orders.filter(F.trim("order_id", F.lit(" ")) != "").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")).filter("n > 1"))
    assert rows_of_spark(dups) == rows_of_spark(rest)

    counts = stream_jobs.stream_defect_counts(spark, sf0001)
    per_day = orders.groupBy(F.to_date("loaded_at").alias("d")).count()
    totals = counts.groupBy("arrival_day").agg(F.max("n_rows").alias("n"))
    assert rows_of_spark(totals) == rows_of_spark(per_day)
    # a second call reads nothing new and reports the same numbers
    assert rows_of_spark(stream_jobs.stream_defect_counts(spark, sf0001)) == rows_of_spark(counts)


def test_stream_orphan_countries_matches_lookups(spark, sf0001, fresh_work):
    got = stream_jobs.stream_orphan_countries(spark, sf0001)
    ex = ShopExports(spark, sf0001)
    regions = {r[0] for r in ex.regions().select("country_code").collect()}
    dialling = {r[0] for r in ex.dialling().select("country_code").collect()}
    codes = {}
    for r in ex.orders().select("country_code").collect():
        if r[0] is not None:
            codes[r[0]] = codes.get(r[0], 0) + 1
    want = {c: n for c, n in codes.items() if c not in regions or c not in dialling}
    assert {r.country_code: r.n for r in got.collect()} == want
