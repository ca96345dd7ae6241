"""Previews, profiles and numbering of the shop tables against plain versions."""

import datetime
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scrubjay.operators.duplicates import number_within_key, spread_ordered
from scrubjay.plans import customer_jobs, order_jobs, profile_jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(folder, table, *columns):
    read = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=list(columns))
    return list(zip(*[read[c].to_pylist() for c in columns]))


def test_preview_shows_real_rows(spark, odd):
    held = Counter(_rows(odd, "shop_customers", "user_id", "registration_date"))
    shown = Counter(map(tuple, customer_jobs.preview_registration_dates(spark, odd, 30).collect()))
    assert shown.total() == 30
    assert not shown - held


def test_lowest_birth_dates_come_first(spark, odd):
    dates = []
    for (text,) in _rows(odd, "shop_customers", "birth_date"):
        try:
            dates.append(datetime.datetime.strptime(text or "", "%Y-%m-%d").date())
        except ValueError:
            pass
    shown = [r.birth_date_clean for r in customer_jobs.lowest_birth_dates(spark, odd, 200).collect()]
    assert shown == sorted(dates)[:200]


def test_column_profile_equals_a_plain_count(spark, odd):
    got = {(r.table_name, r.column_name): tuple(r)[2:]
           for r in profile_jobs.profile_columns(spark, odd).collect()}
    assert len(got) == 11 + 8 + 2 + 2
    for (table, column), found in got.items():
        values = [v for (v,) in _rows(odd, table, column)]
        held = [v for v in values if v is not None]
        assert found == (len(values), len(values) - len(held), sum(not v.strip(" ") for v in held),
                         len(set(held)), min(map(len, held)), max(map(len, held))), column


def test_repeated_order_ids_are_numbered_by_arrival(spark, odd):
    held = defaultdict(list)
    for order, loaded in _rows(odd, "shop_orders", "order_id", "loaded_at"):
        if order is not None:
            held[order].append(loaded)
    got = defaultdict(list)
    for r in order_jobs.order_id_occurrences(spark, odd).collect():
        got[r.order_id].append((r.occurrence, r.loaded_at))
    assert set(got) == {k for k, v in held.items() if len(v) > 1}
    early = datetime.datetime.min
    for key, rows in got.items():
        rows.sort(key=lambda r: r[0])
        assert [n for n, _ in rows] == list(range(1, len(held[key]) + 1))
        assert [t for _, t in rows] == sorted(held[key], key=lambda t: t or early)


def test_a_hot_id_that_arrived_at_once_is_spread_over_tasks(spark):
    df = spark.range(5000).select(F.lit("a").alias("k"), F.lit(1).alias("t"), "id")
    sizes = spread_ordered(df, "k", [F.col("t")]).groupBy("_pid").count().collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 2500
    numbered = number_within_key(df, "k", ["t"], "n", hot=df.select("k").distinct()).collect()
    assert sorted(r.n for r in numbered) == list(range(1, 5001))
    assert sorted(r.id for r in numbered) == list(range(5000))
