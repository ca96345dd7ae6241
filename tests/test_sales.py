"""Sales, recovered values, the delivery gate and the change log, each against a plain reading
of its rules. Single values are cleaned by the functions that have tests of their own."""

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scrubjay.plans import changes, customer_jobs, deliveries, order_jobs, region_jobs, sales
from scrubjay.plans.customers import CLEAN_CUSTOMER_COLUMNS
from scrubjay.plans.exports import ShopExports
from scrubjay.plans.orders import order_repairs
from scrubjay.sources.storage import latest_version
from scrubjay.sources.tables import ORDER_TEXT_COLUMNS

AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rows(spark, odd):
    """Raw order rows with their cleaned values."""
    orders = ShopExports(spark, odd).orders()
    return orders.select("*", *[v.alias(k) for k, v in order_repairs().items()]).collect()


def written(spark, odd, job, table, *params):
    return spark.read.parquet(latest_version(spark, f"{ShopExports(spark, odd).job_dir(job, *params)}/{table}"))


def test_sales(spark, odd, rows):
    groups, users = defaultdict(list), defaultdict(set)
    for r in rows:
        groups[r.order_id, r.user_id, r.product_id, r.purchase_ts].append(r)
        users[r.order_id].add(r.user_id)
    columns = {"ship_date": "ship_ts_clean", "product_name": "product_name_clean", "usd_price": "usd_price_clean",
               "marketing_channel": "marketing_channel_clean", "purchase_platform": "purchase_platform",
               "account_creation_method": "account_creation_method_clean", "country_code": "country_code_clean"}
    unknown = {"marketing_channel", "account_creation_method"}

    def latest(held, name):
        have = [(r.loaded_at, r[columns[name]]) for r in held if r[columns[name]] is not None
                and not (name in unknown and r[columns[name]] == "unknown")]
        last = max((t for t, _ in have), default=None)
        return min((v for t, v in have if t == last), default="unknown" if name in unknown else None)

    expected = {key: (len(held), len({tuple(r[c] for c in ORDER_TEXT_COLUMNS) for r in held}), len(users[key[0]]),
                      min(r.loaded_at for r in held), max(r.loaded_at for r in held),
                      *[latest(held, c) for c in columns]) for key, held in groups.items()}
    found = sales.consolidate_orders(spark, odd)
    assert found.columns == [*sales.SALE_KEY, "n_rows", "n_versions", "n_id_users", "first_loaded_at",
                             "last_loaded_at", *columns]
    got = found.collect()
    assert len(got) == len(expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == expected
    assert written(spark, odd, "consolidate_orders", "sales_under_shared_ids").count() == sum(
        len(users[key[0]]) > 1 for key in expected) > 0


def test_users_of_frequent_order_ids(spark, monkeypatch):
    """Rows made up for the test; one id is taken for a very frequent one."""
    held = [("a", "u"), ("a", "v"), ("a", "v"), ("a", None), ("b", "u"), ("b", "w"), ("b", "x"), ("c", None),
            ("d", "u"), (None, "u"), (None, "v"), (None, None)]
    orders = spark.createDataFrame(held, "order_id string, user_id string").select("*", *[
        F.lit(None).cast("string").alias(c) for c in ORDER_TEXT_COLUMNS if c not in ("order_id", "user_id")],
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("loaded_at"))
    users = {"a": 2, "b": 3, "c": 0, "d": 1}
    expected = {(o, u): users.get(o, int(u is not None)) for o, u in held}
    for frequent in ("none", "a"):
        monkeypatch.setattr(sales, "hot_keys", lambda df, key: df.filter(F.col(key) == frequent))
        got = sales.sales_with_id_users(orders).collect()
        assert {(r.order_id, r.user_id): r.n_id_users for r in got} == expected and len(got) == len(expected)


def test_latest_value_of_a_sale(spark):
    """Rows made up for the test: later, empty and equally late values."""
    day = lambda n: datetime.datetime(2024, 1, n)
    line = lambda price, channel, loaded: (
        "u", "o", "01.01.2024", None, "cable", "p", price, channel, "website", None, "DE", loaded)
    orders = spark.createDataFrame(
        [line("9", "email", day(1)), line("10", "unknown", day(2)), line("9,5", " ", day(2)), line("0", None, day(3))],
        ", ".join(f"{c} string" for c in ORDER_TEXT_COLUMNS) + ", loaded_at timestamp_ntz")
    (sale,) = sales.sales_of_orders(orders).collect()
    assert (str(sale.usd_price), sale.marketing_channel, sale.account_creation_method) == ("9.50", "email", "unknown")
    assert (sale.n_rows, sale.n_versions, sale.last_loaded_at) == (4, 4, day(3))
    assert sales.sales_of_orders(orders.limit(0)).count() == 0


def test_recovered_values(spark, odd, rows):
    evidence = defaultdict(Counter)
    for r in rows:
        month = r.purchase_ts_clean and r.purchase_ts_clean.replace(day=1)
        if r.country_code_clean is not None:
            evidence["country_code", r.user_id][r.country_code_clean] += 1
        if r.account_creation_method_clean != "unknown":
            evidence["account_creation_method", r.user_id][r.account_creation_method_clean] += 1
        if r.usd_price_clean is not None and r.product_id is not None:
            evidence["usd_price", r.product_id][r.usd_price_clean] += 1
            if month:
                evidence["usd_price", r.product_id, month][r.usd_price_clean] += 1
    expected = Counter()
    for r in rows:
        month = r.purchase_ts_clean and r.purchase_ts_clean.replace(day=1)
        for name, missing, keys in (
                ("country_code", r.country_code_clean is None, [(r.user_id,)]),
                ("account_creation_method", r.account_creation_method_clean == "unknown", [(r.user_id,)]),
                ("usd_price", r.usd_price_clean is None, [(r.product_id, month), (r.product_id,)])):
            if missing:
                counts = next((evidence[name, *k] for k in keys if (name, *k) in evidence), Counter())
                best = min(counts, key=lambda v: (-counts[v], v), default=None)
                expected[r.order_id, r.user_id, r.product_id, r.loaded_at, name,
                         None if best is None else str(best), counts[best], counts.total()] += 1
    got = Counter(map(tuple, sales.recover_missing_order_values(spark, odd).collect()))
    assert got == expected and len(got) > 100


def test_deliveries(spark, odd, rows):
    flagged = order_jobs.order_row_flags(spark, odd).collect()
    month = lambda t: t.date().replace(day=1)
    size, hits = Counter(month(r.loaded_at) for r in rows), Counter()
    for r in flagged:
        hits.update((month(r.loaded_at), flag) for flag in r.flags)
    first = {"order_id": {}, "product_id": {}}
    for r in sorted(rows, key=lambda r: r.loaded_at):
        at = month(r.loaded_at)
        for key, known in first.items():
            if (r[key] or "").strip(" "):
                known.setdefault(r[key], at)
        hits[at, "order_id:seen_before"] += first["order_id"].get(r.order_id, at) < at
        hits[at, "product_id:new_value"] += first["product_id"].get(r.product_id) == at
    found = deliveries.gate_deliveries(spark, odd).collect()
    checks = {r.check_name for r in found}
    assert len(checks) == 19 and len(found) == 19 * len(size) and checks >= {name for _, name in hits}
    number = lambda d: 12 * d.year + d.month
    for r in found:
        before = [m for m in size if 1 <= number(r.delivery_month) - number(m) <= 12]
        n = size[r.delivery_month]
        assert (r.n_rows, r.n_violations) == (n, hits[r.delivery_month, r.check_name])
        if not before:
            assert r.expected_rate is None and r.failed is None
            continue
        p = sum(hits[m, r.check_name] for m in before) / sum(size[m] for m in before)
        assert r.expected_rate == pytest.approx(p)
        assert r.failed == (r.n_violations > n * p + 3 * math.sqrt(n * p * (1 - p)) + 3)
    held = {r.delivery_month for r in found if r.failed}
    orders = written(spark, odd, "gate_deliveries", "orders")
    assert {(month(r.loaded_at), r.status) for r in orders.select("loaded_at", "status").distinct().collect()} == {
        (m, "quarantined" if m in held else "accepted") for m in size}
    assert orders.count() == len(rows)


def test_change_log(spark, odd):
    ex = ShopExports(spark, odd)
    text = lambda v: None if v is None else str(v)
    expected = Counter()

    def compare(table, column, pairs):
        expected.update((table, column, old, text(new)) for old, new in pairs if old != text(new))

    for name, value in order_repairs().items():
        column = name.removesuffix("_clean")
        compare("order_data", column, ex.orders().select(column, value).collect())
    compare("order_data", "order_id", order_jobs.mark_duplicate_order_ids(spark, odd)
            .select("order_id", "order_id_clean").collect())
    changed = changes.cleaning_change_log(spark, odd, AS_OF)
    got = {tuple(r[:4]): (r.n_rows, r.kind) for r in changed.collect()}
    assert {k: n for k, (n, _) in got.items() if k[0] == "order_data"} == {
        k: n for k, n in expected.items() if k[0] == "order_data"}
    for (_, _, old, new), (_, kind) in got.items():
        blank = not (old or "").strip(" ")
        assert kind == ("lost" if not blank and new is None else
                        "filled" if blank and (new or "").strip(" ") else "rewritten")

    def leads_to(table, column, raw, cleaned):
        """The logged changes turn the raw values into exactly the cleaned ones."""
        values = Counter(r[0] for r in raw.select(column).collect())
        for (of, name, old, new), (n, _) in got.items():
            if (of, name) == (table, column):
                if (table, old) != ("region_data", None):  # added rows have no old value
                    values[old] -= n
                values[new] += n
        assert {v: n for v, n in values.items() if n} == Counter(text(r[0]) for r in cleaned.collect())

    clean = customer_jobs.clean_customers(spark, odd, AS_OF)
    cleaned = {c.removesuffix("_clean"): F.col(c) for c in CLEAN_CUSTOMER_COLUMNS[1:] if "address" not in c}
    cleaned["address"] = F.concat("address_street_clean", F.lit(", "), "address_city_clean")
    for column, value in cleaned.items():
        leads_to("customer_data", column, ex.customers(), clean.select(value))
    regions = region_jobs.clean_regions(spark, odd)
    leads_to("region_data", "country_code", ex.regions(), regions.select("country_code"))
    leads_to("region_data", "region", ex.regions().filter("region IS NOT NULL"), regions.select("region_clean"))


def test_lost_filled_and_rewritten(spark):
    table = spark.createDataFrame([("x", None), (" ", "y"), (None, "z"), (" ", None), ("a", "A"), ("a", "A"), ("b", "b")],
                                  "old string, new string")
    found = changes.changed_values(table, "t", {"c": ("old", F.col("new"))}).collect()
    assert {(r.old_value, r.new_value, r.n_rows, r.kind) for r in found} == {
        ("x", None, 1, "lost"), (" ", "y", 1, "filled"), (None, "z", 1, "filled"), (" ", None, 1, "rewritten"),
        ("a", "A", 2, "rewritten")}
