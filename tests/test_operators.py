"""Operators on small rows built here, and laws checked on the shop tables.

Ids, phone numbers and codes below are made up for the tests.
"""

import math
import random

import pytest

from pyspark.sql import functions as F

from scrubjay.operators import duplicates as dup
from scrubjay.operators import placement, profile
from scrubjay.operators.classify import predict_naive_bayes, train_naive_bayes
from scrubjay.operators.enrich import impute_phone_prefix, longest_prefix_census
from scrubjay.operators.graph import connected_components
from scrubjay.operators.integrity import check_foreign_key, check_primary_key, orphan_keys
from scrubjay.operators.rules import count_violations
from scrubjay.plans import identity_jobs, order_jobs, profile_jobs, quality
from scrubjay.plans.exports import ShopExports, write_checked
from scrubjay.sources import storage


def test_mark_duplicate_ids_suffixes_in_order(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("", 1), ("", 2)],
                               "id string, t int")
    out = dup.mark_duplicate_ids(df, "id", ["t"], out="clean")
    got = sorted((r.id, r.t, r.clean) for r in out.collect())
    assert got == [("", 1, ""), ("", 2, ""), ("a", 1, "a"), ("a", 2, "a_DUP"), ("a", 3, "a_DUP2"),
                   ("b", 1, "b")]


def test_suffix_clash_is_reported_by_the_key_check(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a_DUP", 3)], "id string, t int")
    marked = dup.mark_duplicate_ids(df, "id", ["t"], out="clean")
    bad = check_primary_key(marked.select("clean"), ["clean"]).collect()
    assert [(r.clean, r.n, r.reason) for r in bad] == [("a_DUP", 2, "duplicate")]


def test_primary_key_reports_duplicates_and_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = {(r.k, r.reason) for r in check_primary_key(df, ["k"]).collect()}
    assert got == {("a", "duplicate"), (None, "null")}


def test_foreign_key_and_orphans_skip_nulls_but_report_empty(spark):
    child = spark.createDataFrame([("DE",), ("EU",), ("",), (None,)], "c string")
    parent = spark.createDataFrame([("DE",), (None,)], "p string")
    rows = {r.c for r in check_foreign_key(child, ["c"], parent, ["p"]).collect()}
    assert rows == {"EU", ""}
    assert {r.c: r.n for r in orphan_keys(child, ["c"], parent, ["p"]).collect()} == \
        {"EU": 1, "": 1}


def test_count_violations_on_empty_input_gives_zero_rows(spark):
    empty = spark.createDataFrame([], "email string")
    got = count_violations(empty, {"lacks_at": ~F.col("email").contains("@"),
                                   "upper": F.col("email") == F.upper("email")}).collect()
    assert sorted((r.rule, r.n, r.total) for r in got) == [("lacks_at", 0, 0), ("upper", 0, 0)]


def test_impute_phone_prefix_uses_earliest_order_with_a_code(spark):
    customers = spark.createDataFrame(
        [("u1", "2025550142"), ("u2", "2025550142"), ("u3", None), ("u4", "+4930123456"),
         ("u5", "2025550142"), ("u6", "2025550142")], "user_id string, phone string")
    orders = spark.createDataFrame([
        ("u1", "o2", "2021-02-01", "FR"), ("u1", "o1", "2021-01-01", "DE"),
        ("u2", "o3", "2021-01-01", "EU"), ("u3", "o4", "2021-01-01", "DE"),
        ("u4", "o5", "2021-01-01", "DE"), ("u6", "o6", None, "DE"),
        ("u6", "o7", "2022-01-01", "AS"),
    ], "user_id string, order_id_clean string, d string, country_code_clean string") \
        .withColumn("purchase_ts_clean", F.to_date("d")).drop("d")
    codes = spark.createDataFrame([("DE", "+49"), ("FR", "+33"), ("EU", ""), ("AS", "+1-684")],
                                  "country_code string, phone_code string")
    out = impute_phone_prefix(customers, "phone", orders, codes)
    got = {r.user_id: r.phone_number_clean for r in out.collect()}
    assert out.count() == customers.count()
    assert got == {"u1": "+492025550142", "u2": "2025550142", "u3": None, "u4": "+4930123456",
                   "u5": "2025550142", "u6": "+1-6842025550142"}


def test_longest_prefix_census(spark):
    phones = spark.createDataFrame([("+1-6842025",), ("+12025",), ("2025",), (None,), ("+999",)],
                                   "p string")
    codes = spark.createDataFrame([("AS", "+1-684"), ("US", "+1"), ("EU", "")],
                                  "country_code string, phone_code string")
    got = {r.prefix: r.n for r in longest_prefix_census(phones, "p", codes).collect()}
    assert got == {"+1-684": 1, "+1": 1, "": 1, None: 1, "+": 1}


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        parent.setdefault(node, node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(300):03d}", f"k{rng.randrange(220)}") for _ in range(400)]
    edges += [(f"n{i:03d}", None) for i in range(300, 310)]
    # a long chain, to exercise many propagation rounds
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(60)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(60)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_naive_bayes_beats_the_majority_class_on_held_out_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        platform = rng.choice(["web", "app"])
        device = rng.choice(["desktop", "mobile", "tablet"])
        label = ("email" if platform == "web" and device == "desktop" else
                 "social" if device == "mobile" else "direct")
        if rng.random() < 0.2:
            label = rng.choice(["email", "social", "direct"])
        rows.append((platform, device, label, rng.random() < 0.7))
    df = spark.createDataFrame(rows, "platform string, device string, label string, train boolean")
    model = train_naive_bayes(df.filter("train"), ["platform", "device"], "label")
    test = df.filter("NOT train")
    scored = predict_naive_bayes(test, model).collect()
    accuracy = sum(r.predicted == r.label for r in scored) / len(scored)
    majority = max(sum(r.label == c for r in scored) for c in ["email", "social", "direct"])
    assert accuracy > majority / len(scored) + 0.15
    assert all(0 < r.confidence <= 1 for r in scored)


def test_order_row_flags_agree_with_the_audit(spark, sf001):
    flags = order_jobs.order_row_flags(spark, sf001)
    per_flag = {r.flag: r.n for r in flags.select(F.explode("flags").alias("flag"))
                .groupBy("flag").count().withColumnRenamed("count", "n").collect()}
    audit = order_jobs.audit_orders(spark, sf001).collect()
    multi_row = {"duplicate_key", "exact_duplicate", "several_names"}
    for r in audit:
        if r.rule in multi_row:
            continue
        assert per_flag.get(f"{r.column_name}:{r.rule}", 0) == r.n_violations, r


def test_customer_identity_clusters_are_closed(spark, sf001):
    clusters = identity_jobs.customer_identity_clusters(spark, sf001)
    ex = ShopExports(spark, sf001)
    assert clusters.count() == ex.customers().select("user_id").distinct().count()
    # every member's cluster id is the smallest id of its cluster
    bad = (clusters.groupBy("cluster_id").agg(F.min("user_id").alias("m"), F.count("*").alias("k"),
                                             F.max("cluster_size").alias("s"))
           .filter((F.col("m") != F.col("cluster_id")) | (F.col("k") != F.col("s"))))
    assert bad.count() == 0


def test_validate_keys_finds_no_duplicate_clean_order_ids(spark, sf001):
    keys = quality.validate_keys(spark, sf001, "2025-01-01")
    names = {r.constraint_name for r in keys.collect()}
    assert "order_data_clean.order_id_clean" not in names or all(
        r.reason != "duplicate" for r in keys.filter(
            F.col("constraint_name") == "order_data_clean.order_id_clean").collect())


def test_quality_log_covers_audit_and_notes(spark, sf001):
    log = quality.quality_log(spark, sf001, "2025-01-01")
    ex = ShopExports(spark, sf001)
    keys = {(r.table_name, r.column_name, r.rule) for r in log.collect()}
    notes = {(r.table_name, r.column_name, r.rule) for r in ex.notes().collect()}
    assert notes <= keys
    assert log.select("table_name", "column_name", "rule").distinct().count() == log.count()
    for r in log.collect():
        if r.n_after is None:
            assert r.resolved is None
        else:
            assert r.resolved == (r.n_after == 0)


@pytest.mark.parametrize("max_candidates", [200_000, 0])
def test_frequent_values_match_brute_force(spark, max_candidates):
    rng = random.Random(11)
    # "spread" holds 4% of all rows, thinly in every partition; "burst" holds
    # 3% of all rows inside one partition only; the rest are rare or NULL
    values = ["spread" if i % 25 == 0 else f"v{rng.randrange(400)}" for i in range(5000)]
    values[100:250] = ["burst"] * 150
    values[300:360] = [None] * 60
    values[400:420] = [""] * 20
    rows = [(v,) for v in values]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.value: r.n_est for r in profile.frequent_values(df, "k", 0.01,
                                                               max_candidates).collect()}
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    expected = {v: n for v, n in counts.items() if v is not None and n >= 0.01 * len(values)}
    assert got == expected
    assert {"spread", "burst"} <= set(got)


def test_approximate_answers_stay_within_their_bounds(spark, sf001):
    ex = ShopExports(spark, sf001)
    orders = ex.orders()
    est = profile_jobs.approx_distinct_columns(spark, sf001).collect()
    for r in est:
        table = orders if r.table_name == "shop_orders" else ex.customers()
        exact = table.select(r.column_name).dropna().distinct().count()
        assert abs(r.n_distinct_est - exact) <= 0.1 * exact + 1e-9, r
    total = orders.count()
    heavy = {r.value: r.n_est for r in order_jobs.frequent_accounts(spark, sf001).collect()}
    counts = {r.user_id: r["count"] for r in orders.groupBy("user_id").count().collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in heavy and abs(heavy[user] - n) <= 0.001 * total
    assert all(counts[u] >= 0.005 * total for u in heavy)
    n = orders.count()
    sample = order_jobs.sample_for_review(spark, sf001).count()
    f = 0.001
    assert abs(sample - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_price_quantiles_are_within_one_percent_rank(spark, sf001):
    q = order_jobs.approx_price_quantiles(spark, sf001).collect()
    prices = {}
    for r in ShopExports(spark, sf001).orders().select(
            order_jobs.order_repairs()["product_name_clean"].alias("p"),
            order_jobs.order_repairs()["usd_price_clean"].alias("v")).dropna().collect():
        prices.setdefault(r.p, []).append(r.v)
    for r in q:
        vals = prices[r.product_name_clean]
        assert r.n == len(vals)
        assert r.price in vals
        below = sum(v < r.price for v in vals) / len(vals)
        at_or_below = sum(v <= r.price for v in vals) / len(vals)
        slack = max(0.01, 1 / len(vals)) + 1e-9
        # some rank held by this price lies within the allowed error of q
        assert below <= r.q + slack and at_or_below >= r.q - slack, r


def test_record_conflicts_name_differing_columns(spark):
    df = spark.createDataFrame([("u1", "a", "x"), ("u1", "a", None), ("u2", "b", "y"),
                                ("u2", "b", "y"), ("u3", "c", "z")], "user_id string, n string, e string")
    got = {r.user_id: (r.n_rows, r.n_versions, r.differing_columns)
           for r in dup.record_conflicts(df, "user_id").collect()}
    assert got == {"u1": (2, 2, ["e"]), "u2": (2, 1, [])}


def test_record_conflicts_match_brute_force(spark):
    rng = random.Random(5)
    pool = [None, "", "a", "b", " "]
    rows = [(rng.choice(["k1", "k2", "k3", "k4", None]), rng.choice(pool), rng.choice(pool),
             rng.choice([None, 1, 2])) for _ in range(60)]
    rows += [("solo", "x", None, 1), ("nulls", None, None, None), ("nulls", None, None, None)]
    df = spark.createDataFrame(rows, "k string, a string, b string, c int")
    expected = {}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        if len(group) < 2:
            continue
        varying = sorted(name for i, name in ((1, "a"), (2, "b"), (3, "c"))
                         if len({r[i] for r in group}) > 1)
        expected[key] = (len(group), len(set(group)), varying)
    got = {r.k: (r.n_rows, r.n_versions, r.differing_columns)
           for r in dup.record_conflicts(df, "k").collect()}
    assert got == expected


def test_dependency_violations_and_value_counts(spark):
    df = spark.createDataFrame([("m", "p1"), ("m", "p2"), ("k", "p3"), (None, "p4"), ("k", None)],
                               "name string, id string")
    got = [(r.determinant, r.n_dependents, r.dependents)
           for r in profile.dependency_violations(df, "name", "id").collect()]
    assert got == [("m", 2, ["p1", "p2"])]
    counts = {r.value: r.n for r in profile.value_counts(df, "name").collect()}
    assert counts == {"m": 2, "k": 2, None: 1}


def test_hot_key_numbering_matches_the_plain_window(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randrange(50), i) for i in range(700)]
    rows += [(f"k{rng.randrange(40)}", rng.randrange(50), 1000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, u int")
    hot = spark.createDataFrame([("hot",), ("k1",)], "k string")
    got = dup.number_within_key(df, "k", ["t", "u"], "rn", hot=hot)
    want = dup.number_within_key(df, "k", ["t", "u"], "rn",
                                 hot=spark.createDataFrame([], "k string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert got.count() == df.count()


def test_hot_keys_are_found_by_sampling(spark):
    rows = [("hot",)] * 20000 + [(f"k{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string")
    found = {r.k for r in placement.hot_keys(df, "k", min_rows=5000, fraction=0.05).collect()}
    assert found == {"hot"}


def test_surplus_duplicates_drop_one_row_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 5), (None, 3), (None, 4)],
                               "k string, t int")
    got = sorted((r.k or "", r.t) for r in dup.surplus_duplicates(df, ["k"], "t").collect())
    assert got == [("", 4), ("a", 1), ("a", 2)]


@pytest.mark.parametrize("chunk", [1, 3, 100])
def test_surplus_duplicates_of_large_groups_are_cut_into_pieces(spark, chunk):
    rows = [("hot", 1)] * 11 + [("hot", 2)] * 7 + [("cold", 5)] * 2 + [(None, 9)] * 4
    df = spark.createDataFrame(rows, "k string, t int")
    got = sorted((r.k or "", r.t) for r in dup.surplus_duplicates(df, ["k"], "t", chunk).collect())
    assert got == sorted([("hot", 1)] * 10 + [("hot", 2)] * 7 + [("cold", 5)] + [("", 9)] * 3)


def test_surplus_rows_equal_the_audit_count(spark, sf001):
    surplus = order_jobs.surplus_order_duplicates(spark, sf001).count()
    audit = {(r.column_name, r.rule): r.n_violations
             for r in order_jobs.audit_orders(spark, sf001).collect()}
    assert surplus == audit[("order_id", "exact_duplicate")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_the_plain_join(spark, how):
    rng = random.Random(3)
    big = [("hot", i) for i in range(300)] + [("warm", i) for i in range(40)]
    big += [(rng.choice(["a", "b", "c", "gone", None]), 1000 + i) for i in range(200)]
    side = [("hot", "h1"), ("hot", "h2"), ("a", "x"), ("b", None), (None, "n"), ("warm", "w")]
    bdf = spark.createDataFrame(big, "k string, i int")
    sdf = spark.createDataFrame(side, "k string, v string")
    hot = spark.createDataFrame([("hot",), ("warm",), (None,)], "k string")
    got = placement.join_split_hot(bdf, sdf, "k", how, hot=hot)
    want = bdf.join(sdf, "k", how)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_components_of_a_star_chains_and_single_nodes(spark):
    rng = random.Random(8)
    # one star holding most nodes, a few chains and singletons
    edges = [(f"n{i:03d}", "shared") for i in range(120)]
    edges += [(f"c{i:03d}", f"link{i // 2}") for i in range(40)]
    edges += [(f"s{i}", None) for i in range(5)]
    edges += [(f"c{rng.randrange(40):03d}", f"link{rng.randrange(20)}") for _ in range(15)]
    df = spark.createDataFrame(edges, "node string, key string")
    assert {r.node: r.component for r in connected_components(df).collect()} \
        == _brute_components(edges)


def test_component_rounds_leave_only_their_final_labels(spark):
    # a chain needs several rounds; earlier rounds' labels are removed
    edges = [(f"c{i:03d}", f"chain{i}") for i in range(40)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(40)]
    df = spark.createDataFrame(edges, "node string, key string")
    scratch = f"{storage.work_root(spark)}/scrubjay/_scratch"
    before = set(storage.list_names(spark, scratch))
    got = connected_components(df).collect()
    made = set(storage.list_names(spark, scratch)) - before
    assert {r.component for r in got} == {"c000"}
    # the numbered nodes and the last round's links
    assert len(made) == 2


def test_scratch_folders_are_dropped_only_when_made_by_the_library(spark, tmp_path):
    df, path = storage.scratch_write(spark.range(3))
    assert df.count() == 3
    with pytest.raises(ValueError):
        storage.drop_scratch(spark, str(tmp_path))
    with pytest.raises(ValueError):
        storage.drop_scratch(spark, f"{path}/..")
    assert tmp_path.exists()
    storage.drop_scratch(spark, path)
    assert not storage.exists(spark, path)


def test_near_duplicate_groups_link_spellings_not_bare_birth_dates(spark):
    # names, emails and phones here are made up for the test
    cols = "user_id string, name string, address string, email string, phone_number string, " \
           "birth_date string, registration_date string, bonus_member string"
    rows = [
        ("u01", "Mira Koch", None, "Mira.Koch@mailor.example", "0151 111", "1990-05-01", None, None),
        ("u02", "Ines Brand", None, "MIRAKOCH mialor.example", None, None, None, None),
        ("u03", "Tom Ries", None, None, "+49 (151) 2345-6789", None, None, None),
        ("u04", "T. Ries", None, None, "0049151 23456789", None, None, None),
        ("u05", "KOCH, MIRA", None, None, None, "1990-05-01", None, None),
        ("u06", "Mira  koch", None, None, None, "1990-05-01", None, None),
        # no usable name: the shared birth date alone must not link these two
        ("u07", None, None, None, None, "1900-01-01", None, None),
        ("u08", ",,", None, None, None, "1900-01-01", None, None),
        ("u09", "Lone Wolf", None, "lone@wolf.example", "12345678", "1970-01-01", None, None),
        (None, "Mira Koch", None, "mira.koch@mailor.example", None, "1990-05-01", None, None),
    ]
    got = {r.user_id: (r.cluster_id, r.cluster_size, tuple(r.matched_on))
           for r in identity_jobs.near_duplicate_groups(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        "u01": ("u01", 4, ("email", "name_birth")),
        "u02": ("u01", 4, ("email",)),
        "u05": ("u01", 4, ("name_birth",)),
        "u06": ("u01", 4, ("name_birth",)),
        "u03": ("u03", 2, ("phone",)),
        "u04": ("u03", 2, ("phone",)),
    }


def test_hot_key_list_is_bounded_and_skips_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "k string")
    assert sorted(placement.hot_key_list(df, "k", max_keys=3)) == ["a", "b", "c"]
    assert placement.hot_key_list(df, "k", max_keys=2) is None
    assert placement.hot_key_list(df.filter("k is null"), "k") == []


def test_review_sample_does_not_depend_on_how_the_scan_is_split(spark, sf001):
    draw = lambda: sorted(map(str, order_jobs.sample_for_review(spark, sf001, 0.01).collect()))
    whole = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert draw() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = order_jobs.ShopExports(spark, sf001).orders().count()
    assert abs(len(whole) - 0.01 * rows) <= 4 * (rows * 0.01 * 0.99) ** 0.5 + 1


def test_simple_checks_read_and_filter_without_an_exchange(spark, sf001):
    plan = order_jobs.find_missing_purchase_dates(spark, sf001)._jdf.queryExecution()
    assert "Exchange" not in plan.executedPlan().toString()


def test_a_table_with_missing_rows_is_not_published(spark, tmp_path):
    table = str(tmp_path / "table")
    write_checked(spark.range(3), table, "numbers", None, spark.range(3))
    with pytest.raises(RuntimeError):
        write_checked(spark.range(2), table, "numbers", None, spark.range(3))
    assert storage.read_latest(spark, table).count() == 3


def test_customers_are_linked_by_two_agreeing_fields(spark):
    # made-up people
    rows = [("a1", "Mira Koch", None, "+49 30 5550 1234", "1980-02-03"),
            ("a2", "KOCH, Mira", None, "030 5550 1234", None),            # same phone and initials
            ("b1", "Jan Roth", None, "+1 212 5550 1234", "1991-05-06"),   # stranger, same tail
            ("c1", "Lena Vogel", None, None, "1900-01-01"),
            ("c2", "Lena Vogel", None, None, "1900-01-01"),               # unknown birthdays
            ("d1", "Peter Schmidt", None, None, "1975-07-08"),
            ("d2", "Peter Schmitt", None, None, "1975-07-08"),            # one letter off
            ("e1", None, None, None, None), ("e2", "", "", "", "")]
    cols = "user_id string, name string, email string, phone_number string, birth_date string"
    groups = {r.user_id: r.cluster_id for r in identity_jobs.near_duplicate_groups(
        spark.createDataFrame(rows, cols)).collect()}
    assert groups == {"a1": "a1", "a2": "a1", "d1": "d1", "d2": "d1"}
