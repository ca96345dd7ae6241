"""Customer accounts of one person against a plain reading of the same rules."""

import datetime
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scrubjay.functions.similarity import one_deleted, one_edit_apart
from scrubjay.plans import persons
from scrubjay.plans.exports import ShopExports
from scrubjay.sources.storage import latest_version


def plain_one_edit(a, b):
    if a == b:
        return True
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return b in swaps or sum(x != y for x, y in zip(a, b)) == 1
    return shorter in {longer[:i] + longer[i + 1:] for i in range(len(longer))}


def test_one_edit_apart(spark):
    words = ["", "a", "ab", "ba", "abc", "acb", "bca", "abcd", "aébc", "xbc", "aabc", "bac"]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for r in pairs.select("a", "b", one_edit_apart(F.col("a"), F.col("b")).alias("near"),
                          F.arrays_overlap(one_deleted(F.col("a")), one_deleted(F.col("b")))
                          .alias("met")).collect():
        assert r.near == plain_one_edit(r.a, r.b)
        assert r.met or not r.near


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def plain_date(text):
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d").date() if text != "1900-01-01" else None
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def people(spark, odd):
    """All customer rows with values repaired by the jobs that have tests of their own."""
    out = []
    ex = ShopExports(spark, odd)
    for table, current in ((ex.customers(), True), (ex.old_customers(), False)):
        repaired = table.select(
            "user_id", persons.tx.clean_name("name").alias("name"), persons.email_clean().alias("email"),
            persons.phone_normalized().alias("phone"), persons.tx.extract_street("address").alias("street"),
            persons.tx.extract_city("address").alias("city"), "birth_date",
            persons.registration_date().alias("registration_date"),
            persons.tx.standardize_flag("bonus_member", ["Y", "True"], ["N", "FALSE"]).alias("bonus_member"),
            "phone_number")
        for r in repaired.collect():
            digits = re.sub("[^0-9]", "", re.split("[xX]", r.phone_number or "")[0])
            out.append({**r.asDict(), "birth_date": plain_date(r.birth_date), "current": current,
                        "tail": digits[-8:] if len(digits) >= 8 else None})
    return out


@pytest.fixture(scope="module")
def pairs(people):
    groups = defaultdict(list)
    for p in people:
        for kind in ("email", "tail"):
            if (p[kind] or "").strip(" "):
                groups[kind, p[kind]].append(p)
        if p["birth_date"] and (p["city"] or "").strip(" "):
            groups["person", p["birth_date"], p["city"]].append(p)
    found = defaultdict(set)
    for (kind, *_), members in groups.items():
        for a in members:
            for b in members:
                if a["user_id"] < b["user_id"]:
                    names = [(x["name"] or "").lower() for x in (a, b)]
                    near = all(n.strip(" ") for n in names) and plain_one_edit(*names)
                    born = a["birth_date"] and a["birth_date"] == b["birth_date"]
                    if near or (born and kind != "person"):
                        found[a["user_id"], b["user_id"]].add(kind == "person")
    return {pair: (False in kinds, True in kinds) for pair, kinds in found.items()}


def test_pairs_match_a_plain_reading(spark, odd, pairs):
    found = persons.near_duplicate_customer_pairs(spark, odd).collect()
    assert len(found) == len(pairs) > 50
    assert {(r.user_id_a, r.user_id_b): (r.by_contact, r.by_person) for r in found} == pairs


def test_many_records_of_one_value(spark):
    """More people share a phone than are compared directly; made up for the test."""
    names = ["anna bell", "anna bel", "nana bell", *[f"{c * 6} {i}{i}{i}" for i, c in enumerate("qwertzuiopsdfghjkl")]]
    rows = [(f"u{i:02}", name, None, "12345678", None, f"19{60 + i}-01-01") for i, name in enumerate(names)]
    rows.append(("v", "someone else", None, "12345678", None, "1975-01-01"))
    records = spark.createDataFrame(rows, "user_id string, name string, email string, phone_end string, "
                                    "city string, birth_date string").withColumn("birth_date", F.col("birth_date").cast("date"))
    assert len(rows) > persons.FEW_RECORDS
    assert {tuple(r) for r in persons.account_pairs(records).collect()} == {
        ("u00", "u01", True, False), ("u00", "u02", True, False), ("u15", "v", True, False)}


def test_values_are_cleaned_once(spark, odd):
    """Every later step reads written values instead of cleaning the raw ones again."""
    records = persons.customer_records(ShopExports(spark, odd))
    plan = records.select("name", "email", "phone_end", "city")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "initcap" not in plan


def test_merged_persons(spark, odd, people, pairs):
    person = {p["user_id"]: p["user_id"] for p in people}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(person[a], person[b])
            changed |= person[a] != least or person[b] != least
            person[a] = person[b] = least
    orders = Counter(pq.read_table(f"{odd}/shop_orders.parquet")["user_id"].to_pylist())
    rows = defaultdict(list)
    for p in people:
        rows[person[p["user_id"]]].append(p)
    columns = ["name", "email", "phone", "street", "city", "birth_date", "registration_date", "bonus_member"]

    def best(held, column):
        counts = Counter(p[column] for p in held if p[column] is not None)
        known = {p[column] for p in held if p["current"]}
        return min(counts, key=lambda v: (-counts[v], v not in known, v), default=None)

    merged = persons.merge_customer_accounts(spark, odd)
    assert merged.columns == ["person_id", "n_accounts", "n_orders", *columns]
    got = {r.person_id: tuple(r[1:]) for r in merged.collect()}
    assert got == {k: (len({p["user_id"] for p in held}), sum(orders[u] for u in {p["user_id"] for p in held}),
                       *[best(held, c) for c in columns]) for k, held in rows.items()}
    base = ShopExports(spark, odd).job_dir("merge_customer_accounts")
    table = lambda name: spark.read.parquet(latest_version(spark, f"{base}/{name}"))
    assert table("persons_key_check").count() == 0 == table("orders_key_check").count()
    assert {r.user_id: r.person_id for r in table("person_of_user").collect()} == person
    assert Counter(r.person_id for r in table("orders").collect()) == Counter(
        person.get(u) for u in orders.elements())


def test_retention(spark, odd):
    rows = persons.retention_by_cohort(spark, odd).collect()
    first = {(r.cohort_month, r.bonus_member): r for r in rows if r.months_since == 0}
    assert all(r.retention == 1 for r in first.values())
    assert all(r.n_customers == first[r.cohort_month, r.bonus_member].n_active >= r.n_active
               and r.months_since >= 0 and r.n_active > 0 for r in rows)
    merged = persons.merge_customer_accounts(spark, odd)
    base = ShopExports(spark, odd).job_dir("merge_customer_accounts")
    orders = spark.read.parquet(latest_version(spark, f"{base}/orders"))
    bonus = {r.person_id: r.bonus_member for r in merged.collect()}
    months = defaultdict(set)
    for r in orders.select("person_id", "user_id", persons.purchase_date().alias("d")).collect():
        if r.d:
            months[r.person_id or r.user_id].add(12 * r.d.year + r.d.month)
    plain = Counter((min(m), bonus.get(who), at - min(m)) for who, m in months.items() for at in m)
    assert {(12 * r.cohort_month.year + r.cohort_month.month, r.bonus_member, r.months_since): r.n_active
            for r in rows} == plain
