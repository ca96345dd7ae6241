"""Filter interactions, repeated passages and periodic runs against plain versions.

All texts here are made up for the tests.
"""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from scrubjay.llm import filter_audit, periodic_runs, repeated_spans

WORDS = ["ka", "lo", "mi", "tu", "re", "so", "Na", "é", "x$"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df):
    for name in ("doc", "path", "start", "mask", "part", "rows", "good", "id", "content", "words"):
        df = df.withColumn(name, F.lit("x"))
    return df


# --- filters

def texts_for_filters():
    rng = random.Random(3)
    rare = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "A", "A", "A$ b", " ".join(rare), " ".join(rare), " ".join(rare[:199]),
             " ".join(rare[:200]), " ".join(rare[:100] * 2), " ".join(rare[:99] * 2 + ["é", "é"]),
             " ".join(rare).upper(), " ".join(rare), None]
    return texts + [" ".join(rng.choices(rare + WORDS, k=rng.choice([150, 250, 900])))
                    for _ in range(40)] * 2


def plain_audit(rows, labels):
    def fails(doc, text):
        words, text = words_of(text), text or ""
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": any(d < doc and (t or "") == text for d, t, _ in rows)}

    out, failed = {}, {doc: fails(doc, text) for doc, text, _ in rows}
    for part in {lang or "" for _, _, lang in rows}:
        docs = [doc for doc, _, lang in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                hit = {d for d in docs if failed[d][name]}
                removed = hit & left
                redundant, left = len(hit - left), left - removed
                total[name] += len(removed)
                steps.append((part, "".join(order), step, name, len(left), len(removed), redundant,
                              sum(sum(failed[d].values()) == 1 for d in hit),
                              sum(labels.get(d, (0, 0))[0] == 1 for d in removed),
                              sum(labels.get(d, (0, 0))[1] == 1 for d in removed)))
        out |= {s[:3]: (*s[4:], total[s[3]]) for s in steps}
    return out


def test_filter_audit_matches_a_run_of_every_order(spark):
    rows = [(i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts_for_filters())]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(rows), 2)} | {3: (None, None)}
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = filter_audit.audit_text_filters(docs, spark.createDataFrame(
        [(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                             "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == plain_audit(rows, labels)


def test_filter_audit_of_odd_tables(spark):
    schema, labels = "doc_id bigint, text string, lang string", "doc_id bigint, quality int, toxic int"
    none = spark.createDataFrame([], labels)
    assert filter_audit.audit_text_filters(spark.createDataFrame([], schema), none).count() == 0
    # without an id, or with a repeated one: one row of a text is the first
    rows = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (7, "a", "x"), (7, "a", "x")], schema)
    last = filter_audit.audit_text_filters(rows, none).filter("filter_order = 'EABCD' AND step = 1")
    assert [(r.kept, r.removed) for r in last.collect()] == [(1, 3)]


def test_counters_hold_large_numbers(spark):
    many = (1 << 62) // 120
    counts = spark.createDataFrame([("p", 3, many), ("p", 0, 5)], "part string, mask int, rows bigint")
    steps = {(r.filter_order, r.step): r for r in filter_audit.filter_interactions(counts, "AB").collect()}
    assert steps["AB", 1].removed == many == steps["AB", 2].redundant
    assert steps["BA", 2].kept == 5 and steps["BA", 2].shapley == many


# --- passages

def plain_removal(rows, length):
    first = {}
    for doc, text in rows:
        words = words_of(text)
        for i in range(len(words) - length + 1):
            edge = tuple(words[i:i + length])
            first[edge] = min(doc, first.get(edge, doc))
    out = {}
    for doc, text in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone |= set(range(i, i + length))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("length,choice", [(13, 9), (13, 2), (5, 3), (7, 1)])
def test_repeated_passages_match_plain_search(spark, length, choice):
    rng = random.Random(length * choice)
    some = lambda n: rng.choices(WORDS[:choice], k=n)
    shared = [some(rng.randint(length - 2, 60)) for _ in range(6)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, " ".join(some(length)))]
    for doc in rng.sample(range(500), 60):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = list(rng.choice(shared))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            words += part[rng.randint(0, 3):] + some(rng.randint(0, 20))
        rows.append((doc, "\t ".join(words)))
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = repeated_spans.remove_repeated(docs, length).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == plain_removal(rows, length)
    assert len(found) == len(rows)


def test_passages_in_odd_tables(spark):
    schema, passage = "doc_id bigint, text string", " ".join(map(str, range(50)))
    assert repeated_spans.remove_repeated(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, passage), (4, passage), (4, passage), (9, passage + " end"), (2, "a " * 200_000)]
    found = repeated_spans.remove_repeated(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 50, 0), (2, 200_000, 0), (4, 50, 0), (4, 50, 0), (9, 51, 50)]


def test_passages_with_texts_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SENT_STRETCHES", 0)
    monkeypatch.setattr(repeated_spans, "HOT_KEY_ROWS", 3)
    rng = random.Random(5)
    common = " ".join(rng.choices(WORDS, k=40))
    rows = [(i, f"{common} {' '.join(rng.choices(WORDS, k=30))}") for i in range(12)]
    found = repeated_spans.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: tuple(r[1:]) for r in found.collect()} == plain_removal(rows, 13)


# --- runs

def plain_runs(words, exponent=4, shortest=6):
    found, size = [], len(words)
    for q in range(1, size // exponent + 1):
        i = 0
        while i + q < size:
            j = i
            while j + q < size and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(shortest, exponent * q) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent", [4, 5])
def test_runs_match_plain_search(exponent):
    rng = random.Random(exponent)
    for _ in range(700):
        kinds, words = rng.choice([1, 2, 3, 5]), []
        for _ in range(rng.randint(0, 6)):
            words += rng.choices(WORDS[:kinds], k=rng.randint(1, 9)) * rng.randint(1, 7)
            words = words[:len(words) - rng.randint(0, 3)]
        assert [tuple(r) for r in periodic_runs.periodic_runs(words, exponent).tolist()] \
            == plain_runs(words, exponent)


def test_runs_of_a_table(spark):
    long = " ".join(f"w{i % 2500}" for i in range(50_000))
    texts = [None, "", "one", "a " * 5, "a " * 6, "x " + "a b " * 4 + "a y", long, "a b " * 4]
    docs = with_clashing_columns(spark.createDataFrame(
        list(enumerate(texts)) * 2, "doc_id bigint, text string"))
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    got = {r.doc_id: r for r in found.collect()}
    runs = {k: list(zip(r.start, r.length, r.period)) for k, r in got.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(1, 9, 2)], 6: [(0, 50_000, 2500)],
                    7: [(0, 8, 2)]}
    assert [got[k].kept for k in (0, 3, 4, 5)] == ["", "a a a a a", "a", "x a b y"]
    assert (got[6].n_words, len(got[6].kept.split())) == (50_000, 2500)
    assert found.filter("false").count() == 0 and found.count() == 16
