"""Dependencies, channel prediction and CSV loading, on small rows and against plain versions.

The values are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict

import pytest

from scrubjay.operators import dependencies
from scrubjay.operators.classify import predict_naive_bayes, train_naive_bayes
from scrubjay.operators.dependencies import column_dependencies
from scrubjay.plans import impute_jobs
from scrubjay.sources.tables import read_raw_csv


def _plain_dependency(rows, a, b):
    held = defaultdict(Counter)
    for row in rows:
        held[row[a]][row[b]] += 1
    exceptions = sum(sum(c.values()) - max(c.values()) for c in held.values())
    return len(held), sum(len(c) > 1 for c in held.values()), exceptions, exceptions == 0


def test_dependencies_equal_a_plain_count(spark):
    rows = [("x", "1", None), ("x", "1", "p"), ("x", "2", "p"), (None, "3", "p"), (None, "3", "p"),
            ("", "3", ""), ("X", "1", "p"), ("x", "1", None)]
    df = spark.createDataFrame(rows, "a string, b string, `c d` string")
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in column_dependencies(df).collect()}
    assert got == {(a, b): _plain_dependency(rows, i, j) for i, a in enumerate(df.columns)
                   for j, b in enumerate(df.columns) if a != b}


@pytest.mark.parametrize("many_values", [0, 12])
def test_dependencies_of_columns_with_many_values(spark, monkeypatch, many_values):
    """Columns meet by value or inside the tasks; NULL and one frequent value stay spread."""
    monkeypatch.setattr(dependencies, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(dependencies, "hot_keys", lambda df, key: df.filter(f"{key} = '1'"))
    rng = random.Random(3)
    rows = [tuple(rng.choice([None, *map(str, range(kinds))]) for kinds in (2, 9, 20, 200)) for _ in range(300)]
    rows = [(*row, None if row[1] is None else row[1] + "x") for row in rows]
    df = spark.createDataFrame(rows, "a string, b string, `c d` string, e string, f string")
    got = {(r.determinant, r.dependent): tuple(r)[2:]
           for r in column_dependencies(df, many_values).collect()}
    assert got == {(a, b): _plain_dependency(rows, i, j) for i, a in enumerate(df.columns)
                   for j, b in enumerate(df.columns) if a != b}


def test_dependencies_hold_in_an_empty_table(spark):
    rows = column_dependencies(spark.createDataFrame([], "a string, b string")).collect()
    assert sorted(tuple(r) for r in rows) == [("a", "b", 0, 0, 0, True), ("b", "a", 0, 0, 0, True)]


def test_naive_bayes_equals_a_plain_version(spark):
    rows = [("u", "1", "A"), ("u", "2", "A"), ("v", "1", "B"), ("v", None, "B"), ("v", "1", "B"),
            ("w", "2", "C"), ("u", "1", "B")]
    df = spark.createDataFrame(rows, "f string, g string, label string")
    asked = [("u", "1"), ("v", "2"), ("w", "2"), ("new", "new"), (None, None), ("w", None)]
    scored = predict_naive_bayes(spark.createDataFrame(asked, "f string, g string"),
                                 train_naive_bayes(df, ["f", "g"], "label")).collect()
    size = Counter(r[2] for r in rows)
    for row in scored:
        score = {}
        for c, n in size.items():
            score[c] = n / len(rows)
            for i in (0, 1):
                hits = sum(r[2] == c and r[i] == row[i] for r in rows)
                score[c] *= (hits + 1) / (n + len({r[i] for r in rows}))
        best = max(score, key=lambda c: (round(score[c], 12), c))
        assert row.predicted == best
        assert row.confidence == pytest.approx(score[best] / sum(score.values()))
    assert len(scored) == len(asked)


def test_predicted_channels_beat_the_most_frequent_one(spark, sf001):
    row = impute_jobs.impute_marketing_channel_accuracy(spark, sf001).first()
    assert row.majority_channel == "direct"
    assert row.accuracy > row.majority_accuracy + 0.05


def test_accuracy_without_any_order(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")).limit(0)
    visits = spark.read.parquet(os.path.join(sf001, "order_visits.parquet"))
    assert tuple(impute_jobs.channel_accuracy(orders, visits).first()) == (0, 0, None, None, None)


@pytest.mark.parametrize("sep", [";", ","])
def test_csv_values_arrive_as_written(spark, tmp_path, sep):
    values = [["NA", ' a "quoted"; b, c '], ["", "line\r\nbreak\\"], ["+49", "Müller"], ["007", ""]]
    quoted = ['"' + v[1].replace('"', '""') + '"' if v[1] else "" for v in values]
    lines = [sep.join(["text", "code"])] + [f"{q}{sep}{v[0]}" for v, q in zip(values, quoted)]
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode())
    got = read_raw_csv(spark, str(tmp_path / "export.csv"), ["code", "text"]).collect()
    assert sorted(map(list, got)) == sorted(values)


def test_csv_with_other_columns_is_refused(spark, tmp_path):
    (tmp_path / "export.csv").write_text("code;name\nDE;x\n")
    with pytest.raises(ValueError, match="does not name"):
        read_raw_csv(spark, str(tmp_path / "export.csv"), ["code", "text"])
