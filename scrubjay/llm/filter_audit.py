"""What each filter does in every order: how filters of a corpus overlap and interact.

Filters run one after the other, and each removes what fails it of what is left. So the
number that a filter removes depends on its place. The audit reports all orders at once,
though each row is read only once:

* A row's mask says which filters it fails. Rows are counted per part, mask and loss.
* Every mask maps to two big integers, whose fields stand for all steps of all orders (600
  for five filters): one holds a 1 where a row with this mask is removed, the other where it
  fails a filter too late. A field has 64 bits, so no count can run over into the next one.
* Per part, these integers are added up, each as often as its mask occurs, and unpacked.

Defined results: a NULL text is empty; a NULL part is the empty string; a row without an id
comes after all others; of rows that repeat an id and a text, one is the first; a row
without labels counts for no loss; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.sources.storage import scratch_table

FIELD_BYTES = 8
#: Symbols that mark a text as code or a table.
SYMBOLS = "#$%&*|"
BLANKS = "\t\n\x0b\f\r "
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def packed_outcomes(filters: int) -> tuple[list[int], list[int]]:
    """Per mask, the integers of the steps that remove a row and of those that it fails after
    its removal. The fields follow all orders of the filters, and the steps in each."""
    removed, redundant = [], []
    for mask in range(1 << filters):
        sums, field = [0, 0], 0
        for order in permutations(range(filters)):
            gone = 0
            for name in order:
                if mask >> name & 1:
                    sums[gone] += 1 << (8 * FIELD_BYTES * field)
                    gone = 1
                field += 1
        removed.append(sums[0])
        redundant.append(sums[1])
    return removed, redundant


def unpacked(total: int, fields: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(fields * FIELD_BYTES, "little"), dtype="<i8")


def filter_interactions(counts: DataFrame, names: str, losses: tuple[str, ...] = ()) -> DataFrame:
    """A row per part, order and step, from ``counts``: ``(part, mask, rows)`` and, per name in
    ``losses``, how many of these rows are a loss of that kind. Bit k of ``mask`` is set if the
    rows fail filter ``names[k]``."""
    orders = list(permutations(range(len(names))))
    shape = (len(orders), len(names))
    place = np.array(orders)
    spelled = ["".join(names[f] for f in order) for order in orders]

    def audit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        removed_of, redundant_of = packed_outcomes(len(names))

        def added(outcomes: list[int], column: str) -> np.ndarray:
            total = sum(outcomes[m] * int(n) for m, n in zip(group["mask"], group[column]))
            return unpacked(total, place.size).reshape(shape)

        removed = added(removed_of, "rows")
        alone = np.array([group.loc[group["mask"] == 1 << f, "rows"].sum()
                          for f in range(len(names))])
        over_orders = np.zeros(len(names), dtype=np.int64)
        np.add.at(over_orders, place, removed)
        columns = {"kept": group["rows"].sum() - removed.cumsum(axis=1), "removed": removed,
                   "redundant": added(redundant_of, "rows"), "unique_fails": alone[place],
                   **{f"{name}_lost": added(removed_of, name) for name in losses},
                   "shapley": over_orders[place]}
        return pd.DataFrame({"part": key[0], "filter_order": np.repeat(spelled, len(names)),
                             "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
                             **{name: values.ravel() for name, values in columns.items()}})

    numbers = ["kept", "removed", "redundant", "unique_fails",
               *[f"{name}_lost" for name in losses], "shapley"]
    # a part has at most one row per mask here
    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, "
        + ", ".join(f"{name} bigint" for name in numbers))


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, written in capitals, or holds symbols."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.trim(text, F.lit(BLANKS))
    words = F.when(trimmed != "", F.split(trimmed, f"[{BLANKS}]+")).otherwise(F.array())
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text),
            text.rlike(f"[{SYMBOLS}]")]


def audit_text_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", part: str = "lang") -> DataFrame:
    """Interactions of five filters on texts, per value of ``part``: the four of
    :func:`text_failures` as A to D, and E, which removes every copy but that with the
    smallest id. ``labels`` holds ``quality`` and ``toxic``, 1 for good and for toxic texts."""
    flags = [F.max((F.col(c) == 1).cast("int")).alias(n)
             for c, n in (("quality", "good"), ("toxic", "toxic"))]
    marked = (labels.select(F.col("doc_id").alias("id"), "quality", "toxic")
              .groupBy("id").agg(*flags).filter("good = 1 OR toxic = 1"))
    own = F.lit(0)
    for k, fails in enumerate(text_failures(F.col(text))):
        own = own + F.when(fails, 1 << k).otherwise(0)
    rows = scratch_table(
        docs.select(F.col(doc_id).alias("id"), F.coalesce(part, F.lit("")).alias("part"),
                    own.alias("mask"),
                    F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("content"))
        .join(marked, "id", "left").na.fill(0, ["good", "toxic"]))
    kinds = ["part", "mask", "good", "toxic"]
    # copies are all rows but the first of each text, so they need no join
    first = (rows.groupBy("content")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", *kinds)).alias("first"))
             .select("first.*"))
    number = lambda found, sign, copy: found.groupBy(*kinds).agg(
        (sign * F.count(F.lit(1))).alias("rows")).withColumn("mask", F.col("mask") + copy)
    copy = 1 << 4
    counts = (number(rows, 1, copy).union(number(first, -1, copy)).union(number(first, 1, 0))
              .groupBy("part", "mask")
              .agg(F.sum("rows").alias("rows"),
                   *[F.sum(F.col("rows") * F.col(c)).alias(c) for c in ("good", "toxic")]))
    return filter_interactions(counts, "ABCDE", ("good", "toxic"))
