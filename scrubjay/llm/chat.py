"""Chats with repaired roles, rendered for training.

A well-formed chat is an optional system turn, then user and assistant in turn,
ending with the assistant. Real chats break that: roles repeat, are wrong or
missing. A dynamic program over the four places that a chat can be in finds the
cheapest repair: merging a turn into the one before, changing its role, or putting
in an empty turn.

The result has a row per turn, however long the chats are: a chat's text is that of its
turns, put together in order.

Turns are gathered in parts of at most ``PART`` turn numbers. A chat of several parts
is repaired exactly, too: each part first gives its least cost between any two
places, these small tables are joined along the chat, and then every part is
repaired from the place where it begins to the place where it ends.

Defined results: turns without a number come first, in the order of the input, and each
counts; with a number, a row that repeats exactly counts once, and turns of the same number
follow by role and text; a missing or unknown role can become any role; a NULL text is empty;
rows without a chat id are chats of one turn; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.sources.storage import scratch_table

PART = 4096
#: Places in a chat: before the first turn, then after a turn of each role.
BEGIN, ROLES = 0, ("", "system", "user", "assistant")
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
#: Cost of closing a chat at each place, by empty turns up to an assistant's.
CLOSING = np.array([0.0, 2 * INSERT, INSERT, 0.0])


@lru_cache(maxsize=None)
def steps(role: int) -> tuple[np.ndarray, dict]:
    """Least cost of a turn of ``role`` (0: unknown) between any two places, and how: the
    role of an empty turn before it (0: none), and whether it is merged."""
    cost, how = np.full((4, 4), np.inf), {}
    for place in range(4):
        for to in (1, 2, 3):
            label = 0.0 if to == role else RELABEL if role else NAME
            ways = [(label, 0, False)] if to in NEXT[place] else []
            if place == to:
                ways.append((label + MERGE, 0, True))
            ways += [(label + INSERT, mid, False) for mid in NEXT[place] if to in NEXT[mid]]
            if ways:
                cost[place, to], *how[place, to] = min(ways)
    return cost, how


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def part_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a run of turns between any two places."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + steps(role)[0][None]).min(axis=1)
    return total


def repaired(roles: list[int], begin: int, end: int | None) -> tuple[float, list[tuple]]:
    """The cheapest repair between two places (``end`` None: to a closed chat): its cost
    and, per turn, its new role, the role of an empty turn before it, if it is merged, and what
    that costs."""
    costs = [np.where(np.arange(4) == begin, 0.0, np.inf)]
    for role in roles:
        costs.append((costs[-1][:, None] + steps(role)[0]).min(axis=0))
    at = int((costs[-1] + CLOSING).argmin()) if end is None else end
    total, out = float(costs[-1][at] + (CLOSING[at] if end is None else 0)), []
    for k in range(len(roles), 0, -1):
        table, how = steps(roles[k - 1])
        before = int((costs[k - 1] + table[:, at]).argmin())
        out.append((at, *how[before, at], float(table[before, at])))
        at = before
    return total, out[::-1]


def render(texts: list[str], turns: list[tuple], begin: int, closes: bool) -> list[str]:
    """The repaired turns as marked text, a piece for each. A turn is closed by what follows it,
    so the pieces of a chat can be put together as they are."""
    out, at = [], begin

    def opened(role: int) -> str:
        return ("<|end|>\n" if at else "") + f"<|{ROLES[role]}|>\n"

    for text, (role, inserted, merged, _) in zip(texts, turns):
        piece = ""
        if inserted:
            piece = opened(inserted)
            at = inserted
        piece += "\n\n" if merged else opened(role)
        at = role
        out.append(piece + text)
    while closes and CLOSING[at] > 0:
        out[-1] += opened(NEXT[at][0])
        at = NEXT[at][0]
    if closes:
        out[-1] += "<|end|>\n"
    return out


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", part: int = PART) -> DataFrame:
    """A row per turn: ``conv_id``; ``part`` and ``place``, which order the turns of a chat; the
    number in ``turn``; the ``given_role`` and the new ``role``; the role of an empty turn
    ``inserted`` before it, if any; whether it is ``merged`` into the turn before; the ``cost``
    of the repair; and the turn as ``rendered``."""
    # turns without a number keep the order of the input, in parts before all others
    arrival = F.monotonically_increasing_id()
    unnumbered = F.when(F.col(turn).isNull() | F.col(conv_id).isNull(), F.col("arrival"))
    number = F.coalesce(F.floor(F.col(turn) / part),
                        F.floor(F.col("arrival") / part) - F.lit(1 << 62))
    said = F.struct(unnumbered.alias("arrival"), F.col(turn).alias("turn"),
                    F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    parts = scratch_table(
        turns.select(conv_id, turn, role, text, arrival.alias("arrival"))
        .groupBy(F.col(conv_id).alias("conv_id"),
                 F.when(F.col(conv_id).isNull(), F.col("arrival")).otherwise(number).alias("part"))
        .agg(F.array_sort(F.collect_set(said)).alias("turns"))
        .select("conv_id", "part", F.col("turns.turn").alias("numbers"),
                F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["conv_id", "part"]].assign(costs=[
                part_costs([_role(r) for r in roles]).ravel() for roles in batch["roles"]])

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chat, run in zip(batch["conv_id"], batch["run"]):
                costs, back = np.where(np.arange(4) == BEGIN, 0.0, np.inf), []
                for piece in run:
                    ways = costs[:, None] + np.reshape(piece["costs"], (4, 4))
                    costs, back = ways.min(axis=0), [*back, ways.argmin(axis=0)]
                places = [int((costs + CLOSING).argmin())]
                for came in reversed(back):
                    places.append(int(came[places[-1]]))
                places.reverse()
                yield pd.DataFrame({"conv_id": chat, "part": [p["part"] for p in run],
                                    "begin": places[:-1], "end": places[1:],
                                    "last": [False] * (len(run) - 1) + [True]})

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                last = bool(r.last)
                _, done = repaired([_role(x) for x in r.roles], int(r.begin),
                                   None if last else int(r.end))
                pieces = render(list(r.texts), done, int(r.begin), last)
                closing = [0.0] * (len(done) - 1) + [CLOSING[done[-1][0]] if last else 0.0]
                rows += [(r.conv_id, r.part, place, number, given, ROLES[new],
                          ROLES[inserted] or None, merged, cost + closed, piece)
                         for place, (number, given, (new, inserted, merged, cost), closed, piece)
                         in enumerate(zip(r.numbers, r.roles, done, closing, pieces))]
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "turn": "Int64"})

    columns = ("conv_id bigint, part bigint, place int, turn bigint, given_role string, "
               "role string, inserted string, merged boolean, cost double, rendered string")
    names = [c.split()[0] for c in columns.split(", ")]
    several = (parts.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
               .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("conv_id"))
    places = (parts.join(several, "conv_id", "left_semi").select("conv_id", "part", "roles")
              .mapInPandas(tables, "conv_id bigint, part bigint, costs array<double>")
              .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs")))
                                      .alias("run"))
              .mapInPandas(joined, "conv_id bigint, part bigint, begin int, end int, last boolean"))
    return (parts.join(scratch_table(places), ["conv_id", "part"], "left")
            .select("conv_id", "part", "numbers", "roles", "texts",
                    F.coalesce("begin", F.lit(BEGIN)).alias("begin"),
                    F.coalesce("end", F.lit(BEGIN)).alias("end"),
                    F.coalesce("last", F.lit(True)).alias("last"))
            .mapInPandas(repair, columns))
