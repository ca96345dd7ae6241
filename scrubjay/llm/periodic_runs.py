"""Periodic runs: the same stretch of words written over and over.

A run is a stretch of consecutive words with a smallest period, repeated at least
``exponent`` times, that no neighbouring word extends. To find all runs of a text:

* A suffix tree of the text and one of its reversal are built from left to right
  (Ukkonen). A tour around a tree passes, between two neighbouring leaves, their lowest
  common ancestor; a table of minima over these depths then tells in constant time how
  long any two places of the text read alike, forwards or backwards.
* Every run holds a Lyndon root: a word smaller than all its own rests, in the order of
  the words or in the reverse order. Such a root ends where the next smaller (or greater)
  suffix starts. Each is a candidate that is extended to both sides.

The trees take far longer than reading the text, so they are built only over stretches
where five words in a row come back as often and as near as a run needs. No run is lost
by that: see :func:`repetitive_stretches`.

Defined results: a NULL or empty text has no word and no run; repeated rows each get
their result; an empty table gives an empty one. The trees need about 1 KB of memory per
word of a repetitive stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: Words in a row that must come back for a stretch to be searched.
GRAM = 5
FOUND = "n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, kept string"


def suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int]]:
    """The suffix tree of ``symbols``, all below ``width`` and the last one found nowhere else.

    Nodes below ``len(symbols)`` are leaves, named by where their suffix starts; the next one
    is the root. Returns the child of each node by ``node * width + symbol``, and per node
    the length of its text (0 for leaves)."""
    size = root = len(symbols)
    below: dict[int, int] = {}
    start, depth = [0] * (2 * size), [0] * (2 * size)
    end, link = [size] * (2 * size), [root] * (2 * size)
    node, made = root, root + 1
    edge = length = added = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        while added <= i:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = below.get(key)
            if child is None:
                below[key] = added
                if unlinked:
                    link[unlinked] = node
                unlinked = node
            else:
                first = start[child]
                span = end[child] - first
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                middle = first + length
                follows = symbols[middle]
                if follows == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                below[key] = made
                inner = made * width
                below[inner + follows], below[inner + symbol] = child, added
                start[made], end[made], start[child] = first, middle, middle
                depth[made] = i - added
                if unlinked:
                    link[unlinked] = made
                unlinked = made
                made += 1
            start[added] = i
            added += 1
            if node != root:
                node = link[node]
            elif length:
                length -= 1
                edge = added
    return below, depth[:made]


class CommonExtension:
    """How many symbols any two places of a text have in common from there on."""

    def __init__(self, symbols: np.ndarray):
        size, width = len(symbols) + 1, int(symbols.max()) + 2
        below, depth = suffix_tree([*symbols.tolist(), width - 1], width)
        keys = np.fromiter(below, dtype=np.int64, count=len(below))
        order = np.argsort(-keys)
        parents = keys[order] // width
        children = np.fromiter(below.values(), dtype=np.int64, count=len(below))[order]
        last = len(parents) - np.searchsorted(parents[::-1], np.arange(size, len(depth) + 1))
        siblings, bounds, tour, ahead = children.tolist(), last.tolist(), [], [size]
        while ahead:
            node = ahead.pop()
            tour.append(node)
            if node >= size:
                ahead += siblings[bounds[node - size + 1]:bounds[node - size]]
        # a leaf and the one before it share the text of the last node that the tour came
        # back to, which it did before every child but a first one
        depth, tour = np.array(depth), np.array(tour)
        later = np.flatnonzero(parents[1:] == parents[:-1])
        back_to = np.full(len(depth), -1)
        back_to[children[later]] = depth[parents[later]]
        back_to = back_to[tour]
        latest = np.maximum.accumulate(np.where(back_to >= 0, np.arange(len(tour)), 0))
        leaf = tour < size
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[tour[leaf]] = np.arange(size)
        levels = [back_to[latest[leaf]].astype(np.int32)]
        while 2 << len(levels) <= 2 * size:
            low, step = levels[-1], 1 << (len(levels) - 1)
            levels.append(np.minimum(low, np.concatenate([low[step:], low[-1:].repeat(step)])))
        self.least = np.stack(levels)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For two arrays of different places, the length of what they share."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level) + 1])


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each value, the place of the next smaller one; the end if there is none."""
    found, open_places = np.full(len(values), len(values)), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(symbols: np.ndarray, exponent: int, shortest: int) -> np.ndarray:
    """``(start, length, period)`` of every run, in this order."""
    size = len(symbols)
    symbols = np.unique(symbols, return_inverse=True)[1]
    ahead, back = CommonExtension(symbols), CommonExtension(symbols[::-1])
    rank = ahead.rank[:size]
    at = np.tile(np.arange(size), 2)
    to = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    at, to = at[to < size], to[to < size]
    period = to - at
    # the place before ``at`` is place ``size - at`` of the reversal; its end matches nothing
    start = at - back(size - at, size - to)
    length = to + ahead(at, to) - start
    keep = length >= np.maximum(shortest, exponent * period)
    return np.unique(np.stack([start, length, period], axis=1)[keep], axis=0)


def repetitive_stretches(symbols: np.ndarray, exponent: int) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` that hold every run of at least ``exponent`` periods (4 or
    more) and ``GRAM`` + 1 words.

    In a run of period q, the words from any place on come back within q words, up to the
    last q + ``GRAM`` words of the run. So at least (``exponent`` - 1) * q - ``GRAM`` + 1
    places in a row have a next occurrence, none of them further than q. Places in a row that
    are too few for their nearest occurrence hold no run; for others, q is bounded.
    """
    count = len(symbols) - GRAM + 1
    if count < 2:
        return []
    grams = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        grams = (grams + symbols[k:k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    ordered = np.sort(grams)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    distance = np.zeros(count + 1, dtype=np.int64)
    distance[order[:-1][again]] = np.diff(order)[again]
    edges = np.flatnonzero(np.diff(distance > 0, prepend=False))
    start, end = edges[::2], edges[1::2]
    longest = (end - start + GRAM - 1) // (exponent - 1)
    kept = np.minimum.reduceat(distance, edges)[::2] <= longest
    stretches: list[tuple[int, int]] = []
    for a, b in zip(start[kept].tolist(), (end + longest + GRAM)[kept].tolist()):
        if stretches and a <= stretches[-1][1]:
            a, before = stretches.pop()
            b = max(b, before)
        stretches.append((a, min(b, len(symbols))))
    return stretches


def periodic_runs(words: list, exponent: int = 4, shortest: int = GRAM + 1) -> np.ndarray:
    """``(start, length, period)`` of every run of ``words`` that repeats its period at least
    ``exponent`` times and has ``shortest`` words or more, by start, then period."""
    if exponent < 4 or shortest <= GRAM:  # shorter ones need not repeat any ``GRAM`` words
        raise ValueError(f"runs need 4 periods and {GRAM + 1} words at least")
    number = dict(zip(words, range(len(words))))
    symbols = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    found = [runs_of(symbols[a:b], exponent, shortest) + [a, 0, 0]
             for a, b in repetitive_stretches(symbols, exponent)]
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list, runs: np.ndarray) -> list:
    """``words`` with the first period of each run left."""
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0)]


def find_runs(text: Column, exponent: int = 4, shortest: int = GRAM + 1) -> Column:
    """A struct per text: its number of words, ``start``, ``length`` and ``period`` of each
    run, and ``kept``, the text with single blanks and each run cut to its first period.
    Words are what ASCII white space separates."""
    @pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = periodic_runs(words, exponent, shortest)
                kept = collapsed(words, runs) if len(runs) else words
                rows.append((len(words), *runs.T, b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "kept"])

    return search(text)
