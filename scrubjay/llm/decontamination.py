"""Benchmark passages in documents.

A window as long as a benchmark item slides over the document, word by word. Each
window gets a SimHash fingerprint of its word shingles. An index over the items'
fingerprints, cut into four blocks, returns every item within ``RADIUS`` bits: if
two fingerprints are that near, some block differs in no more than a quarter of it.
The candidates are then compared exactly, by the shingles that both hold, counted
as often as they occur.

Windows that share too few shingles with the benchmark to reach the similarity are
left out before hashing; that follows from the similarity itself and loses nothing.

Defined results: letters count in lower case and marks do not count; an item with
fewer words than a shingle is found where just these words follow each other, one
without any word never; NULL and empty texts hold no passage; an item that occurs
several times in a document is reported once, at its best place; of items with equal
texts each is reported, a repeated row of the benchmark once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SHINGLE = 5
SIMILARITY = 0.8
#: At the least similarity, windows differ in 10 of 64 bits on average; 15 is nearly
#: two standard deviations more.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
#: Benchmark items that tasks hold at once; more are taken in further passes.
ITEMS_AT_ONCE = 5000
#: Which code points are letters or digits; all from the last on are taken for letters.
WORD_SIGN = np.array([chr(c).isalnum() for c in range(0x3100)] + [True])
STIR = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"


def word_numbers(text: str | None) -> np.ndarray:
    """A number for each word (run of letters and digits), by its letters and their places."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    part = WORD_SIGN[np.minimum(codes, len(WORD_SIGN) - 1)]
    letters = np.nonzero(part)[0]
    first = np.nonzero(part[letters] & ~part[letters - 1])[0]
    if not len(first):
        return np.empty(0, dtype="u8")
    place = letters - np.repeat(letters[first], np.diff(np.append(first, len(letters))))
    mixed = (codes[letters].astype("u8") + (place.astype("u8") << np.uint64(32))) * STIR
    mixed = (mixed ^ (mixed >> np.uint64(29))) * STIR
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), first)


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """A number for each run of ``width`` words, in order."""
    count = max(0, len(words) - width + 1)
    mixed = np.zeros(count, dtype="u8")
    for k in range(width):
        mixed = (mixed ^ words[k:k + count]) * STIR
        mixed ^= mixed >> np.uint64(32)
    return mixed


def fingerprints(found: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` shingles at ``starts``: blocks of 16 bits."""
    first, last = starts.min(), starts.max() + length
    bits = np.unpackbits(found[first:last].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    inside = ones[starts - first + length] - ones[starts - first]
    return np.packbits(inside * 2 > length, axis=1).view(">u2").astype(np.int64)


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ascending, values)
    return ascending[np.minimum(at, len(ascending) - 1)] == values if len(ascending) else \
        np.zeros(len(values), dtype=bool)


class Benchmark:
    """Items with an index of their fingerprints by block."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [(key, word_numbers(text)) for key, text in items]
        made = [(key, shingles(w)) for key, w in words if len(w) >= SHINGLE]
        self.items = [(key, s, Counter(s.tolist())) for key, s in made]
        #: Per number of words, the items too short for a shingle, by the number of their words.
        self.short: dict[int, dict[int, list]] = {}
        for key, w in words:
            if 0 < len(w) < SHINGLE:
                same = self.short.setdefault(len(w), {})
                same.setdefault(int(shingles(w, len(w))[0]), []).append(key)
        self.length = np.array([len(s) for _, s, _ in self.items], dtype=np.int64)
        of_length: dict[int, list] = {}
        for _, found, _ in self.items:
            of_length.setdefault(len(found), []).append(found)
        self.by_length = {n: np.unique(np.concatenate(some))
                          for n, some in sorted(of_length.items())}
        self.shingles = np.unique(np.concatenate([*self.by_length.values(), np.empty(0, "u8")]))
        # most words of a document are ruled out by the first 20 bits of their shingle
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[(self.shingles >> np.uint64(44)).astype(np.int64)] = True
        if self.items:
            self.prints = np.vstack([fingerprints(s, np.zeros(1, np.int64), len(s))
                                     for _, s, _ in self.items])
            self.order = np.argsort(self.prints, axis=0, kind="stable")
            self.begin = [np.searchsorted(self.prints[self.order[:, b], b],
                                          np.arange((1 << BLOCK_BITS) + 1))
                          for b in range(BLOCKS)]
        near = range(RADIUS // BLOCKS + 1)
        self.flips = np.array([sum(1 << p for p in some) for n in near
                               for some in combinations(range(BLOCK_BITS), n)], dtype=np.int64)

    def shared(self, found: np.ndarray) -> np.ndarray:
        """Places of a document's shingles that occur in the benchmark."""
        places = np.nonzero(self.known[(found >> np.uint64(44)).astype(np.int64)])[0]
        return places[_among(found[places], self.shingles)]

    def near(self, prints: np.ndarray, length: int) -> np.ndarray:
        """``(window, item)`` pairs of the items with ``length`` shingles that differ in at
        most ``RADIUS`` bits."""
        pairs = []
        for block in range(BLOCKS):
            values = prints[:, block, None] ^ self.flips
            begin = self.begin[block][values].ravel()
            count = self.begin[block][values + 1].ravel() - begin
            entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.stack([np.repeat(np.arange(len(count)) // len(self.flips), count),
                                   self.order[entry, block]], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        pairs = pairs[self.length[pairs[:, 1]] == length]
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]).sum(axis=1)
        return pairs[apart <= RADIUS]

    def short_matches(self, words: np.ndarray) -> list[dict]:
        """Items too short for a shingle, each where it occurs first."""
        out = []
        for width, items in sorted(self.short.items()):
            found = shingles(words, width)
            places = np.nonzero(_among(found, np.array(sorted(items), dtype="u8")))[0]
            values, first = np.unique(found[places], return_index=True)
            out += [{"item_id": key, "similarity": 1.0, "first_word": int(start), "n_words": width}
                    for value, start in zip(values.tolist(), places[first]) for key in items[value]]
        return out

    def matches(self, text: str | None) -> list[dict]:
        words = word_numbers(text)
        found = shingles(words)
        places = self.shared(found)
        best: dict[int, tuple] = {}
        for length, own in self.by_length.items() if len(places) else ():
            # similarity s of two windows of n shingles needs 2ns/(1+s) of them in common
            least = 2 * length * SIMILARITY / (1 + SIMILARITY) - 1e-9
            hits = places[_among(found[places], own)]
            if len(hits) < least or length > len(found):
                continue
            before = np.zeros(len(found) + 1, dtype=np.int64)
            before[hits + 1] = 1
            before = np.cumsum(before)
            starts = np.nonzero(before[length:] - before[:-length] >= least)[0]
            for some in np.array_split(starts, len(starts) // 256 + 1) if len(starts) else []:
                for window, item in self.near(fingerprints(found, some, length), length):
                    key, _, counts = self.items[item]
                    start = int(some[window])
                    here = Counter(found[start:start + length].tolist())
                    both = (here & counts).total()
                    similarity = both / (2 * length - both)
                    if similarity >= SIMILARITY and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start, key)
        return [{"item_id": key, "similarity": similarity, "first_word": start,
                 "n_words": int(self.length[item]) + SHINGLE - 1}
                for item, (similarity, start, key) in sorted(best.items())] + self.short_matches(words)


def _search(items: list[tuple[int, str]]):
    @pandas_udf(MATCHES)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Benchmark(items)
        for batch in texts:
            yield pd.Series([index.matches(t) for t in batch], dtype="object")

    # evaluated once, where it stands, even if a filter uses the result
    return search.asNondeterministic()


def benchmark_matches(text: Column, benchmark: DataFrame, item_id: str = "item_id",
                      item_text: str = "text") -> Column:
    """The benchmark items found in ``text``, as an array of ``MATCHES``."""
    passes = benchmark.count() // ITEMS_AT_ONCE + 1
    share = F.pmod(F.xxhash64(item_id, item_text), F.lit(passes))
    items = benchmark.select(item_id, item_text).distinct()
    return F.concat(*[_search([tuple(r) for r in items.filter(share == number).collect()])(text)
                      for number in range(passes)])
