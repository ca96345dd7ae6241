"""Toxicity of documents whose words may be disguised.

Words written with look-alike signs, stretched letters or gaps are read as a noisy
channel: every sign offers the letters it may stand for, a repeated letter may be one
too many, a gap may be no gap. The Viterbi algorithm finds the likeliest original under
a letter model counted over the whole corpus. Words that the corpus knows are taken as
written; in others, marks at the ends may be letters too. A word with a doubled letter
also counts as the commoner word that has the letter once. The restored words are then
scored by a logistic regression over words and word stems.

The regression is fitted to at most ``MAX_LABELLED`` labelled documents, picked by a
hash of their id; scores use the text alone.

Defined results: NULL and empty texts get the score of a document without any telling
word; repeated rows get equal scores; without labels of both kinds every score is next to 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrubjay.llm.letters import BLANK, slots
from scrubjay.sources.storage import scratch_table

MAX_LABELLED = 20_000
#: The regression weighs words and stems whose share among toxic documents lies this far from
#: chance, as a likelihood ratio (15: one in 10,000).
LEAST_RATIO = 15.0
STEMS = (4, 5)
BITS = 16

#: Letters that a sign may stand for.
LOOK_ALIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: What a disguise costs, as a natural logarithm of its odds.
SWAP, REPEAT, GAP, KEEP = 1.5, 1.0, 1.0, 6.0
#: Longest disguised word whose original is remembered; longer ones hardly come again.
REMEMBERED = 200
#: The corpus knows a word that is in this share of its documents, and in so many at least.
KNOWN_SHARE, KNOWN_DOCS = 1e-4, 5
#: Distinct words that a task counts at once.
WORDS_AT_ONCE = 300_000
MARKS = ".,;:!?\"'()[]<>-_*"
#: Marks that stand for no letter.
PLAIN_MARKS = "".join(m for m in MARKS if m not in LOOK_ALIKE)
DISGUISE = re.compile(r"[0-9@$!|+(€*]")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
REPEATED = re.compile(r"([^\W\d_])\1+")
JOINTS = re.compile(r"[._-]+")
#: Single letters or signs for letters, with gaps between them.
SPACED = re.compile(r"""(?<![^\s"'(\[])(?:(?:[^\W_]|[@$!|+(€*])[ ._*-])+(?:[^\W_]|[@$!|+(€*])"""
                    r"""(?![^\s.,;:!?"')\]])""")


def letter_counts(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray, dict[str, int]]:
    """Counts of letter triples and pairs over all texts, by slot, and the documents of each
    known word. Their size is bounded, whatever the corpus."""
    def words(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"row": 2, "slot": 0, "word": np.array(list(seen), object),
                             "count": list(seen.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros((2, 1 << BITS), dtype=np.int64), Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update({w.strip(MARKS) for w in set((value or "").lower().split())})
                if len(seen) > WORDS_AT_ONCE:
                    yield words(seen)
                    seen.clear()
            for at in range(0, len(batch), 200):
                joined = " ".join(t for t in batch["text"].iloc[at:at + 200] if t).lower()
                codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
                codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)),
                                 np.uint32(BLANK), codes)
                for row, length in enumerate((3, 2)):
                    total[row] += np.bincount(slots(codes, length, BITS), minlength=1 << BITS)
        if seen:
            yield words(seen)
        row, slot = np.nonzero(total)
        yield pd.DataFrame({"row": row, "slot": slot, "word": np.full(len(row), "", object),
                            "count": total[row, slot]})

    least = max(KNOWN_DOCS, docs.count() * KNOWN_SHARE)
    counted = (docs.select(F.col(text).alias("text"))
               .mapInPandas(count, "row int, slot int, word string, count bigint")
               .groupBy("row", "slot", "word").agg(F.sum("count").alias("count"))
               .filter((F.col("row") < 2) | (F.col("count") >= least)).toPandas())
    total, letters = np.zeros((2, 1 << BITS)), counted[counted["row"] < 2]
    total[letters["row"], letters["slot"]] = letters["count"]
    known = counted[counted["row"] == 2]
    return total[0], total[1], {w: n for w, n in zip(known["word"], known["count"].tolist())
                                if w.isalpha() and not STRETCHED.search(w)}


def _runs(word: str) -> list[int]:
    return [len(list(run)) for _, run in groupby(word)]


def readings(word: str) -> set[str]:
    """A word without the marks around it, and with those that may be letters: the nearest
    ones or all."""
    word, core = word.strip(PLAIN_MARKS), word.strip(MARKS)
    before, _, after = word.partition(core) if core else ("", "", "")
    return {a + core + b for a in ("", before[-1:], before) for b in ("", after[:1], after)}


class Restorer:
    """Finds the likeliest original of a disguised word."""

    def __init__(self, triples: np.ndarray, pairs: np.ndarray, known: dict[str, int]):
        self.triples, self.pairs, self.known = triples, pairs, known
        self.usual = frozenset(known)
        self.alike: dict[str, list[str]] = {}
        for word in known:
            self.alike.setdefault(REPEATED.sub(r"\1", word), []).append(word)
        self.undoubled = lru_cache(maxsize=100_000)(self._undoubled)
        self.cost = lru_cache(maxsize=100_000)(self._cost)
        self.remembered = lru_cache(maxsize=100_000)(self._restored)

    def _cost(self, before: str, letter: str) -> float:
        codes = np.array([ord(c) for c in before + letter], dtype=np.uint32)
        triple = self.triples[slots(codes, 3, BITS)[0]]
        return -math.log((triple + 0.01) / (self.pairs[slots(codes[:2], 2, BITS)[0]] + 1))

    def _undoubled(self, word: str) -> list[str]:
        """Commoner words that differ only in having fewer of a repeated letter."""
        single = REPEATED.sub(r"\1", word)
        if single == word:
            return []
        return [w for w in self.alike.get(single, ()) if self.known[w] > self.known.get(word, 0)
                and all(a <= b for a, b in zip(_runs(w), _runs(word)))]

    def restored(self, word: str) -> set[str]:
        """The original words of a disguised one, whose joints are gaps in a word or
        stand between words."""
        return {w for way in {word, JOINTS.sub(" ", word)} for w in
                (self.remembered if len(way) <= REMEMBERED else self._restored)(way).split()}

    def _restored(self, word: str) -> str:
        # per last two letters: the least cost so far and the letters that reach it
        paths = {"  ": (0.0, None)}
        last = ""
        for sign in word + " ":
            if sign.isalpha() or sign == " ":
                ways = [(sign, 0.0)]
            else:
                ways = [(letter, SWAP) for letter in LOOK_ALIKE.get(sign, "")] + [(" ", KEEP)]
            if sign == last:
                ways.append(("", REPEAT))
            elif sign in " ._*-":
                ways.append(("", GAP))
            further: dict = {}
            for end, (cost, trail) in paths.items():
                for letter, price in ways:
                    if letter:
                        step = (cost + price + self.cost(end, letter), (letter, trail))
                        to = end[1] + letter
                    else:
                        step, to = (cost + price, trail), end
                    if to not in further or step[0] < further[to][0]:
                        further[to] = step
            paths, last = further, sign
        trail, letters = min(paths.values(), key=lambda p: p[0])[1], []
        while trail:
            letters.append(trail[0])
            trail = trail[1]
        return "".join(reversed(letters)).strip()

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text, disguised ones restored."""
        text = (text or "").lower()
        written = set(text.split())
        words = written & self.usual
        for word in written - words:
            core = word.strip(MARKS)
            words.update([core] if core.isalpha() else re.findall(r"[^\W\d_]+", core))
            if core not in self.known and (DISGUISE.search(word) or STRETCHED.search(word)):
                for reading in readings(word):
                    words.update(self.restored(reading))
        for run in SPACED.findall(text):
            words.update(self.restored(run))
        return words.union(*map(self.undoubled, words))


def features(words: set[str]) -> set[str]:
    """Whole words, and the stems that longer words begin with."""
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEMS])


def _fit(rows: list[np.ndarray], labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the features present."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    index = np.concatenate(rows).astype(np.int64)
    weights, bias = np.zeros(size), math.log(labels.mean() / (1 - labels.mean()))
    squares, bias_squares = np.full(size, 1e-8), 1e-8
    for _ in range(400):
        margin = bias + np.bincount(at, weights[index], len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(index, error[at], size) + 0.5 * weights
        squares += slope ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= 0.5 * error.sum() / math.sqrt(bias_squares)
    return weights, bias


def learn(docs: DataFrame, labels: DataFrame,
          restorer_counts: tuple[np.ndarray, np.ndarray, dict[str, int]],
          doc_id: str, text: str, label: str) -> tuple[dict[str, float], float]:
    """Weights per feature, and the intercept, from labelled documents."""
    picked = F.broadcast(  # at most MAX_LABELLED ids
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label").limit(MAX_LABELLED))
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(picked, "id")

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(*restorer_counts)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"label": part["label"], "features": [
                    sorted(features(restorer.words(t))) for t in part["text"]]})

    known = scratch_table(sample.mapInPandas(restore, "label int, features array<string>"))
    clean, toxic = (known.filter(F.col("label") == y).count() for y in (0, 1))
    if not clean or not toxic:
        return {}, -math.inf
    both = {0: clean, 1: toxic}
    found = {y: F.count_if(F.col("label") == y) for y in both}

    def term(seen: Column, of: int, rows: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * (clean + toxic) / (rows * of))).otherwise(0)

    docs_with = found[0] + found[1]
    ratio = sum((term(found[y], n, docs_with)
                 + term(n - found[y], n, clean + toxic - docs_with) for y, n in both.items()),
                F.lit(0))
    # few, as at most MAX_LABELLED documents are weighed
    telling = (known.select("label", F.explode("features").alias("feature")).groupBy("feature")
               .agg((2 * ratio).alias("ratio")).filter(F.col("ratio") >= LEAST_RATIO)
               .orderBy(F.desc("ratio"), "feature"))
    names = {r[0]: i for i, r in enumerate(telling.select("feature").collect())}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "found": [
                [names[f] for f in row if f in names] for row in batch["features"]]})

    rows = known.mapInPandas(index, "label int, found array<int>").toPandas()
    weights, bias = _fit(list(rows["found"]), rows["label"].to_numpy(float), max(1, len(names)))
    return {name: float(weights[i]) for name, i in names.items()}, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", label: str = "toxic") -> Column:
    """A column for ``docs``: how likely its text is labelled toxic, from 0 to 1, learned
    from ``labels``."""
    counts = letter_counts(docs, text)
    weights, bias = learn(docs, labels, counts, doc_id, text, label)

    @pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(*counts)
        for batch in texts:
            found = [bias + sum(weights[f] for f in features(restorer.words(t)) & weights.keys())
                     for t in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(found, dtype=float), -700, 700))))

    return score.asNondeterministic()(text)
