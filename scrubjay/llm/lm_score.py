"""Document probability under a subword model, over all ways to cut the words.

The vocabulary is that of an existing tokenizer and stays as it is. Each piece's
score is the share it has in the corpus when that tokenizer cuts the training
words. A word can be cut into pieces in many ways; its probability is the sum over
all of them, found by a forward pass along its characters whose running scale is
kept as a logarithm. A document is a sequence of words and one end, so its
probability is the product of theirs.

Work is done per distinct word, not per occurrence. The most frequent words are
sent to all tasks (a fixed number, whatever the corpus); documents look up the rest
by a join. That also keeps words found in every document out of the join.

Defined results: NULL texts are empty and hold only the end; rows count as often
as they are repeated; rows without an id take part in training.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.sources.storage import scratch_table

#: Words whose figures are sent to every task.
FREQUENT_WORDS = 200_000
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
LETTER = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """``(word, count)`` of every word; occurrences outside ``training`` count 0."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        rows = lambda: pd.DataFrame({"word": list(held), "count": list(held.values())})
        for batch in batches:
            for value, trains in zip(batch["text"], batch["training"]):
                words = words_of(value)
                if trains:
                    held.update(words)
                else:
                    for word in words:
                        held.setdefault(word, 0)
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return (docs.select(F.col(text).alias("text"), training.alias("training"))
            .mapInPandas(count, "word binary, count bigint")
            .groupBy("word").agg(F.sum("count").alias("count")))


def piece_scores(words: DataFrame, model: bytes) -> dict[str, float]:
    """Probability of each vocabulary piece, by how often the tokenizer puts it into the
    counted words, plus one. Only the vocabulary's own length reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(cutter.get_piece_size())
        for batch in batches:
            cut = cutter.encode([w.decode("utf-8", "replace") for w in batch["word"]],
                                num_threads=1)
            if cut:
                ids = np.fromiter((i for word in cut for i in word), dtype=np.int64)
                times = np.repeat(batch["count"].to_numpy(), [len(word) for word in cut])
                total += np.bincount(ids, times, len(total))
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"piece": used, "count": total[used].astype("int64")})

    counted = (words.filter(F.col("count") > 0).mapInPandas(count, "piece int, count bigint")
               .groupBy("piece").agg(F.sum("count")).toPandas().to_numpy())
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = pieces.get_piece_size()
    total = np.ones(size)
    if len(counted):
        total[counted[:, 0].astype(int)] += counted[:, 1]
    usable = [i for i in range(size) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    whole = total[usable].sum()
    return {pieces.id_to_piece(i): total[i] / whole for i in usable}


def log_probability(word: str, pieces: dict[str, float], longest: int) -> float:
    """log10 of the summed probability of all cuts of ``word``. A character that no piece
    covers is written as its bytes."""
    text = LETTER + word
    reach, scale = [1.0], 0.0
    get = pieces.get
    for end in range(1, len(text) + 1):
        total = 0.0
        for start in range(max(0, end - longest), end):
            p = get(text[start:end])
            if p is not None:
                total += reach[start] * p
        if get(text[end - 1]) is None:
            p = reach[end - 1]
            for byte in text[end - 1].encode("utf-8", "surrogatepass"):
                p *= pieces[f"<0x{byte:02X}>"]
            total += p
        reach.append(total)
        if total < 1e-100:
            # only the last `longest` places are read again; they keep their proportions
            most = max(reach[-longest:])
            scale += math.log10(most)
            reach[-longest:] = [r / most for r in reach[-longest:]]
    return math.log10(reach[-1]) + scale


def score_documents(docs: DataFrame, training: Column, model: bytes, doc_id: str = "doc_id",
                    text: str = "text", frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``training``, ``n_tokens`` and ``n_known`` (words
    and the end; known if seen in training), ``train_tokens``, ``base_score`` (log10
    probability under counted whole words) and ``score`` (that of the subword lattice)."""
    spark = docs.sparkSession
    training = F.coalesce(training, F.lit(True))
    counts = scratch_table(word_counts(docs, text, training))
    n_docs = docs.filter(training).count()
    seen = counts.agg(F.coalesce(F.sum("count"), F.lit(0)),
                      F.count(F.when(F.col("count") > 0, 1))).first()
    train_tokens, kinds = seen[0] + n_docs, seen[1] + (n_docs > 0)
    pieces = spark.sparkContext.broadcast(piece_scores(counts, model))
    longest = max(map(len, pieces.value))
    end = (n_docs + 1) / (train_tokens + 2)
    word_part = math.log10(1 - end)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(lattice=[
                log_probability(w.decode("utf-8", "replace"), pieces.value, longest) + word_part
                for w in batch["word"]])

    words = scratch_table(
        counts.mapInPandas(cut, "word binary, count bigint, lattice double")
        .select("word", (F.col("count") > 0).alias("known"), "count",
                F.log10(F.col("count") + 1).alias("base"), "lattice"))
    # the least count that no more than `frequent` words reach
    reach = F.sum("words").over(Window.orderBy(F.desc("count")))
    least = (words.groupBy("count").agg(F.count(F.lit(1)).alias("words"))
             .select("count", reach.alias("reach")).filter(F.col("reach") <= frequent)
             .agg(F.min("count")).first()[0])
    top = words.filter(F.col("count") >= F.lit(least)).drop("count").toPandas()
    common = spark.sparkContext.broadcast(dict(zip(
        map(bytes, top["word"]), zip(top["known"].tolist(), top["base"], top["lattice"]))))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = common.value.get
        for batch in batches:
            rows = []
            for value in batch["text"]:
                tokens, known, base, lattice, rare = words_of(value), 0, 0.0, 0.0, {}
                for word, times in Counter(tokens).items():
                    figures = get(word)
                    if figures is None:
                        rare[word] = times
                    else:
                        known += times * figures[0]
                        base += times * figures[1]
                        lattice += times * figures[2]
                rows.append((len(tokens), known, base, lattice, list(rare), list(rare.values())))
            done = pd.DataFrame(rows, columns=["n_words", "known", "base", "lattice", "rare",
                                               "times"])
            yield pd.concat([batch[["row", "doc_id", "training"]], done], axis=1)

    kept = scratch_table(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                    training.alias("training"), F.col(text).alias("text"))
        .mapInPandas(look_up, "row bigint, doc_id bigint, training boolean, n_words bigint, "
                              "known bigint, base double, lattice double, rare array<binary>, "
                              "times array<bigint>"))
    rare = (kept.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
            .join(words, "word").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("known").cast("bigint")).alias("rare_known"),
                 F.sum(F.col("times") * F.col("base")).alias("rare_base"),
                 F.sum(F.col("times") * F.col("lattice")).alias("rare_lattice")))
    n_tokens = F.col("n_words") + 1
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return kept.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "training", n_tokens.alias("n_tokens"),
        (plus("known", "rare_known") + int(n_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (plus("base", "rare_base") + math.log10(n_docs + 1)
         - n_tokens * math.log10(train_tokens + kinds + 1)).alias("base_score"),
        (plus("lattice", "rare_lattice") + math.log10(end)).alias("score"))
