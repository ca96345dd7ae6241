"""Categorical naive Bayes built from grouped counts.

Training is grouped counting, pre-aggregated inside each task. Prediction works on
the distinct feature combinations of the rows, never per row. A combination meets only
the classes that training saw with one of its values: every other class has a score
that doesn't depend on the combination, so their best one and their sum are computed
once, however many classes there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.placement import broadcast_if_small
from scrubjay.sources.storage import scratch_table


@dataclass
class NaiveBayesModel:
    features: list[str]
    alpha: float
    classes: DataFrame   # _class, _base: log score of a class that has none of the values
    counts: DataFrame    # _feature, _value, _class, _n


def _feature_pairs(features: Sequence[str]):
    return F.explode(F.array(*[
        F.struct(F.lit(f).alias("_feature"),
                 F.coalesce(F.col(f).cast("string"), F.lit("\u0000")).alias("_value"))
        for f in features]))


def train_naive_bayes(df: DataFrame, features: Sequence[str], label: str,
                      alpha: float = 1.0) -> NaiveBayesModel:
    """Count classes and feature values, with Laplace smoothing ``alpha``."""
    labelled = (df.filter(F.col(label).isNotNull())
                .select(F.col(label).cast("string").alias("_class"),
                        _feature_pairs(features).alias("_p")))
    counts = scratch_table(labelled.groupBy("_p._feature", "_p._value", "_class")
                           .agg(F.count(F.lit(1)).alias("_n")))
    # every row has one value of each feature
    sizes = counts.filter(F.col("_feature") == features[0]).groupBy("_class").agg(
        F.sum("_n").alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0]
    values = counts.groupBy("_feature").agg(F.count_distinct("_value").alias("k")).collect()
    base = F.log(F.col("_rows") / F.lit(total))
    for row in values:
        base = base + F.log(F.lit(alpha) / (F.col("_rows") + alpha * row["k"]))
    return NaiveBayesModel(list(features), alpha,
                           scratch_table(sizes.select("_class", base.alias("_base"))), counts)


def predict_naive_bayes(df: DataFrame, model: NaiveBayesModel, out: str = "predicted",
                        confidence: str = "confidence") -> DataFrame:
    """Add the most probable class and its posterior probability to each row; both are NULL
    when the model has seen no labelled row. Ties go to the later class in text order."""
    feats = model.features
    top = model.classes.agg(F.max(F.struct("_base", "_class")).alias("top")).first()["top"]
    if top is None:
        return df.select("*", F.lit(None).cast("string").alias(out),
                         F.lit(None).cast("double").alias(confidence))
    # sum over all classes, relative to the best of them
    others = model.classes.agg(F.sum(F.exp(F.col("_base") - top["_base"]))).first()[0]
    combos = df.select(*feats).distinct()
    seen = (combos.select(*feats, _feature_pairs(feats).alias("_p"))
            .select(*feats, "_p._feature", "_p._value")
            .join(model.counts, ["_feature", "_value"])
            .groupBy(*feats, "_class")
            .agg(F.sum(F.log(F.col("_n") / model.alpha + 1)).alias("_gain"))
            .join(broadcast_if_small(model.classes), "_class")
            .withColumn("_score", F.col("_base") + F.col("_gain")))
    relative = F.col("_score") - top["_base"]
    best = seen.groupBy(*feats).agg(
        F.max(F.struct("_score", "_class")).alias("_best"),
        F.sum(F.exp(relative) - F.exp(F.col("_base") - top["_base"])).alias("_more"))
    best = best.select(*[F.col(f).alias(f"_k_{f}") for f in feats], "_best", "_more")
    cond = [df[f].eqNullSafe(best[f"_k_{f}"]) for f in feats]
    unseen = F.struct(F.lit(top["_base"]).alias("_score"), F.lit(top["_class"]).alias("_class"))
    choice = F.greatest(F.coalesce("_best", unseen), unseen)
    share = F.exp(choice["_score"] - top["_base"]) / (others + F.coalesce("_more", F.lit(0.0)))
    return (df.join(broadcast_if_small(best), cond, "left")
            .select(*df.columns, choice["_class"].alias(out),
                    F.least(share, F.lit(1.0)).alias(confidence)))
