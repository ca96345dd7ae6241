"""Predict a missing marketing channel from the order and the web visit that led to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.classify import predict_naive_bayes, train_naive_bayes
from scrubjay.operators.placement import join_split_hot
from scrubjay.plans import defaults as d
from scrubjay.plans.exports import ShopExports
from scrubjay.plans.orders import order_repairs

#: What tells channels apart; product, country and date do not.
CHANNEL_FEATURES = ["referrer", "landing_page", "purchase_platform", "account_creation_method"]


def channel_features(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """The orders with the features of their channel; an order without a recorded visit has
    NULL for the visit's features, a visit without a referrer an empty one."""
    visit = visits.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.max(F.lower("referrer")), F.lit("")).alias("referrer"),
        F.max("landing_page").alias("landing_page"))
    rows = orders.select("order_id", "user_id", "loaded_at", "marketing_channel",
                         "purchase_platform", order_repairs()["account_creation_method_clean"]
                         .alias("account_creation_method"))
    return join_split_hot(rows, visit, "order_id", "left")


def channel_is_missing(c: str = "marketing_channel"):
    return tx.is_blank(c) | (F.col(c) == d.UNKNOWN)


def impute_channels(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders whose channel is blank or unknown, with the predicted channel and
    its posterior probability, learnt from the orders whose channel is known."""
    rows = channel_features(orders, visits)
    model = train_naive_bayes(rows.filter(~channel_is_missing()), CHANNEL_FEATURES,
                              "marketing_channel")
    scored = predict_naive_bayes(rows.filter(channel_is_missing()), model,
                                 out="predicted_channel", confidence="confidence")
    return scored.select("order_id", "user_id", "loaded_at", "marketing_channel",
                         "predicted_channel", "confidence")


def channel_accuracy(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """One row: how often the prediction is right on held-out orders of known channel (those
    whose id ends in 0, 1 or 2), and how often the most frequent channel would be."""
    rows = channel_features(orders, visits).filter(~channel_is_missing())
    held_out = F.coalesce(F.col("order_id").rlike(r"[012]\z"), F.lit(False))
    train = rows.filter(~held_out)
    sizes = train.groupBy("marketing_channel").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.agg(F.sum("n").alias("n"),
                      F.min(F.struct(-F.col("n"), "marketing_channel")).alias("top")).first()
    majority = F.lit(first.top and first.top.marketing_channel).cast("string")
    scored = predict_naive_bayes(
        rows.filter(held_out), train_naive_bayes(train, CHANNEL_FEATURES, "marketing_channel"))
    share = lambda guess: F.avg((F.col("marketing_channel") == guess).cast("int"))
    return scored.agg(
        F.lit(first.n or 0).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        majority.alias("majority_channel"), share(majority).alias("majority_accuracy"),
        share(F.col("predicted")).alias("accuracy"))


def impute_marketing_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return impute_channels(ex.orders(), ex.visits())


def impute_marketing_channel_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return channel_accuracy(ex.orders(), ex.visits())
