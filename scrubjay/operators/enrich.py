"""Lookups and enrichment: dialling codes onto orders and phones.

Lookup tables are broadcast only after their size has been checked; a lookup
that turns out large is joined with a regular shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.placement import broadcast_if_small, join_split_hot

def lookup_join(df: DataFrame, lookup: DataFrame, col: str, key: str,
                how: str = "inner", checked: bool = True) -> DataFrame:
    """Attach lookup columns by exact equality of ``df[col]`` and ``lookup[key]``.

    Each match yields a row, so a key held twice by the lookup doubles the row.
    """
    side = broadcast_if_small(lookup) if checked else lookup
    joined = df.join(side, df[col] == side[key], how)
    return joined if col == key else joined.drop(side[key])


def earliest_code_per_user(orders: DataFrame, codes: DataFrame, user: str = "user_id",
                           country: str = "country_code_clean",
                           date: str = "purchase_ts_clean", order_id: str = "order_id_clean",
                           code_key: str = "country_code", code: str = "phone_code") -> DataFrame:
    """Per user, the dialling code of the earliest order whose country has a
    non-empty code: NULL dates last, ties by the smaller order id.

    ``min_by`` is a declarative aggregate, so Spark pre-aggregates inside each
    task and a user holding a large share of the orders costs one partial row
    per task.
    """
    usable = codes.filter(~tx.is_blank(code)).select(
        F.col(code_key).alias("_cc"), F.col(code).alias("_code"))
    side = broadcast_if_small(usable)
    matched = (orders.select(user, country, date, order_id)
               .join(side, F.col(country) == F.col("_cc"), "inner"))
    order_key = F.struct(F.col(date).isNull(), F.col(date), F.col(order_id))
    return matched.groupBy(user).agg(F.min_by("_code", order_key).alias("_user_code"))


def prefix_phone(phone: Column, dialling_code: Column) -> Column:
    """Prepend the dialling code, as stored, to a non-NULL phone lacking '+'."""
    return (F.when(phone.isNotNull() & ~phone.contains("+") & dialling_code.isNotNull(),
                   F.concat(dialling_code, phone))
            .otherwise(phone))


def impute_phone_prefix(customers: DataFrame, phone: str, orders: DataFrame, codes: DataFrame,
                        out: str = "phone_number_clean", user: str = "user_id") -> DataFrame:
    """Prefix phones lacking '+' with the code of the user's earliest order
    country. One output row per customer row."""
    per_user = earliest_code_per_user(orders, codes, user=user)
    # a user id repeated across a huge share of the customer rows is joined map-side
    joined = join_split_hot(customers, per_user, user, "left")
    return (joined.withColumn(out, prefix_phone(F.col(phone), F.col("_user_code")))
            .drop("_user_code"))


def longest_prefix_census(phones: DataFrame, phone: str, codes: DataFrame,
                          code: str = "phone_code") -> DataFrame:
    """Rows per dialling-code prefix of ``phone``: NULL phones form group NULL,
    phones without '+' group '', the rest group under the longest non-empty
    code they start with, or '+' when none matches.

    Phones are first reduced to distinct values with counts; each distinct
    phone then tries its prefixes up to the longest code length against the
    (broadcast, size-checked) code set.
    """
    code_set = codes.filter(~tx.is_blank(code)).select(F.col(code).alias("_prefix")).distinct()
    max_len = code_set.agg(F.max(F.length("_prefix"))).first()[0] or 0
    counted = phones.groupBy(F.col(phone).alias("_phone")).agg(F.count(F.lit(1)).alias("_n"))
    plus = counted.filter(F.col("_phone").contains("+"))
    candidates = plus.select("_phone", F.explode(F.array(*[
        F.substring("_phone", 1, k) for k in range(1, max_len + 1)])).alias("_prefix")) \
        if max_len else plus.select("_phone", F.lit(None).cast("string").alias("_prefix"))
    best = (candidates.join(broadcast_if_small(code_set), "_prefix", "inner")
            .groupBy("_phone").agg(F.max_by("_prefix", F.length("_prefix")).alias("_best")))
    grouped = (counted.join(best, "_phone", "left")
               .select(F.when(F.col("_phone").isNull(), F.lit(None).cast("string"))
                       .when(~F.col("_phone").contains("+"), F.lit(""))
                       .otherwise(F.coalesce("_best", F.lit("+"))).alias("prefix"), "_n"))
    return grouped.groupBy("prefix").agg(F.sum("_n").cast("long").alias("n"))
