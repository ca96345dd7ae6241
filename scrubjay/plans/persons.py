"""One record per person, out of several accounts and an older customer file.

Accounts are linked by fixed rules of evidence (:func:`account_pairs`), followed from account
to account, and merged into one record per person, which every order then points to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.functions.similarity import one_deleted, one_edit_apart
from scrubjay.operators.graph import connected_components
from scrubjay.operators.integrity import orphan_keys
from scrubjay.operators.placement import HOT_KEY_ROWS, join_split_hot
from scrubjay.plans import defaults as d
from scrubjay.plans.customers import (
    birth_date,
    email_clean,
    phone_normalized,
    registration_date,
)
from scrubjay.plans.exports import ShopExports, write_checked
from scrubjay.plans.orders import purchase_date
from scrubjay.sources.storage import scratch_table, write_and_read, write_table

#: Digits at the end of a phone number that tell phones apart, however the prefix is written.
PHONE_DIGITS = 8


#: Up to this many records that share a value are compared with each other directly.
FEW_RECORDS = 16


def _born() -> Column:
    """The birth date; the date that stands for an unknown one is none."""
    return F.when(F.col("birth_date") != d.BIRTH_PLACEHOLDER, birth_date())


def _phone_end() -> Column:
    """The last digits of a phone number without its extension; NULL if there are fewer."""
    digits = F.regexp_replace(F.regexp_replace("phone_number", "(?s)[xX].*", ""), "[^0-9]+", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def customer_records(ex: ShopExports) -> DataFrame:
    """The rows of today's and of the older customer file that have an id, with cleaned values;
    ``current`` marks today's. They are written once, so no later step cleans a value again."""
    rows = (ex.customers().withColumn("current", F.lit(True))
            .unionByName(ex.old_customers().withColumn("current", F.lit(False))))
    return scratch_table(rows.filter(F.col("user_id").isNotNull()).select(
        "user_id", "current", tx.clean_name("name").alias("name"), email_clean().alias("email"),
        phone_normalized().alias("phone"), _phone_end().alias("phone_end"),
        tx.extract_street("address").alias("street"), tx.extract_city("address").alias("city"),
        _born().alias("birth_date"), registration_date().alias("registration_date"),
        tx.standardize_flag("bonus_member", d.FLAG_YES, d.FLAG_NO).alias("bonus_member")))


def account_pairs(records: DataFrame) -> DataFrame:
    """``(user_id_a, user_id_b, by_contact, by_person)``: pairs of ids that probably belong to one
    person, from :func:`customer_records`.

    Evidence by contact: the same email or phone, with the same birth date or a name at most
    one typing error apart. By person: such a name, the same birth date and the same city.
    Only values that several records share are looked at further. Where few share a value, they
    are compared with each other; where many do, they first meet in a join on birth dates and on
    names with one character less, so no two records are compared without need.
    """
    held = lambda c: F.when(~tx.is_blank(c), F.col(c))
    evidence = F.array(
        F.struct(held("email").alias("value"), F.lit("email").alias("kind")),
        F.struct(F.col("phone_end").alias("value"), F.lit("phone").alias("kind")),
        F.struct(F.concat(F.col("birth_date").cast("string"), held("city")).alias("value"),
                 F.lit("person").alias("kind")))
    known = (records.select("user_id", F.lower(held("name")).alias("name"),
                            F.col("birth_date").alias("born"), F.inline(evidence))
             .filter("value IS NOT NULL AND (name IS NOT NULL OR born IS NOT NULL AND kind <> 'person')")
             .distinct())
    shared = known.groupBy("value", "kind").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    names = F.transform(one_deleted(F.col("name")), lambda form: F.concat(F.lit("name "), form))
    born = F.when(F.col("kind") != "person", F.array(F.concat(F.lit("born "), F.col("born"))))
    none = F.array().cast("array<string>")
    forms = F.when(F.col("n") > FEW_RECORDS, F.concat(F.coalesce(names, none), F.coalesce(born, none))
                   ).otherwise(F.array(F.lit("")))
    # the outer form keeps Spark from building the forms a second time to test for empty lists
    met = scratch_table(known.join(shared, ["value", "kind"]).select(
        "value", "kind", "user_id", "name", "born", F.explode_outer(forms).alias("form")))
    a, b = met.alias("a"), met.alias("b")
    agree = (((F.col("kind") != "person") & (F.col("a.born") == F.col("b.born")))
             | one_edit_apart(F.col("a.name"), F.col("b.name")))
    return (a.join(b, ["value", "kind", "form"])
            .filter((F.col("a.user_id") < F.col("b.user_id")) & agree)
            .groupBy(F.col("a.user_id").alias("user_id_a"), F.col("b.user_id").alias("user_id_b"))
            .agg(F.bool_or(F.col("kind") != "person").alias("by_contact"),
                 F.bool_or(F.col("kind") == "person").alias("by_person")))


def persons_of_accounts(records: DataFrame) -> DataFrame:
    """``(user_id, person_id, single)`` of all ids: the smallest id that pairs connect it to, and
    whether the person has no more than one record. Only ids in pairs are followed further."""
    pairs = scratch_table(account_pairs(records).select("user_id_a", "user_id_b"))
    link = F.col("user_id_a").alias("link")
    linked = connected_components(pairs.select(F.col("user_id_a").alias("user_id"), link)
                                  .union(pairs.select("user_id_b", link)),
                                  "user_id", "link", "person_id")
    return (records.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .join(linked, "user_id", "left")
            .select("user_id", F.coalesce("person_id", "user_id").alias("person_id"),
                    (F.col("person_id").isNull() & (F.col("n") == 1)).alias("single")))


def most_frequent_values(rows: DataFrame, key: str, values: list[str], preferred: str,
                         single: str) -> DataFrame:
    """Per ``key``, the most frequent non-NULL value of each column in ``values``, as text. Ties
    go to values with a row marked ``preferred``, then to the smallest. Values are counted before
    they meet, so a key may hold any number of rows. Rows marked ``single`` are the only one of
    their key and need no counting."""
    text = [F.col(name).cast("string").alias(name) for name in values]
    listed = F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value"))
                       for name, value in zip(values, text)])
    counted = (rows.filter(~F.col(single)).select(key, preferred, F.inline(listed))
               .filter("value IS NOT NULL").groupBy(key, "name", "value")
               .agg((-F.count(F.lit(1))).alias("n"), (~F.bool_or(preferred)).alias("other")))
    best = lambda name: F.min(F.when(F.col("name") == name, F.struct("n", "other", "value")))
    return (counted.groupBy(key).agg(*[best(name)["value"].alias(name) for name in values])
            .unionByName(rows.filter(single).select(key, *text)))


def _on_user(rows: DataFrame, persons: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with the person of their user; ``counts`` tells users too large for one task."""
    hot = counts.filter(F.col("n") >= HOT_KEY_ROWS).select("user_id")
    return join_split_hot(rows, persons, "user_id", "left", hot=hot)


def near_duplicate_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customer ids, old and new, that probably belong to one person."""
    return account_pairs(customer_records(ShopExports(spark, tables_dir)))


def merge_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one record per person, the person of each customer id, and all orders with their
    person; check that persons are unique and that orders refer to known ones."""
    ex = ShopExports(spark, tables_dir)
    base, records = ex.job_dir("merge_customer_accounts"), customer_records(ex)
    persons = write_and_read(persons_of_accounts(records), f"{base}/person_of_user")
    orders = scratch_table(ex.orders().groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    accounts = (persons.join(orders, "user_id", "left").groupBy("person_id")
                .agg(F.count(F.lit(1)).alias("n_accounts"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("n_orders")))
    best = most_frequent_values(
        records.join(persons, "user_id"), "person_id",
        ["name", "email", "phone", "street", "city", "birth_date", "registration_date",
         "bonus_member"], "current", "single")
    dates = {c: F.col(c).cast("date") for c in ("birth_date", "registration_date")}
    merged = write_checked(accounts.join(best, "person_id", "left").withColumns(dates),
                           f"{base}/persons", "persons", ["person_id"])
    placed = write_and_read(_on_user(ex.orders(), persons.drop("single"), orders), f"{base}/orders")
    write_table(orphan_keys(placed, ["person_id"], merged, ["person_id"]), f"{base}/orders_key_check")
    return merged


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers order again in the months after their first order, by the month of
    that order and by bonus membership. Accounts of one person are one customer."""
    ex = ShopExports(spark, tables_dir)
    records = customer_records(ex)
    persons = scratch_table(persons_of_accounts(records))
    bonus = most_frequent_values(records.join(persons, "user_id"), "person_id", ["bonus_member"],
                                 "current", "single")
    # one row per user and month is left before users meet their persons
    months = (ex.orders().select("user_id", F.trunc(purchase_date(), "month").alias("month"))
              .filter("month IS NOT NULL").distinct().join(persons, "user_id", "left")
              .groupBy(F.coalesce("person_id", "user_id").alias("person_id"))
              .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")))
    active = (months.join(bonus, "person_id", "left")
              .select("cohort_month", "bonus_member", F.explode("months").alias("month"))
              .groupBy("cohort_month", "bonus_member",
                       F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # all customers of a cohort ordered in its first month; a cohort has a row per month at most
    first = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(
        Window.partitionBy("cohort_month", "bonus_member"))
    return (active.withColumn("n_customers", first)
            .select("cohort_month", "bonus_member", "months_since", "n_customers", "n_active",
                    (F.col("n_active") / F.col("n_customers")).alias("retention")))
