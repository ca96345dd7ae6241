"""Customer identity: accounts of one person under several ids.

Rows are linked through shared contact keys and grouped with the distributed
connected-components operator; no pairwise comparison of rows is made, so a
key shared by a large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.graph import connected_components
from scrubjay.operators.placement import HOT_KEY_ROWS, join_split_hot
from scrubjay.plans.customers import email_clean, phone_normalized
from scrubjay.plans.exports import ShopExports
from scrubjay.sources.storage import scratch_table

#: Placeholder that the export carries for customers without a birth date.
UNKNOWN_BIRTH = "1900-01-01"


def _edges(customers: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``(user_id, key)`` pairs; each key is tagged with its kind so that an
    email never links to an equal-looking phone."""
    items = F.array(*[F.when(expr.isNotNull(), F.concat(F.lit(f"{kind}:"), expr))
                      for kind, expr in keys.items()])
    return (customers.select("user_id", F.explode_outer(items).alias("key"))
            .filter(F.col("user_id").isNotNull()))


def identity_clusters(customers: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``user_id, cluster_id, cluster_size``: components of the link relation,
    named by their smallest user id."""
    comps = connected_components(_edges(customers, keys), "user_id", "key", "cluster_id")
    return _with_sizes(comps).select("user_id", "cluster_id", F.col("cluster_size").cast("long"))


def _with_sizes(comps: DataFrame) -> DataFrame:
    """Each id with the size of its cluster. Sizes are exact counts, so the
    clusters too large for one task are known and joined map-side."""
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    giant = sizes.filter(F.col("cluster_size") >= HOT_KEY_ROWS).select("cluster_id")
    return join_split_hot(comps, sizes, "cluster_id", "inner", hot=giant)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of customer ids sharing a repaired email or a normalized phone."""
    customers = ShopExports(spark, tables_dir).customers()
    return identity_clusters(customers, {"email": email_clean("email"),
                                         "phone": phone_normalized("phone_number")})


def _fuzzy_email(c: str = "email") -> Column:
    """Email reduced to its letters and digits after repair, so case, stray
    spaces, dots and a missing '@' no longer separate two spellings."""
    return F.nullif(F.regexp_replace(email_clean(c), "[^\\p{L}\\p{N}]", ""), F.lit(""))


def _phone_tail(c: str = "phone_number", digits: int = 8) -> Column:
    """The last ``digits`` digits of a phone, ignoring prefixes and punctuation;
    NULL when the number is shorter."""
    only = F.regexp_replace(F.col(c), "[^0-9]", "")
    return F.when(F.length(only) >= digits, F.substring(only, -digits, digits))


def _name_words(c: str = "name") -> Column:
    """Words of a name in lower case and alphabetical order, so ``Koch, Mira`` and
    ``MIRA KOCH`` agree; NULL without any letter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(c)), "[^\\p{L}]+", " ")), " ")
    return F.when(F.col(c).rlike("\\p{L}"), F.array_sort(words))


def _joined(words: Column, part) -> Column:
    return F.array_join(F.array_sort(F.transform(words, part)), " ")


def near_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customer ids that probably belong to the same person.

    Ids are linked when they share a repaired email (compared on letters and
    digits only); the last eight digits of the phone and the initials of the
    name; or the birth date and a name that sounds alike, which bridges typing
    errors. The date that stands for an unknown birthday counts as none. One
    row per id in a group of two or more ids: user_id, cluster_id (smallest id
    of the group), cluster_size and the kinds of evidence that link the id to
    others.
    """
    name = _name_words("name")
    born = F.when(~tx.is_blank("birth_date") & (F.trim("birth_date") != UNKNOWN_BIRTH),
                  F.trim("birth_date"))
    both = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.concat_ws("|", a, b))
    keys = {
        "email": _fuzzy_email("email"),
        # one field alone links strangers, the more of them the larger the table
        "phone": both(_phone_tail("phone_number"), _joined(name, lambda w: F.substring(w, 1, 1))),
        "name_birth": both(born, _joined(name, F.soundex)),
    }
    # read by the components and again for the evidence, so written once
    edges = scratch_table(_edges(customers, keys).distinct())
    comps = connected_components(edges, "user_id", "key", "cluster_id")
    # a key supports a link when at least two distinct ids hold it
    shared = (edges.filter(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") > 1))
    evidence = (edges.join(shared, "key", "left_semi")
                .select("user_id", F.substring_index("key", ":", 1).alias("kind"))
                .groupBy("user_id").agg(F.array_sort(F.collect_set("kind")).alias("matched_on")))
    return (_with_sizes(comps).filter(F.col("cluster_size") > 1)
            .join(evidence, "user_id", "left")
            .select("user_id", "cluster_id", F.col("cluster_size").cast("long"), "matched_on"))


def near_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customer ids in the customer export that probably belong to
    one person (see :func:`near_duplicate_groups`)."""
    return near_duplicate_groups(ShopExports(spark, tables_dir).customers())
