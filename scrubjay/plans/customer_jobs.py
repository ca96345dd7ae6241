"""Jobs over the raw customer export (some also read orders and dialling codes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions import dates as dt
from scrubjay.functions import numbers as num
from scrubjay.functions import text as tx
from scrubjay.operators import checks, profile
from scrubjay.operators import duplicates as dup
from scrubjay.operators.enrich import impute_phone_prefix, longest_prefix_census
from scrubjay.operators.integrity import check_foreign_key, check_primary_key
from scrubjay.operators.rules import count_violations
from scrubjay.plans import defaults as d
from scrubjay.plans import sql_fragments as q
from scrubjay.plans.customers import (
    audit_customer_findings,
    birth_date,
    build_clean_customers,
    email_clean,
    phone_normalized,
    registration_date,
)
from scrubjay.plans.exports import ShopExports, as_of, write_checked
from scrubjay.plans.orders import build_clean_orders, purchase_date, ship_date
from scrubjay.sources import storage


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShopExports(spark, tables_dir).customers()


def find_upper_case_names(spark: SparkSession, tables_dir: str, case: str = "upper") -> DataFrame:
    return checks.find_uniform_case(_customers(spark, tables_dir), "name", case,
                                    show=["user_id", "name"])


def find_email_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.find_containing(_customers(spark, tables_dir), "email", d.EMAIL_TYPO_NEEDLES,
                                  show=["user_id", "email"])


def find_emails_without_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.find_lacking(_customers(spark, tables_dir), "email", "@",
                               show=["user_id", "email"])


def find_malformed_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.find_format_violations(_customers(spark, tables_dir), "phone_number",
                                         d.PHONE_PATTERN, show=["user_id", "phone_number"])


def find_phones_with_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.find_format_matches(_customers(spark, tables_dir), "phone_number", "[A-Za-z]",
                                      show=["user_id", "phone_number"])


def find_excess_commas(spark: SparkSession, tables_dir: str, char: str = ",",
                       allowed: int = 1) -> DataFrame:
    return checks.find_excess_delimiters(_customers(spark, tables_dir), "address", char, allowed,
                                         show=["user_id", "address"], count_as="n_commas")


def find_short_phones(spark: SparkSession, tables_dir: str,
                      min_len: int = d.PHONE_MIN_LEN) -> DataFrame:
    return checks.find_too_short(_customers(spark, tables_dir), "phone_number", min_len,
                                 show=["user_id", "phone_number"])


def _parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select(
        "user_id", birth_date("birth_date").alias("birth_date_clean"),
        registration_date("registration_date").alias("registration_date_clean"))


def find_future_dates(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                      ) -> DataFrame:
    return checks.find_future_dates(
        _parsed_dates(spark, tables_dir), ["birth_date_clean", "registration_date_clean"],
        as_of(as_of_date), labels=["birth", "registration"],
        show=["user_id", "birth_date_clean", "registration_date_clean"])


def find_registered_before_birth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.find_out_of_sequence(_parsed_dates(spark, tables_dir), "birth_date_clean",
                                       "registration_date_clean")


def customer_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.record_conflicts(_customers(spark, tables_dir), "user_id")


def audit_customers(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                    ) -> DataFrame:
    return audit_customer_findings(_customers(spark, tables_dir), as_of(as_of_date))


def build_customers_clean(ex: ShopExports, as_of_date: str | None = None,
                          clean_orders: DataFrame | None = None) -> DataFrame:
    orders = clean_orders if clean_orders is not None else build_clean_orders(ex.orders())
    return build_clean_customers(ex.customers(), orders, ex.dialling(), as_of(as_of_date))


def clean_customers(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                    ) -> DataFrame:
    """Build and write the cleaned customer table, then check its keys: the
    primary key on user_id and the foreign key from the cleaned orders."""
    ex = ShopExports(spark, tables_dir)
    base = ex.job_dir("clean_customers", as_of_date)
    written = write_checked(build_customers_clean(ex, as_of_date),
                            base + "/customer_data_clean", "customer_data_clean", ["user_id"],
                            expected_rows=ex.customers())
    # cleaning keeps user_id as it is, so the raw orders carry the same references
    orphans = check_foreign_key(ex.orders().select("order_id", "user_id"), ["user_id"], written,
                                ["user_id"])
    storage.write_table(orphans, base + "/order_user_fk_check")
    return written


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("user_id", tx.clean_name("name").alias("name_clean"))


def extract_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select(
        "user_id", tx.extract_street("address").alias("address_street_clean"))


def extract_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select(
        "user_id", tx.extract_city("address").alias("address_city_clean"))


def repair_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("user_id", email_clean("email").alias("email_clean"))


def normalize_phones(spark: SparkSession, tables_dir: str, min_len: int = d.PHONE_MIN_LEN
                     ) -> DataFrame:
    return _customers(spark, tables_dir).select(
        "user_id", phone_normalized("phone_number", min_len).alias("phone_normalized"))


def null_implausible_birth_dates(spark: SparkSession, tables_dir: str,
                                 as_of_date: str | None = None,
                                 max_years: int = d.MAX_AGE_YEARS) -> DataFrame:
    return _customers(spark, tables_dir).select("user_id", dt.null_before_years(
        birth_date("birth_date"), as_of(as_of_date), max_years).alias("birth_date_clean"))


def parse_registration_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select(
        "user_id", registration_date("registration_date").alias("registration_date_clean"))


def standardize_bonus_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("user_id", tx.standardize_flag(
        "bonus_member", d.FLAG_YES, d.FLAG_NO).alias("bonus_member_clean"))


def impute_phone_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    phones = ex.customers().select("user_id", phone_normalized("phone_number").alias("_phone"))
    out = impute_phone_prefix(phones, "_phone", build_clean_orders(ex.orders()), ex.dialling())
    return out.select("user_id", "phone_number_clean")


def preview_registration_dates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return profile.preview(_customers(spark, tables_dir), ["user_id", "registration_date"], n)


def lowest_birth_dates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    parsed = _customers(spark, tables_dir).select(
        "user_id", birth_date("birth_date").alias("birth_date_clean"))
    return profile.lowest_values(parsed, "birth_date_clean", n)


def customer_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_primary_key(_customers(spark, tables_dir).select("user_id"), ["user_id"])


def orders_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    return check_foreign_key(ex.orders(), ["user_id"], ex.customers(), ["user_id"],
                             show=["order_id", "user_id"])


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_keys(_customers(spark, tables_dir).select("user_id"), ["user_id"])


# Character classes counted in raw phone numbers.
PHONE_FORMATS = {
    "hyphen": "-", "bracket": r"[()]", "plus": r"\+", "dot": r"\.", "letter": "[A-Za-z]",
    "space": " ", "digits_only": "[0-9]+",
}


def phone_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.format_census(_customers(spark, tables_dir), "phone_number", PHONE_FORMATS,
                                 whole=["digits_only"])


# Whole-value shapes of registration dates.
REGISTRATION_SHAPES = {
    "slash": "[0-9]{2}/[0-9]{2}/[0-9]{4}", "dot": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "iso": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def registration_day_month_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.day_month_order(_customers(spark, tables_dir), "registration_date",
                                   REGISTRATION_SHAPES)


def customer_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_violations(_customers(spark, tables_dir), {
        "email_lacks_at": ~F.col("email").contains("@"),
        "email_upper": tx.is_upper("email"),
        "phone_too_short": F.length("phone_number") < d.PHONE_MIN_LEN,
        "name_comma": F.col("name").contains(","),
    })


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that no order refers to, with their customer row count.

    Order user ids are deduplicated first (partial aggregation), so the anti
    join meets one row per ordering user rather than every order line.
    """
    ex = ShopExports(spark, tables_dir)
    ordering = ex.orders().select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    per_id = ex.customers().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_id.join(ordering, "user_id", "left_anti")


def email_provider_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _customers(spark, tables_dir).select(email_clean("email").alias("email_clean"))
    provider = F.when(F.col("email_clean").contains("@"),
                      F.substring_index("email_clean", "@", -1)).otherwise(
        F.when(F.col("email_clean").isNotNull(), F.lit("")))
    return e.groupBy(provider.alias("provider")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("email_clean").contains("@")).alias("has_at"))


def phone_prefix_census(spark: SparkSession, tables_dir: str, as_of_date: str | None = None
                        ) -> DataFrame:
    ex = ShopExports(spark, tables_dir)
    phones = build_customers_clean(ex, as_of_date).select("phone_number_clean")
    return longest_prefix_census(phones, "phone_number_clean", ex.dialling())


def unparsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank raw values that the cleaning parsers turn into NULL, per column."""
    ex = ShopExports(spark, tables_dir)
    order_checks = {
        "purchase_ts": purchase_date("purchase_ts"),
        "ship_ts": ship_date("ship_ts"),
        "usd_price": num.decimal_from_comma("usd_price"),
    }
    customer_checks = {
        "birth_date": birth_date("birth_date"),
        "registration_date": registration_date("registration_date"),
    }

    def failures(df: DataFrame, table: str, parsers: dict) -> DataFrame:
        items = F.array(*[F.when(~tx.is_blank(c) & p.isNull(), F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, p in parsers.items()])
        return (df.select(F.explode(F.array_compact(items)).alias("_f"))
                .groupBy("_f.column_name", "_f.value").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(table).alias("table_name"), "column_name", "value", "n"))

    return failures(ex.orders(), "shop_orders", order_checks).unionByName(
        failures(ex.customers(), "shop_customers", customer_checks))


# ------------------------------------------------- DuckDB reference queries
# The same questions stated in DuckDB SQL over the raw ``shop_customers``,
# ``shop_orders`` and ``dialling_codes`` views.

UPPER_CASE_NAMES_SQL = "SELECT user_id, name FROM shop_customers WHERE name = upper(name)"

EMAIL_TYPOS_SQL = """
SELECT user_id, email FROM shop_customers
WHERE contains(email, ' ') OR contains(email, 'mialor.') OR contains(email, 'postbx.')
   OR contains(email, '.exmaple')
"""

EMAILS_WITHOUT_AT_SQL = "SELECT user_id, email FROM shop_customers WHERE NOT contains(email, '@')"

MALFORMED_PHONES_SQL = """
SELECT user_id, phone_number FROM shop_customers
WHERE NOT regexp_full_match(phone_number, '[+]?[0-9]+')
"""

PHONES_WITH_LETTERS_SQL = """
SELECT user_id, phone_number FROM shop_customers WHERE regexp_matches(phone_number, '[A-Za-z]')
"""

EXCESS_COMMAS_SQL = """
SELECT user_id, address, CAST(length(address) - length(replace(address, ',', '')) AS INTEGER)
       AS n_commas
FROM shop_customers WHERE length(address) - length(replace(address, ',', '')) > 1
"""

SHORT_PHONES_SQL = "SELECT user_id, phone_number FROM shop_customers WHERE length(phone_number) < 8"

REGISTERED_BEFORE_BIRTH_SQL = f"""
SELECT * FROM (SELECT user_id, {q.iso_date('birth_date')} AS birth_date_clean,
                      {q.date_by_shape('registration_date')} AS registration_date_clean
               FROM shop_customers)
WHERE registration_date_clean < birth_date_clean
"""

CLEAN_NAMES_SQL = f"""
SELECT user_id, {q.title("regexp_replace(name, '[, ]+', ' ', 'g')")} AS name_clean
FROM shop_customers
"""

EXTRACT_STREETS_SQL = f"""
WITH x AS (SELECT user_id, replace(address, ',', ' ') AS a FROM shop_customers)
SELECT user_id, replace({q.title(
    "CASE WHEN regexp_matches(a, '[0-9]') THEN regexp_extract(a, '^((?s).*[0-9][A-Za-z]?)', 1) "
    "ELSE a END")}, '  ', ' ') AS address_street_clean
FROM x
"""

EXTRACT_CITIES_SQL = f"""
SELECT user_id, {q.title(
    "regexp_replace(replace(address, ',', ''), '^[^0-9]*[0-9]+[A-Za-z]?[ \\t\\n\\x0B\\f\\r]*', '')")}
    AS address_city_clean
FROM shop_customers
"""

REPAIRED_EMAILS_SQL = f"SELECT user_id, {q.email_clean('email')} AS email_clean FROM shop_customers"

NORMALIZED_PHONES_SQL = f"""
SELECT user_id, {q.phone_normalized('phone_number')} AS phone_normalized FROM shop_customers
"""

PARSED_REGISTRATION_DATES_SQL = f"""
SELECT user_id, {q.date_by_shape('registration_date')} AS registration_date_clean
FROM shop_customers
"""

BONUS_FLAGS_SQL = """
SELECT user_id, CASE WHEN bonus_member IN ('N', 'FALSE') THEN 'No'
                     WHEN bonus_member IN ('Y', 'True') THEN 'Yes'
                     ELSE bonus_member END AS bonus_member_clean
FROM shop_customers
"""

CUSTOMER_PRIMARY_KEY_SQL = """
SELECT user_id, count(*) AS n, CASE WHEN user_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM shop_customers GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_id, user_id FROM shop_orders o
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.user_id = o.user_id)
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT user_id, count(*) AS n FROM shop_customers GROUP BY user_id HAVING count(*) > 1
"""

PHONE_FORMAT_CENSUS_SQL = """
SELECT pattern, CAST(n AS BIGINT) AS n FROM (
  SELECT count(*) FILTER (WHERE contains(phone_number, '-')) AS hyphen,
         count(*) FILTER (WHERE regexp_matches(phone_number, '[()]')) AS bracket,
         count(*) FILTER (WHERE contains(phone_number, '+')) AS plus,
         count(*) FILTER (WHERE contains(phone_number, '.')) AS dot,
         count(*) FILTER (WHERE regexp_matches(phone_number, '[A-Za-z]')) AS letter,
         count(*) FILTER (WHERE contains(phone_number, ' ')) AS space,
         count(*) FILTER (WHERE regexp_full_match(phone_number, '[0-9]+')) AS digits_only
  FROM shop_customers) UNPIVOT (n FOR pattern IN (hyphen, bracket, plus, dot, letter, space,
                                                  digits_only))
"""

REGISTRATION_DAY_MONTH_ORDER_SQL = """
WITH s AS (
  SELECT registration_date AS r,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'slash'
              WHEN regexp_full_match(registration_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN 'dot'
              WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
         END AS shape
  FROM shop_customers)
SELECT shape, count(r) AS n,
       count(r) FILTER (WHERE CAST(regexp_extract(r, '^([0-9]+)', 1) AS INTEGER) > 12)
         AS n_first_gt_12
FROM (SELECT * FROM s WHERE shape IS NOT NULL
      UNION ALL SELECT NULL, x FROM (VALUES ('slash'), ('dot'), ('iso')) v(x))
GROUP BY shape
"""

CUSTOMER_RULE_COUNTS_SQL = """
SELECT rule, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total FROM (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE NOT contains(email, '@')) AS email_lacks_at,
         count(*) FILTER (WHERE email = upper(email)) AS email_upper,
         count(*) FILTER (WHERE length(phone_number) < 8) AS phone_too_short,
         count(*) FILTER (WHERE contains(name, ',')) AS name_comma
  FROM shop_customers)
UNPIVOT (n FOR rule IN (email_lacks_at, email_upper, phone_too_short, name_comma))
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT user_id, count(*) AS n_rows FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = c.user_id)
GROUP BY user_id
"""

EMAIL_PROVIDER_CENSUS_SQL = f"""
WITH e AS (SELECT {q.email_clean('email')} AS e FROM shop_customers)
SELECT CASE WHEN contains(e, '@') THEN split_part(e, '@', -1)
            WHEN e IS NOT NULL THEN '' END AS provider,
       count(*) AS n, bool_or(contains(e, '@')) AS has_at
FROM e GROUP BY ALL
"""

CUSTOMER_RECORD_CONFLICTS_SQL = """
WITH g AS (
  SELECT user_id, count(*) AS n_rows,
         count(DISTINCT (name, address, email, phone_number, birth_date, registration_date,
                         bonus_member)) AS n_versions,
         count(DISTINCT {'v': address}) AS address, count(DISTINCT {'v': birth_date}) AS birth_date,
         count(DISTINCT {'v': bonus_member}) AS bonus_member, count(DISTINCT {'v': email}) AS email,
         count(DISTINCT {'v': name}) AS name, count(DISTINCT {'v': phone_number}) AS phone_number,
         count(DISTINCT {'v': registration_date}) AS registration_date
  FROM shop_customers GROUP BY user_id HAVING count(*) > 1)
SELECT user_id, n_rows, n_versions,
       list_filter(['address', 'birth_date', 'bonus_member', 'email', 'name', 'phone_number',
                    'registration_date'],
                   lambda c: CASE c WHEN 'address' THEN address > 1
                                    WHEN 'birth_date' THEN birth_date > 1
                                    WHEN 'bonus_member' THEN bonus_member > 1
                                    WHEN 'email' THEN email > 1 WHEN 'name' THEN name > 1
                                    WHEN 'phone_number' THEN phone_number > 1
                                    ELSE registration_date > 1 END) AS differing_columns
FROM g
"""

# Customers whose dates lie after 1 January 2025.
FUTURE_DATES_SQL = f"""
SELECT user_id, birth_date_clean, registration_date_clean,
       CASE WHEN birth_date_clean > DATE '2025-01-01' AND registration_date_clean > DATE '2025-01-01'
            THEN 'both' WHEN birth_date_clean > DATE '2025-01-01' THEN 'birth'
            ELSE 'registration' END AS which
FROM (SELECT user_id, {q.iso_date('birth_date')} AS birth_date_clean,
             {q.date_by_shape('registration_date')} AS registration_date_clean FROM shop_customers)
WHERE birth_date_clean > DATE '2025-01-01' OR registration_date_clean > DATE '2025-01-01'
"""
