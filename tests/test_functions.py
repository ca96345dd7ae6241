"""Edge cases of the column repairs and parsers, on small rows built here.

All names, addresses, emails and phone numbers below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from scrubjay.functions import dates as dt
from scrubjay.functions import numbers as num
from scrubjay.functions import text as tx
from scrubjay.plans import defaults as d


def one(spark, value, expr_fn):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr_fn(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,want", [
    ("MIRA KOCH", "Mira Koch"), ("mira,koch", "Mira Koch"), ("Mira  Koch", "Mira Koch"),
    ("Mira, Koch", "Mira Koch"), ("anna-lena o'dare", "Anna-Lena O'Dare"),
    ("MIRA,  KOCH", "Mira Koch"), ("émile ÿves", "Émile Ÿves"), (None, None),
])
def test_clean_name(spark, raw, want):
    assert one(spark, raw, tx.clean_name) == want


def test_clean_name_is_idempotent(spark):
    once = one(spark, "jörg,  o'neil-smith", tx.clean_name)
    assert one(spark, once, tx.clean_name) == once


@pytest.mark.parametrize("raw,want", [
    ("LINDENWEG 12B, BONN", "Lindenweg 12b"), ("Alte,Gasse 7,, Bad Ems", "Alte Gasse 7"),
    ("Ringweg 5, 10115 Berlin", "Ringweg 5 10115"), ("Am Markt, Ulm", "Am Markt Ulm"),
    (None, None),
])
def test_extract_street(spark, raw, want):
    assert one(spark, raw, tx.extract_street) == want


@pytest.mark.parametrize("raw,want", [
    ("LINDENWEG 12B, BONN", "Bonn"), ("Alte,Gasse 7,, Bad Ems", "Bad Ems"),
    ("Ringweg 5, Bad,Ems", "Badems"), ("Ringweg 5, 10115 Berlin", "10115 Berlin"),
    ("Ringweg 5,Berlin", "Erlin"), ("Am Markt, Ulm", "Am Markt Ulm"), (None, None),
])
def test_extract_city(spark, raw, want):
    assert one(spark, raw, tx.extract_city) == want


def email(c):
    return tx.repair_email(c, d.EMAIL_TYPOS, d.EMAIL_PROVIDERS)


@pytest.mark.parametrize("raw,want", [
    ("mk@mialor.example", "mk@mailor.example"), ("mkpostbox.example", "mk@postbox.example"),
    ("MKINBOXLY.EXAMPLE", "mk@inboxly.example"), ("mkpostbx.example", "mk@postbox.example"),
    ("mkunknown.example", "mkunknown.example"), ("mk @webpost.example", "mk @webpost.example"),
    (None, None),
])
def test_repair_email(spark, raw, want):
    assert one(spark, raw, email) == want
    assert one(spark, want, email) == want


@pytest.mark.parametrize("raw,want", [
    ("(202) 555-0142", "2025550142"), ("001.202.555.0142x77", "+1202555014277"),
    ("555-0142", None), ("+5550142", "+5550142"), ("00555014", None), (None, None),
])
def test_normalize_phone(spark, raw, want):
    assert one(spark, raw, tx.normalize_phone) == want


@pytest.mark.parametrize("raw,want", [
    ("03/04/2020", datetime.date(2020, 3, 4)), ("03.04.2020", datetime.date(2020, 4, 3)),
    ("2020-04-03", datetime.date(2020, 4, 3)), ("3.4.2020", None), ("31.02.2020", None),
    ("2020-04-03\n", None), (None, None),
])
def test_parse_by_shape(spark, raw, want):
    assert one(spark, raw, dt.parse_by_shape) == want


@pytest.mark.parametrize("raw,want", [
    ("03.04.2020", datetime.date(2020, 4, 3)), ("03-04-2020 10:15:00", datetime.date(2020, 3, 4)),
    ("  ", None), ("", None), (None, None), ("31.04.2021", None), ("3.4.2020", datetime.date(2020, 4, 3)),
    ("03/04/2020", datetime.date(2020, 4, 3)),
])
def test_parse_purchase_date(spark, raw, want):
    assert one(spark, raw, dt.parse_purchase_date) == want


@pytest.mark.parametrize("raw,want", [
    ("05/03/2021", datetime.date(2021, 3, 5)), ("05-03-2021", datetime.date(2021, 3, 5)),
    ("5.3.2021", datetime.date(2021, 3, 5)), ("2021-03-05", None), ("", None),
])
def test_parse_day_first(spark, raw, want):
    assert one(spark, raw, dt.parse_day_first) == want


@pytest.mark.parametrize("raw,want", [
    ("1900-01-01", None), ("1904-12-31", None), ("1905-01-01", datetime.date(1905, 1, 1)),
    ("2031-05-06", datetime.date(2031, 5, 6)), ("1987-02-30", None),
])
def test_birth_dates_older_than_120_years_become_null(spark, raw, want):
    as_of = F.lit("2025-01-01").cast("date")
    assert one(spark, raw, lambda c: dt.null_before_years(dt.parse_iso_date(c), as_of)) == want


def test_leap_day_cut_off_falls_back_to_28th(spark):
    as_of = F.lit("2024-02-29").cast("date")

    def f(c):
        return dt.null_before_years(dt.parse_iso_date(c), as_of, max_years=121)

    # 1903 has no 29 February, so the cut-off is 1903-02-28
    assert one(spark, "1903-02-28", f) == datetime.date(1903, 2, 28)
    assert one(spark, "1903-02-27", f) is None


@pytest.mark.parametrize("raw,want", [
    ("149,99", "149.99"), ("149.99", "149.99"), ("0", None), (" ", None), ("0,00", None),
    ("1.299,00", None), ("149,995", "150.00"), ("-1,005", "-1.01"), (None, None), ("abc", None),
])
def test_parse_price(spark, raw, want):
    got = one(spark, raw, num.parse_price)
    assert (None if got is None else str(got)) == want


@pytest.mark.parametrize("raw,want", [
    ("True", "Yes"), ("Y", "Yes"), ("FALSE", "No"), ("N", "No"), ("TRUE", "TRUE"),
    ("Yes", "Yes"), (None, None),
])
def test_standardize_flag(spark, raw, want):
    assert one(spark, raw, lambda c: tx.standardize_flag(c, d.FLAG_YES, d.FLAG_NO)) == want


@pytest.mark.parametrize("raw,want", [
    (" ", "unknown"), ("", "unknown"), (None, "unknown"), ("\t", "\t"), ("email", "email"),
])
def test_fill_blank_counts_only_spaces(spark, raw, want):
    assert one(spark, raw, tx.fill_blank) == want


@pytest.mark.parametrize("raw,want", [
    ("X.x", "APAC"), ("North America", "NA"), ("NA", "NA"), ("", "EMEA"), (None, "EMEA"),
    (" APAC", " APAC"), ("emea", "emea"), ("  ", "EMEA"),
])
def test_recode_regions(spark, raw, want):
    assert one(spark, raw, lambda c: tx.recode(c, d.REGION_MAPPING, d.REGION_BLANK)) == want


@pytest.mark.parametrize("raw,want", [
    ("27inches UHD gaming display", "27in UHD gaming display"), ("27in 4K", "27in 4K"),
    ("Mouse ", "Mouse "), (None, None),
])
def test_canonicalize_prefix(spark, raw, want):
    def f(c):
        return tx.canonicalize_prefix(c, d.MISSPELT_PREFIX, d.CANONICAL_MONITOR)

    assert one(spark, raw, f) == want


@pytest.mark.parametrize("parse", [dt.parse_day_first, dt.parse_month_first])
def test_dates_are_matched_once(spark, parse):
    """A cleaning run reads each date several times, so a date costs one match and a cast."""
    plan = spark.range(1).select(parse(F.col("id").cast("string")).alias("day"))._jdf.queryExecution().analyzed().toString()
    assert plan.lower().count("regexp_replace") == 1 and "rlike" not in plan.lower()
    assert "timestamp" not in plan.lower()


@pytest.mark.parametrize("raw", ["2021-03-04", "1.2.2020 ", "1.2.2020\n", "31.04.2021", "1.2.20", "\n", ""])
def test_other_text_is_no_day_first_date(spark, raw):
    assert one(spark, raw, dt.parse_day_first) is None
