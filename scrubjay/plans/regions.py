"""The region lookup: cleaning and audit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.functions import text as tx
from scrubjay.operators.repair import append_rows
from scrubjay.operators.rules import Rule, rule_findings, union_all
from scrubjay.plans import defaults as d
from scrubjay.plans.orders import duplicate_key_finding, no_region_finding

REGION_TABLE = "region_data"


def recode_regions(regions: DataFrame, mapping: Mapping[str, str] = d.REGION_MAPPING,
                   blank: str = d.REGION_BLANK) -> DataFrame:
    """``country_code, region_clean`` with aliases merged and blanks filled."""
    return regions.select("country_code",
                          tx.recode("region", mapping, blank).alias("region_clean"))


def append_regions(regions: DataFrame,
                   rows: Iterable[Sequence[str]] = d.EXTRA_REGIONS) -> DataFrame:
    """Append literal rows, even for codes already present."""
    return append_rows(regions, rows)


def build_clean_regions(regions: DataFrame, mapping: Mapping[str, str] = d.REGION_MAPPING,
                        blank: str = d.REGION_BLANK,
                        extra: Iterable[Sequence[str]] = d.EXTRA_REGIONS) -> DataFrame:
    """The cleaned region lookup: recoded regions plus the appended pseudo-countries."""
    return append_rows(recode_regions(regions, mapping, blank), extra)


def region_rules(standard: Sequence[str] = d.STANDARD_REGIONS) -> list[Rule]:
    region = F.col("region")
    known = list(standard) + list(d.REGION_MAPPING)
    return [
        Rule("country_code", "blank_value", tx.is_blank("country_code")),
        Rule("region", "blank_value", tx.is_blank("region")),
        Rule("region", "invalid_value", region == "X.x"),
        Rule("region", "alias_value", region == "North America"),
        Rule("region", "nonstandard", ~tx.is_blank("region") & ~region.isin(known)),
    ]


def audit_region_findings(regions: DataFrame, orders: DataFrame) -> DataFrame:
    """Findings rows for the region lookup and the order countries it cannot resolve."""
    single = rule_findings(regions, REGION_TABLE, region_rules())
    dup = duplicate_key_finding(regions, REGION_TABLE, "country_code", skip_blank=False)
    orphans = no_region_finding(orders, regions, REGION_TABLE, skip_blank=False)
    return union_all([dup, single, orphans])
