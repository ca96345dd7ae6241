"""Each job against its DuckDB reference query, on the sf0.01 tables and the
small table copy with extra NULLs and repeats."""

import os

import pytest

from scrubjay.plans import customer_jobs as cj
from scrubjay.plans import order_jobs as oj
from scrubjay.plans import region_jobs as rj
from scrubjay.plans import sales_jobs as sj
from tests.compare import assert_same, duck

CASES = [
    (oj.shipped_before_purchase, oj.SHIPPED_BEFORE_PURCHASE_SQL),
    (oj.clean_orders, oj.CLEAN_ORDERS_SQL),
    (oj.surplus_order_duplicates, oj.SURPLUS_DUPLICATES_SQL),
    (oj.find_missing_purchase_dates, oj.MISSING_PURCHASE_DATES_SQL),
    (oj.parse_purchase_dates, oj.PARSED_PURCHASE_DATES_SQL),
    (oj.parse_ship_dates, oj.PARSED_SHIP_DATES_SQL),
    (oj.parse_prices, oj.PARSED_PRICES_SQL),
    (oj.days_to_ship_distribution, oj.DAYS_TO_SHIP_DISTRIBUTION_SQL),
    (oj.defects_by_country, oj.DEFECTS_BY_COUNTRY_SQL),
    (oj.late_arrivals, oj.LATE_ARRIVALS_SQL),
    (oj.customers_multi_country, oj.CUSTOMERS_MULTI_COUNTRY_SQL),
    (oj.order_id_conflicts, oj.ORDER_ID_CONFLICTS_SQL),
    (oj.orphan_country_codes, oj.ORPHAN_COUNTRY_CODES_SQL),
    (oj.marketing_channel_counts, oj.MARKETING_CHANNEL_COUNTS_SQL),
    (oj.purchase_platforms, oj.PURCHASE_PLATFORMS_SQL),
    (oj.product_pair_counts, oj.PRODUCT_PAIR_COUNTS_SQL),
    (oj.product_dependency_violations, oj.PRODUCT_DEPENDENCY_VIOLATIONS_SQL),
    (oj.rows_with_duplicate_order_id, oj.ROWS_WITH_DUPLICATE_ORDER_ID_SQL),
    (oj.audit_orders, oj.AUDIT_ORDERS_SQL),
    (cj.find_upper_case_names, cj.UPPER_CASE_NAMES_SQL),
    (cj.find_email_typos, cj.EMAIL_TYPOS_SQL),
    (cj.find_emails_without_at, cj.EMAILS_WITHOUT_AT_SQL),
    (cj.find_malformed_phones, cj.MALFORMED_PHONES_SQL),
    (cj.find_phones_with_letters, cj.PHONES_WITH_LETTERS_SQL),
    (cj.find_excess_commas, cj.EXCESS_COMMAS_SQL),
    (cj.find_short_phones, cj.SHORT_PHONES_SQL),
    (cj.find_registered_before_birth, cj.REGISTERED_BEFORE_BIRTH_SQL),
    (cj.clean_names, cj.CLEAN_NAMES_SQL),
    (cj.extract_streets, cj.EXTRACT_STREETS_SQL),
    (cj.extract_cities, cj.EXTRACT_CITIES_SQL),
    (cj.repair_emails, cj.REPAIRED_EMAILS_SQL),
    (cj.normalize_phones, cj.NORMALIZED_PHONES_SQL),
    (cj.parse_registration_dates, cj.PARSED_REGISTRATION_DATES_SQL),
    (cj.standardize_bonus_flags, cj.BONUS_FLAGS_SQL),
    (cj.customer_primary_key, cj.CUSTOMER_PRIMARY_KEY_SQL),
    (cj.orders_without_customer, cj.ORDERS_WITHOUT_CUSTOMER_SQL),
    (cj.duplicate_customer_ids, cj.DUPLICATE_CUSTOMER_IDS_SQL),
    (cj.phone_format_census, cj.PHONE_FORMAT_CENSUS_SQL),
    (cj.registration_day_month_order, cj.REGISTRATION_DAY_MONTH_ORDER_SQL),
    (cj.customer_rule_counts, cj.CUSTOMER_RULE_COUNTS_SQL),
    (cj.customers_without_orders, cj.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (cj.email_provider_census, cj.EMAIL_PROVIDER_CENSUS_SQL),
    (cj.customer_record_conflicts, cj.CUSTOMER_RECORD_CONFLICTS_SQL),
    (rj.suspect_region_values, rj.SUSPECT_REGION_VALUES_SQL),
    (rj.recode_region_names, rj.RECODED_REGIONS_SQL),
    (rj.clean_regions, rj.CLEAN_REGIONS_SQL),
    (rj.append_missing_regions, rj.APPENDED_REGIONS_SQL),
    (rj.orders_per_region, rj.ORDERS_PER_REGION_SQL),
    (rj.audit_regions, rj.AUDIT_REGIONS_SQL),
    (oj.attach_dialling_code, oj.DIALLING_CODES_OF_ORDERS_SQL),
    (sj.revenue_by_region, sj.REVENUE_BY_REGION_SQL),
    (sj.trace_ship_errors, sj.SHIP_ERROR_TRACES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_future_dates_match_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(cj.find_future_dates(spark, tables, "2025-01-01"), duck(tables), cj.FUTURE_DATES_SQL)
