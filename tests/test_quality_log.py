"""The quality log on a few rows whose defects are known. All rows are made up for the test."""

import datetime

import pytest

from scrubjay.plans import quality
from scrubjay.sources.tables import CUSTOMER_COLUMNS

LOADED = datetime.datetime(2024, 1, 5)
ORDER_COLUMNS = ("user_id, order_id, purchase_ts, ship_ts, product_name, product_id, usd_price, "
                 "marketing_channel, purchase_platform, account_creation_method, country_code, loaded_at")
ORDERS = [
    ("u1", "o1", "02.01.2024", "03.01.2024", "cable", "p1", "9,99", "direct", "website", "mobile", "DE"),
    ("u1", "o1", "01-31-2024 10:00:00", "01.02.2024", "27inches x", "p2", "0,00", " ", "website", "unknown", "EU"),
    ("u1", "o2", "31-12-2024 10:00:00", "99.01.2024", "cable", "p1", "1.299,00", "direct", "website", None, "QQ"),
    ("u2", "o3", "31.04.2024", "x", "wire", "p1", "x", "direct", "website", "mobile", " "),
    ("u2", "o4", " ", "01.01.2024", "wire", "p1", None, "unknown", "website", "mobile", None),
    ("u2", "o5", "05.01.2024", "04.01.2024", "wire", "p1", "5", "direct", "website", "mobile", "DE"),
]
CUSTOMERS = [
    ("u1", "Ann Lee", "MAIN ROAD 5, BONN", "a@mailor.example", "+4912345678", "1980-02-30", "2020-01-01", "Yes"),
    ("u1", "ann,lee", "old mill, lane 7, köln", "A MAILOR.EXAMPLE", "0228 555 x12", "1900-01-01", "31.12.2020", "Y"),
    ("u3", "Bo  Ek", "12", "b@x.exmaple", "123", "2030-01-01", "31/12/2020", "maybe"),
    ("u4", None, None, None, None, None, "1.1.2020", None),
]
EXPECTED = {
    "order_data": {
        "order_id duplicate_key": (1, 0), "order_id exact_duplicate": (0, 0), "order_id blank_value": (0, 0),
        "user_id blank_value": (0, 0), "purchase_ts blank_value": (1, 3), "purchase_ts hyphen_format": (2, 1),
        "purchase_ts unparseable": (2, 2), "ship_ts unparseable": (2, 2),
        "ship_ts shipped_before_purchase": (1, 1), "product_name misspelt_name": (1, 0),
        "product_id several_names": (1, 1), "usd_price blank_value": (1, 4), "usd_price zero_price": (1, 0),
        "usd_price unparseable": (2, 2), "marketing_channel blank_value": (1, 0),
        "marketing_channel unknown_value": (1, 2), "account_creation_method blank_value": (1, 0),
        "account_creation_method unknown_value": (1, 2), "country_code blank_value": (2, 2),
        "country_code no_region": (2, 1)},
    "customer_data": {
        "user_id duplicate_key": (1, 1), "name upper_case": (0, 0), "name lower_case": (1, 0),
        "name comma": (1, 0), "name double_space": (1, 0), "name bad_format": (2, 0),
        "address upper_case": (2, 1), "address lower_case": (2, 1), "address excess_commas": (1, 0),
        "email upper_case": (1, 0), "email lower_case": (2, 3), "email lacks_at": (1, 0), "email typo": (2, 2),
        "phone_number bad_format": (1, 0), "phone_number too_short": (1, 0), "phone_number has_letter": (1, 0),
        "phone_number lacks_plus": (None, 0), "birth_date placeholder": (1, 0), "birth_date future": (1, 1),
        "registration_date future": (0, 0), "registration_date non_iso": (3, 2),
        "registration_date before_birth": (0, 0), "bonus_member nonstandard": (2, 1)},
    "region_data": {
        "country_code blank_value": (0, 0), "country_code duplicate_key": (0, 0), "country_code no_region": (3, 1),
        "region blank_value": (0, 0), "region invalid_value": (1, 0), "region alias_value": (0, 0),
        "region nonstandard": (1, 1)},
}


@pytest.fixture
def exports(spark, tmp_path):
    text = lambda names: ", ".join(f"{n.strip()} string" for n in names)
    orders = text(ORDER_COLUMNS.split(",")[:-1]) + ", loaded_at timestamp_ntz"
    tables = {
        "shop_orders": ([(*row, LOADED) for row in ORDERS], orders),
        "shop_customers": (CUSTOMERS, text(CUSTOMER_COLUMNS)),
        "country_regions": ([("DE", "X.x"), ("FR", "emea")], "country_code string, region string"),
        "dialling_codes": ([("DE", "+49"), ("EU", "")], "country_code string, phone_code string"),
        "issue_notes": ([("customer_data", "phone_number", "lacks_plus", "low", "ask"),
                         ("region_data", "region", "left_out", "high", "none")],
                        text(["table_name", "column_name", "rule", "impact", "action"])),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_every_count_before_and_after(spark, exports):
    rows = quality.quality_log(spark, exports, "2025-01-01").collect()
    got = {}
    for r in rows:
        got.setdefault(r.table_name, {})[f"{r.column_name} {r.rule}"] = (r.n_before, r.n_after)
        assert r.resolved == (None if r.n_after is None else r.n_after == 0)
        assert (r.impact is not None) == (r.rule in ("lacks_plus", "left_out"))
    assert got["region_data"].pop("region left_out") == (None, None)
    for table, expected in EXPECTED.items():
        assert {k: v for k, v in got[table].items() if v != expected.get(k)} == {}, table
        assert set(got[table]) == set(expected)
