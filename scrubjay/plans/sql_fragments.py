"""DuckDB SQL fragments that state the cleaning rules a second time.

The reference queries beside each job are written in DuckDB's dialect from
these fragments, independently of the Spark expressions, and the test suite
compares both engines on the same tables.
"""

from __future__ import annotations

_DMY = "'^([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})$'"


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _date_from_fields(x: str, y: int, m: int, d: int) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_DMY}) THEN try(make_date("
            f"CAST(regexp_extract({x}, {_DMY}, {y}) AS INTEGER), "
            f"CAST(regexp_extract({x}, {_DMY}, {m}) AS INTEGER), "
            f"CAST(regexp_extract({x}, {_DMY}, {d}) AS INTEGER))) END")


def day_first(x: str) -> str:
    return _date_from_fields(x, 3, 2, 1)


def month_first(x: str) -> str:
    return _date_from_fields(x, 3, 1, 2)


def purchase_date(x: str = "purchase_ts") -> str:
    return (f"CASE WHEN {blank(x)} THEN NULL "
            f"WHEN contains({x}, '-') THEN {month_first(f'split_part({x}, chr(32), 1)')} "
            f"ELSE {day_first(x)} END")


def iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def date_by_shape(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_matches({x}, '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$') "
            f"THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE) "
            f"WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def decimal_from_comma(x: str) -> str:
    y = f"replace({x}, ',', '.')"
    return (f"CASE WHEN regexp_matches({y}, '^[+-]?[0-9]+([.][0-9]+)?$') "
            f"THEN TRY_CAST({y} AS DECIMAL(18,2)) END")


def price(x: str = "usd_price") -> str:
    return f"CASE WHEN {decimal_from_comma(x)} <> 0 THEN {decimal_from_comma(x)} END"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({x}), "
            f"'[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda w: upper(w[1]) || w[2:]), '')")


def fill_blank(x: str, value: str = "unknown") -> str:
    return f"CASE WHEN {blank(x)} THEN '{value}' ELSE {x} END"


def blank_to_null(x: str) -> str:
    return f"CASE WHEN {blank(x)} THEN NULL ELSE {x} END"


def email_clean(x: str = "email") -> str:
    y = f"replace(replace(lower({x}), 'mialor', 'mailor'), 'postbx.', 'postbox.')"
    return (f"CASE WHEN contains({y}, '@') THEN {y} ELSE regexp_replace({y}, "
            f"'(mailor[.]example|postbox[.]example|inboxly[.]example|webpost[.]example)$', "
            f"'@\\1') END")


def phone_normalized(x: str = "phone_number") -> str:
    y = f"regexp_replace(regexp_replace({x}, '[^0-9+]', '', 'g'), '^00', '+')"
    return f"CASE WHEN length({y}) >= 8 THEN {y} END"


# The cleaned order table over the raw view ``shop_orders``.
CLEAN_ORDERS_CTE = f"""
repaired AS (
  SELECT user_id, order_id, product_id, purchase_platform, loaded_at,
         {purchase_date('purchase_ts')} AS purchase_ts_clean,
         {day_first('ship_ts')} AS ship_ts_clean,
         CASE WHEN starts_with(product_name, '27inches') THEN '27in UHD gaming display'
              ELSE product_name END AS product_name_clean,
         {price('usd_price')} AS usd_price_clean,
         {fill_blank('marketing_channel')} AS marketing_channel_clean,
         {fill_blank('account_creation_method')} AS account_creation_method_clean,
         {blank_to_null('country_code')} AS country_code_clean
  FROM shop_orders
),
numbered AS (
  SELECT *, CASE WHEN {blank('order_id')} THEN NULL ELSE row_number() OVER (
      PARTITION BY order_id, {blank('order_id')}
      ORDER BY loaded_at NULLS FIRST, user_id NULLS FIRST, product_id NULLS FIRST,
               purchase_platform NULLS FIRST, purchase_ts_clean NULLS FIRST,
               ship_ts_clean NULLS FIRST, product_name_clean NULLS FIRST,
               usd_price_clean NULLS FIRST, marketing_channel_clean NULLS FIRST,
               account_creation_method_clean NULLS FIRST, country_code_clean NULLS FIRST)
    END AS rn
  FROM repaired
),
clean_orders AS (
  SELECT user_id,
         CASE WHEN rn IS NULL OR rn = 1 THEN order_id
              WHEN rn = 2 THEN order_id || '_DUP'
              ELSE order_id || '_DUP' || CAST(rn - 1 AS VARCHAR) END AS order_id_clean,
         purchase_ts_clean, ship_ts_clean, product_name_clean, product_id, usd_price_clean,
         marketing_channel_clean, purchase_platform, account_creation_method_clean,
         country_code_clean,
         CAST(date_diff('day', purchase_ts_clean, ship_ts_clean) AS INTEGER) AS days_to_ship
  FROM numbered
)"""
