"""Reference SQL (DuckDB dialect) for the row-level cleaning and fingerprint views."""

from __future__ import annotations

from emporion.plans.warehouse_sql import double_sql, int_sql, key_sql, strip_sql, ts_sql
from emporion.specs import PRODUCTS

LANDING = "file_name, line_no, landed_at"


def key_text_sql(x: str) -> str:
    """A text business key as hash text: stripped, lower-cased, NULL as ''."""
    return key_sql(f"coalesce({x}, '')")


def int_key_text_sql(x: str) -> str:
    """An int business key as hash text: NULL and 0 as ''."""
    v = int_sql(x)
    return f"(CASE WHEN {v} IS NULL OR {v} = 0 THEN '' ELSE CAST({v} AS VARCHAR) END)"


def content_text_sql(expr: str, kind: str) -> str:
    if kind == "ts":
        return f"coalesce(strftime({expr}, '%Y-%m-%d %H:%M:%S'), 'None')"
    return f"coalesce(CAST({expr} AS VARCHAR), 'None')"


TIMESTAMPS_BY_PROFILE_SQL = f"""
SELECT {LANDING}, order_date AS raw,
       {ts_sql('order_date', 'us')} AS ts_us,
       {ts_sql('order_date', 'iso_us')} AS ts_iso_us,
       {ts_sql('order_date', 'iso_us_trim')} AS ts_iso_us_trim,
       {ts_sql('order_date', 'full')} AS ts_full
FROM shop_orders"""

INSTALLMENTS_AS_INT_SQL = f"""
SELECT {LANDING}, payment_installments AS raw, {int_sql('payment_installments')} AS lenient,
       coalesce(payment_installments IS NOT NULL AND payment_installments <> ''
                AND {int_sql('payment_installments')} IS NULL, false) AS strict_error
FROM payments"""

PAYMENT_VALUE_AS_DOUBLE_SQL = f"""
SELECT {LANDING}, payment_value AS raw, {double_sql('payment_value')} AS value
FROM payments"""

STORED_FEEDBACK_KEYS_SQL = f"""
SELECT {LANDING}, {strip_sql("coalesce(feedback_id, '')")} AS feedback_id,
       {strip_sql("coalesce(order_id, '')")} AS order_id
FROM feedback"""

FEEDBACK_CONTENT_HASH_SQL = f"""
SELECT {LANDING}, md5(concat_ws('|',
    {content_text_sql(ts_sql('feedback_answer_date', 'iso_us_trim'), 'ts')},
    {content_text_sql(ts_sql('feedback_form_sent_date', 'iso_us_trim'), 'ts')},
    {content_text_sql('feedback_id', 'text')},
    {content_text_sql(int_sql('feedback_score'), 'int')},
    {content_text_sql('order_id', 'text')})) AS md5_hash
FROM feedback"""

ORDER_LINE_KEY_HASHES_SQL = f"""
SELECT {LANDING},
       md5(concat_ws('|', {key_text_sql('order_id')}, {int_key_text_sql('order_item_id')},
                     strftime(landed_at, '%Y-%m-%dT%H:%M:%S'))) AS md5_s,
       md5(concat_ws('|', {key_text_sql('order_id')}, {int_key_text_sql('order_item_id')},
                     strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%fZ'))) AS md5_us
FROM order_lines"""

CONFORM_PRODUCTS_SQL = f"""
SELECT {LANDING}, product_id, product_category,
       {', '.join(f"{int_sql(c)} AS {c}" for c in PRODUCTS.names[2:])}
FROM products"""
