"""Reference SQL (DuckDB dialect) for the delivery audits and the file-load tables."""

from __future__ import annotations

from emporion.plans.cleaning_sql import int_key_text_sql, key_text_sql
from emporion.plans.warehouse_sql import double_sql, int_sql, strip_sql, ts_sql
from emporion.specs import COMMERCE, FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, USERS, EntitySpec


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _violations_sql(spec: EntitySpec) -> str:
    keys = list(spec.primary_key)
    label = "+".join(keys)
    missing = " OR ".join(f"{k} IS NULL OR {k} = ''" for k in keys)
    group = ", ".join(["file_name", "landed_at", *keys])
    lengths = [
        f"SELECT '{spec.landing}' AS table_name, file_name, line_no, landed_at, 'too_long' AS rule, '{c}' AS column_name "
        f"FROM {spec.landing} WHERE length({c}) > {n}"
        for c, n in spec.max_lengths.items()
    ]
    return _union([
        f"SELECT '{spec.landing}' AS table_name, file_name, line_no, landed_at, 'null_key' AS rule, '{label}' AS column_name "
        f"FROM {spec.landing} WHERE {missing}",
        f"SELECT '{spec.landing}', file_name, line_no, landed_at, 'duplicate_key', '{label}' FROM ("
        f"SELECT *, count(*) OVER (PARTITION BY {group}) AS n FROM {spec.landing}) WHERE n > 1",
        *lengths,
    ])


CONSTRAINT_VIOLATIONS_SQL = _union([_violations_sql(s) for s in COMMERCE])

PROCESSED_FILES_SQL = _union([
    f"SELECT '{s.landing}' AS table_name, file_name, landed_at, "
    f"landed_at = min(landed_at) OVER (PARTITION BY file_name) AS loaded, rows FROM ("
    f"SELECT file_name, landed_at, CAST(count(*) AS BIGINT) AS rows FROM {s.landing} GROUP BY 1, 2)"
    for s in COMMERCE
])


def key_parts_sql(spec: EntitySpec) -> list[str]:
    return [int_key_text_sql(k) if spec.kind(k) == "int" else key_text_sql(k) for k in spec.file_keys]


def _bad_sql(spec: EntitySpec) -> str:
    if spec.name != FEEDBACK.name:
        return "false"
    return ("coalesce(feedback_score IS NOT NULL AND feedback_score <> '' AND "
            f"NOT regexp_full_match({strip_sql('feedback_score')}, '[+-]?[0-9]+'), false)")


def _counts_sql(spec: EntitySpec) -> str:
    key = f"md5(concat_ws('|', {', '.join(key_parts_sql(spec))}))"
    return f"""SELECT '{spec.landing}' AS table_name, file_name, landed_at, skipped, failed AND NOT skipped AS failed, read,
       CAST(CASE WHEN skipped OR failed THEN 0 ELSE keys END AS BIGINT) AS promoted,
       CAST(CASE WHEN skipped OR failed THEN 0 ELSE read - keys END AS BIGINT) AS archived
FROM (SELECT *, coalesce(landed_at > min(landed_at) FILTER (WHERE NOT failed) OVER (PARTITION BY file_name), false) AS skipped
      FROM (SELECT file_name, landed_at, bool_or({_bad_sql(spec)}) AS failed, CAST(count(*) AS BIGINT) AS read,
                   count(DISTINCT {key}) AS keys
            FROM {spec.landing} GROUP BY file_name, landed_at))"""


LOAD_COUNTS_SQL = _union([_counts_sql(s) for s in COMMERCE])


def _typed_sql(spec: EntitySpec, column: str) -> str:
    kind = spec.kind(column)
    if spec.name == FEEDBACK.name and column in spec.file_keys:
        return strip_sql(f"coalesce({column}, '')")
    if kind == "int":
        return int_sql(column)
    if kind == "double":
        return double_sql(column)
    if kind == "ts":
        return ts_sql(column, "full")
    return column


def file_load_final_sql(spec: EntitySpec) -> str:
    """Final table of a first load of every delivery of ``spec``'s landing table."""
    micros = spec.name == FEEDBACK.name
    salt = "strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%fZ')" if micros else "strftime(landed_at, '%Y-%m-%dT%H:%M:%S')"
    typed = ", ".join(f"{_typed_sql(spec, c)} AS {c}" for c in spec.names)
    parts = [int_key_text_sql(k) if spec.kind(k) == "int" else key_text_sql(_typed_sql(spec, k)) for k in spec.file_keys]
    cols = ", ".join(spec.names)
    return f"""
WITH runs AS (
  SELECT file_name, min(landed_at) AS landed_at FROM (
    SELECT file_name, landed_at, bool_or({_bad_sql(spec)}) AS failed FROM {spec.landing} GROUP BY 1, 2
  ) WHERE NOT failed GROUP BY file_name
), typed AS (
  SELECT file_name, line_no, landed_at, {typed},
         md5(concat_ws('|', {', '.join(parts)}, {salt})) AS md5_hash
  FROM {spec.landing} t JOIN runs r USING (file_name, landed_at)
)
SELECT {cols}, md5_hash, landed_at AS dv_load_timestamp, file_name AS event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY md5_hash ORDER BY landed_at, file_name, line_no) AS rk FROM typed
) WHERE rk = 1"""


ORDER_FILES_FINAL_SQL = file_load_final_sql(ORDERS)
ORDER_ITEM_FILES_FINAL_SQL = file_load_final_sql(ORDER_ITEMS)
PAYMENT_FILES_FINAL_SQL = file_load_final_sql(PAYMENTS)
PRODUCT_FILES_FINAL_SQL = file_load_final_sql(PRODUCTS)
SELLER_FILES_FINAL_SQL = file_load_final_sql(SELLERS)
USER_FILES_FINAL_SQL = file_load_final_sql(USERS)
FEEDBACK_FILES_FINAL_SQL = file_load_final_sql(FEEDBACK)
