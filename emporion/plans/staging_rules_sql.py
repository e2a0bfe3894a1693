"""Reference SQL (DuckDB dialect) for the staged-load rules at the landing cutoff."""

from __future__ import annotations

from emporion.plans.cleaning_sql import content_text_sql
from emporion.plans.sessions_sql import NORMALIZED, TYPED_SESSIONS_CTE
from emporion.plans.warehouse_sql import int_sql, key_sql, ts_sql
from emporion.specs import ORDERS

CUTOFF = "TIMESTAMP '2018-01-01 00:00:00'"
LANDING = "file_name, line_no, landed_at"

_KEYED_LINES = f"""keyed AS (
  SELECT {LANDING}, {key_sql('order_id')} AS order_key, {int_sql('order_item_id')} AS order_item_id,
         landed_at < {CUTOFF} AS is_final
  FROM order_lines
), fin AS (
  SELECT DISTINCT order_key, order_item_id FROM keyed
  WHERE is_final AND order_key IS NOT NULL AND order_item_id IS NOT NULL
), ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.order_key, s.order_item_id ORDER BY s.landed_at, s.line_no, s.file_name) AS rk,
         EXISTS (SELECT 1 FROM fin f WHERE f.order_key = s.order_key AND f.order_item_id = s.order_item_id) AS in_final
  FROM keyed s WHERE NOT s.is_final AND s.order_key IS NOT NULL AND s.order_item_id IS NOT NULL
)"""

PROMOTED_ORDER_LINES_SQL = f"""WITH {_KEYED_LINES}
SELECT {LANDING}, order_key, order_item_id FROM ranked WHERE rk = 1 AND NOT in_final"""

ARCHIVED_ORDER_LINES_SQL = f"""WITH {_KEYED_LINES}
SELECT {LANDING}, order_key, order_item_id,
       CASE WHEN in_final THEN 'in_final' ELSE 'repeat_in_batch' END AS reason
FROM ranked WHERE (in_final AND rk = 1) OR (NOT in_final AND rk = 2)
UNION ALL
SELECT {LANDING}, order_key, order_item_id, 'null_key' FROM keyed
WHERE NOT is_final AND (order_key IS NULL OR order_item_id IS NULL)"""

_ORDER_TYPED = ", ".join(f"{ts_sql(c) if k == 'ts' else c} AS {c}" for c, k in ORDERS.columns)
_ORDER_CONTENT = "md5(concat_ws('|', " + ", ".join(
    content_text_sql(c, k) for c, k in sorted(ORDERS.columns)) + "))"

PROMOTED_ORDERS_SQL = f"""WITH t AS (
  SELECT {LANDING}, {_ORDER_TYPED} FROM shop_orders
), h AS (SELECT *, {_ORDER_CONTENT} AS content FROM t),
fin AS (SELECT * FROM h WHERE landed_at < {CUTOFF}),
st AS (SELECT * FROM h WHERE landed_at >= {CUTOFF})
SELECT {LANDING}, {', '.join(ORDERS.names)} FROM (
  SELECT st.*, row_number() OVER (PARTITION BY st.order_id ORDER BY st.landed_at, st.line_no, st.file_name) AS rk
  FROM st
  WHERE NOT EXISTS (SELECT 1 FROM fin WHERE fin.order_id = st.order_id)
    AND NOT EXISTS (SELECT 1 FROM fin WHERE fin.content = st.content)
) WHERE rk = 1"""

_SAME = " AND ".join(f"l.{n} IS NOT DISTINCT FROM b.{n}" for n in NORMALIZED)

SESSION_DISPOSITIONS_SQL = f"""WITH {TYPED_SESSIONS_CTE}
SELECT b.file_name, b.line_no, b.landed_at,
       CASE WHEN EXISTS (SELECT 1 FROM typed_sessions l WHERE l.landed_at < {CUTOFF} AND {_SAME})
            THEN 'duplicate' ELSE 'new' END AS disposition
FROM typed_sessions b WHERE b.landed_at >= {CUTOFF}"""

SESSION_REPEATS_IN_DELIVERY_SQL = f"""WITH {TYPED_SESSIONS_CTE}
SELECT {LANDING}, line_no = min(line_no) OVER w AS is_first, CAST(count(*) OVER w AS BIGINT) AS copies_in_delivery
FROM typed_sessions
WINDOW w AS (PARTITION BY file_name, landed_at, {', '.join(NORMALIZED)})"""
