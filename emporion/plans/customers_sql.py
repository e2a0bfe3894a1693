"""Reference SQL (DuckDB dialect) for customer reports and for what deliveries and addresses used to say."""

from __future__ import annotations

from emporion.plans.audit_sql import key_parts_sql
from emporion.plans.warehouse_sql import key_sql, strip_sql, warehouse_select
from emporion.specs import COMMERCE, EntitySpec

BOUGHT_TOGETHER_SQL = warehouse_select("""
, items AS (SELECT DISTINCT orderid, productid FROM fact_sales WHERE productid IS NOT NULL),
sizes AS (SELECT productid, count(*) AS orders FROM items GROUP BY 1),
pairs AS (SELECT a.productid, b.productid AS partnerid, count(*) AS orders_together
          FROM items a JOIN items b ON a.orderid = b.orderid AND a.productid <> b.productid GROUP BY 1, 2)
SELECT p.productid, CAST(row_number() OVER (PARTITION BY p.productid ORDER BY orders_together DESC, t.orders, partnerid) AS INTEGER) AS rank,
       partnerid, orders_together, s.orders AS product_orders, t.orders AS partner_orders,
       orders_together * (SELECT count(DISTINCT orderid) FROM items) / (CAST(s.orders AS DOUBLE) * t.orders) AS lift
FROM pairs p JOIN sizes s ON s.productid = p.productid JOIN sizes t ON t.productid = partnerid
QUALIFY rank <= 10""")

CUSTOMER_COHORTS_SQL = warehouse_select("""
, sold AS (SELECT f.userid, f.orderid, date_trunc('month', o.orderdate) AS month, f.paymentvalue
           FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid WHERE f.userid <> '' AND o.orderdate IS NOT NULL),
firsts AS (SELECT userid, min(month) AS cohort FROM sold GROUP BY 1),
found AS (SELECT cohort, date_diff('month', cohort, month) AS since, count(DISTINCT userid) AS customers,
                 count(DISTINCT orderid) AS orders, sum(paymentvalue) AS revenue FROM sold JOIN firsts USING (userid) GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(since AS INTEGER) AS months_since, customers, orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       customers / CAST(first_value(customers) OVER (PARTITION BY cohort ORDER BY since) AS DOUBLE) AS share
FROM found""")

ADDRESS_HISTORY_SQL = f"""
WITH own AS (
  SELECT {key_sql('user_name')} AS userid, landed_at, {strip_sql('customer_zip_code')} AS userzipcode,
         upper({strip_sql('customer_city')}) AS usercity, upper({strip_sql('customer_state')}) AS userstate
  FROM shoppers t WHERE landed_at = (SELECT min(u.landed_at) FROM shoppers u WHERE u.file_name = t.file_name)
  QUALIFY row_number() OVER (PARTITION BY {key_sql('user_name')}, landed_at ORDER BY line_no DESC, file_name DESC) = 1
), starts AS (
  SELECT * FROM own WHERE userid <> ''
  WINDOW w AS (PARTITION BY userid ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR lag(userzipcode) OVER w IS DISTINCT FROM userzipcode
       OR lag(usercity) OVER w IS DISTINCT FROM usercity OR lag(userstate) OVER w IS DISTINCT FROM userstate
)
SELECT userid, userzipcode, usercity, userstate, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY userid ORDER BY landed_at) AS valid_to FROM starts"""


def _changes_sql(spec: EntitySpec) -> str:
    """Business columns as name and value rows of each delivery, the later ones compared with the first."""
    values = "\nUNION ALL\n".join(
        f"SELECT file_name, landed_at, key_text, '{c}' AS column_name, {c} AS value FROM keyed" for c in spec.names)
    return f"""SELECT * FROM (WITH keyed AS (
  SELECT *, concat_ws('|', {', '.join(key_parts_sql(spec))}) AS key_text, min(landed_at) OVER (PARTITION BY file_name) AS first_at
  FROM {spec.landing} QUALIFY row_number() OVER (PARTITION BY file_name, landed_at, key_text ORDER BY line_no) = 1
), vals AS ({values}), later AS (SELECT DISTINCT file_name, landed_at, first_at FROM keyed WHERE landed_at > first_at),
old AS (SELECT l.file_name, l.landed_at, key_text, column_name, value FROM later l JOIN vals v ON v.file_name = l.file_name AND v.landed_at = first_at),
new AS (SELECT v.* FROM vals v JOIN later l ON v.file_name = l.file_name AND v.landed_at = l.landed_at)
SELECT '{spec.landing}' AS table_name, file_name, landed_at, key_text, column_name, old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new USING (file_name, landed_at, key_text, column_name) WHERE old.value IS DISTINCT FROM new.value)"""


REDELIVERY_CHANGES_SQL = "\nUNION ALL\n".join(_changes_sql(s) for s in COMMERCE)
