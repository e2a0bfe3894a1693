"""Reference SQL (DuckDB dialect) for the fifteen reports.

Each statement rebuilds the warehouse from the raw landing tables (see
``warehouse_sql``) and states the report directly over fact and dimension
rows, with plain COUNT(DISTINCT) and joins, as an independent check of the
reduced plans in ``reports``.
"""

from __future__ import annotations

from emporion.plans.warehouse_sql import warehouse_select


def ratio2_sql(n: str, d: str, t: str = "DECIMAL(10,2)") -> str:
    """n / d rounded half up to 2 places with integer arithmetic; NULL when d = 0."""
    return (f"(CASE WHEN ({d}) > 0 THEN CAST(sign(CAST({n} AS HUGEINT)) * "
            f"((200 * abs(CAST({n} AS HUGEINT)) + ({d})) // (2 * ({d}))) AS DECIMAL(38,0)) / 100 END)::{t}")


HOURS = "date_sub('hour', {a}, {b})"


def hours(a: str, b: str) -> str:
    return HOURS.format(a=a, b=b)


KPIS_SQL = warehouse_select(f"""
SELECT CAST(count(DISTINCT f.orderid) AS BIGINT) AS total_orders,
       CAST(sum(f.paymentvalue) AS DECIMAL(20,2)) AS total_revenue,
       {ratio2_sql('sum(p.paymentinstallments)', 'count(p.paymentinstallments)')} AS avg_installments,
       CAST(count(p.paymentid) AS BIGINT) AS total_payments
FROM fact_sales f LEFT JOIN dim_payments p ON f.paymentid = p.paymentid""")

LATE_DELIVERIES_BY_SELLER_SQL = warehouse_select(f"""
SELECT s.sellerid, s.sellerstate,
       {ratio2_sql("sum(date_diff('day', CAST(o.estimatedtimedelivery AS DATE), CAST(o.delivereddate AS DATE)))", 'count(*)')} AS avg_delay_days,
       CAST(count(DISTINCT f.orderid) FILTER (WHERE o.delivereddate > o.estimatedtimedelivery) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT f.orderid) AS BIGINT) AS total_orders
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid
JOIN dim_sellers s ON f.sellerid = s.sellerid JOIN dim_users u ON f.userid = u.userid
WHERE o.delivereddate IS NOT NULL AND o.estimatedtimedelivery IS NOT NULL
GROUP BY 1, 2 ORDER BY avg_delay_days DESC, s.sellerid""")

ORDERS_BY_MONTH_SQL = warehouse_select("""
SELECT strftime(o.orderdate, '%Y-%m') AS ym, CAST(count(DISTINCT f.orderid) AS BIGINT) AS orders,
       CAST(sum(f.paymentvalue) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid
WHERE o.orderdate IS NOT NULL GROUP BY 1 ORDER BY ym NULLS FIRST""")

ORDERS_BY_SEASON_SQL = warehouse_select("""
SELECT CASE WHEN month(o.orderdate) IN (12, 1, 2) THEN 'Winter' WHEN month(o.orderdate) IN (3, 4, 5) THEN 'Spring'
            WHEN month(o.orderdate) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       CAST(count(DISTINCT f.orderid) AS BIGINT) AS orders, CAST(sum(f.paymentvalue) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid
WHERE o.orderdate IS NOT NULL GROUP BY 1 ORDER BY orders DESC, season NULLS FIRST""")

ORDERS_BY_HOUR_SQL = warehouse_select("""
SELECT CAST(hour(o.orderdate) AS INTEGER) AS order_hour, CAST(count(DISTINCT f.orderid) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid
WHERE o.orderdate IS NOT NULL GROUP BY 1 ORDER BY order_hour NULLS FIRST""")

PAYMENT_PREFERENCES_SQL = warehouse_select("""
SELECT p.paymenttype, CAST(count(*) AS BIGINT) AS payments
FROM fact_sales f JOIN dim_payments p ON f.paymentid = p.paymentid
GROUP BY 1 ORDER BY payments DESC, paymenttype NULLS FIRST""")

AVG_INSTALLMENTS_SQL = warehouse_select(f"""
SELECT {ratio2_sql('sum(paymentinstallments)', 'count(paymentinstallments)')} AS avg_installments
FROM dim_payments""")

AVG_INSTALLMENTS_BY_TYPE_SQL = warehouse_select(f"""
SELECT paymenttype, {ratio2_sql('sum(paymentinstallments)', 'count(paymentinstallments)')} AS avg_installments
FROM dim_payments GROUP BY 1 HAVING count(paymentinstallments) > 0
ORDER BY avg_installments DESC, paymenttype NULLS FIRST""")

PURCHASES_BY_STATE_SQL = warehouse_select("""
SELECT u.userstate AS state, CAST(count(DISTINCT f.orderid) AS BIGINT) AS orders,
       CAST(sum(f.paymentvalue) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_users u ON f.userid = u.userid
GROUP BY 1 ORDER BY orders DESC, state NULLS FIRST""")

ROUTES_TRAFFIC_SQL = warehouse_select("""
SELECT s.sellerstate AS origin_state, u.userstate AS dest_state, CAST(count(DISTINCT f.orderid) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_sellers s ON f.sellerid = s.sellerid JOIN dim_users u ON f.userid = u.userid
GROUP BY 1, 2 ORDER BY orders DESC, origin_state NULLS FIRST, dest_state NULLS FIRST""")

ROUTES_DELAY_SQL = warehouse_select(f"""
SELECT s.sellerstate AS origin_state, u.userstate AS dest_state,
       {ratio2_sql('sum(datediff(' + "'day'" + ', CAST(o.estimatedtimedelivery AS DATE), CAST(o.delivereddate AS DATE)))', 'count(*)')} AS avg_delay_days,
       CAST(count(DISTINCT CASE WHEN o.delivereddate > o.estimatedtimedelivery THEN f.orderid END) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT f.orderid) AS BIGINT) AS total_orders
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid
JOIN dim_users u ON f.userid = u.userid JOIN dim_sellers s ON f.sellerid = s.sellerid
WHERE o.delivereddate IS NOT NULL AND o.estimatedtimedelivery IS NOT NULL
GROUP BY 1, 2
ORDER BY avg_delay_days DESC, origin_state NULLS FIRST, dest_state NULLS FIRST""")

LATE_ORDERS_SQL = warehouse_select("""
SELECT CAST(count(*) AS BIGINT) AS late_orders FROM dim_orders
WHERE delivereddate IS NOT NULL AND estimatedtimedelivery IS NOT NULL AND delivereddate > estimatedtimedelivery""")

DELAY_FEEDBACK_CORR_SQL = warehouse_select(f"""
, pairs AS (
  SELECT CAST({hours('o.estimatedtimedelivery', 'o.delivereddate')} AS HUGEINT) AS x,
         CAST(d.feedbackscore AS HUGEINT) AS y
  FROM dim_orders o JOIN dim_feedback d ON o.orderid = d.orderid
  WHERE {hours('o.estimatedtimedelivery', 'o.delivereddate')} IS NOT NULL AND d.feedbackscore IS NOT NULL
), sums AS (
  SELECT CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
         sum(x * x) AS sxx, sum(y * y) AS syy FROM pairs
)
SELECT CASE WHEN n > 0 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
            THEN CAST(n * sxy - sx * sy AS DOUBLE) / sqrt(CAST(n * sxx - sx * sx AS DOUBLE))
                 / sqrt(CAST(n * syy - sy * sy AS DOUBLE)) END AS corr
FROM sums""").replace("\n\n, pairs", ",\npairs")

AVG_SHIPPING_TIME_BY_STATE_SQL = warehouse_select(f"""
SELECT u.userstate AS dest_state,
       {ratio2_sql(f"sum({hours('o.orderdate', 'o.delivereddate')})", '24 * count(*)')} AS avg_ship_days,
       CAST(count(*) AS BIGINT) AS shipments
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid JOIN dim_users u ON f.userid = u.userid
WHERE o.orderdate IS NOT NULL AND o.delivereddate IS NOT NULL
GROUP BY 1 ORDER BY avg_ship_days DESC, dest_state NULLS FIRST""")

AVG_SHIPPING_TIME_BY_ROUTE_SQL = warehouse_select(f"""
SELECT s.sellerstate AS origin_state, u.userstate AS dest_state,
       {ratio2_sql(f"sum({hours('o.orderdate', 'o.delivereddate')})", '24 * count(*)')} AS avg_ship_days,
       CAST(count(*) AS BIGINT) AS shipments
FROM fact_sales f JOIN dim_orders o ON f.orderid = o.orderid JOIN dim_users u ON f.userid = u.userid
JOIN dim_sellers s ON f.sellerid = s.sellerid
WHERE o.orderdate IS NOT NULL AND o.delivereddate IS NOT NULL
GROUP BY 1, 2 ORDER BY avg_ship_days DESC, origin_state NULLS FIRST, dest_state NULLS FIRST""")

AVG_ETA_VS_ACTUAL_DIFF_SQL = warehouse_select(f"""
SELECT {ratio2_sql(f"sum({hours('estimatedtimedelivery', 'delivereddate')})", 'count(*)', 'DECIMAL(12,2)')} AS avg_diff_hours,
       {ratio2_sql(f"sum(abs({hours('estimatedtimedelivery', 'delivereddate')}))", 'count(*)', 'DECIMAL(12,2)')} AS avg_abs_diff_hours,
       CAST(sum(CASE WHEN delivereddate > estimatedtimedelivery THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
       CAST(count(*) AS BIGINT) AS total_with_eta_and_actual
FROM dim_orders WHERE delivereddate IS NOT NULL AND estimatedtimedelivery IS NOT NULL""")

# Row counts of the fifteen published report views.
REPORT_VIEW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in [
        ("v_kpis", KPIS_SQL), ("v_orders_by_month", ORDERS_BY_MONTH_SQL), ("v_orders_by_season", ORDERS_BY_SEASON_SQL),
        ("v_orders_by_hour", ORDERS_BY_HOUR_SQL), ("v_payment_preferences", PAYMENT_PREFERENCES_SQL),
        ("v_avg_installments", AVG_INSTALLMENTS_SQL), ("v_avg_installments_by_type", AVG_INSTALLMENTS_BY_TYPE_SQL),
        ("v_purchases_by_state", PURCHASES_BY_STATE_SQL), ("v_routes_traffic", ROUTES_TRAFFIC_SQL),
        ("v_routes_delay", ROUTES_DELAY_SQL), ("v_late_orders", LATE_ORDERS_SQL),
        ("v_delay_feedback_corr", DELAY_FEEDBACK_CORR_SQL),
        ("v_avg_shipping_time_by_state", AVG_SHIPPING_TIME_BY_STATE_SQL),
        ("v_avg_shipping_time_by_route", AVG_SHIPPING_TIME_BY_ROUTE_SQL),
        ("v_avg_eta_vs_actual_diff", AVG_ETA_VS_ACTUAL_DIFF_SQL),
    ])
