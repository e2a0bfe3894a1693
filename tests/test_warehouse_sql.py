"""Warehouse tables and reports against their DuckDB reference statements."""

import os

import pytest

from compare import assert_same_rows
from emporion import jobs
from emporion.plans import reports_sql as R
from emporion.plans import warehouse_sql as W

CASES = {
    "dim_users": W.DIM_USERS_SQL, "dim_sellers": W.DIM_SELLERS_SQL, "dim_products": W.DIM_PRODUCTS_SQL,
    "dim_orders": W.DIM_ORDERS_SQL, "dim_feedback": W.DIM_FEEDBACK_SQL, "dim_time": W.DIM_TIME_SQL,
    "payment_mapping": W.PAYMENT_MAPPING_SQL, "dim_payments": W.DIM_PAYMENTS_SQL, "fact_sales": W.FACT_SALES_SQL,
    "v_kpis": R.KPIS_SQL, "v_orders_by_month": R.ORDERS_BY_MONTH_SQL, "v_orders_by_season": R.ORDERS_BY_SEASON_SQL,
    "v_orders_by_hour": R.ORDERS_BY_HOUR_SQL, "v_payment_preferences": R.PAYMENT_PREFERENCES_SQL,
    "v_avg_installments": R.AVG_INSTALLMENTS_SQL, "v_avg_installments_by_type": R.AVG_INSTALLMENTS_BY_TYPE_SQL,
    "v_purchases_by_state": R.PURCHASES_BY_STATE_SQL, "v_routes_traffic": R.ROUTES_TRAFFIC_SQL,
    "v_routes_delay": R.ROUTES_DELAY_SQL, "v_late_orders": R.LATE_ORDERS_SQL,
    "v_delay_feedback_corr": R.DELAY_FEEDBACK_CORR_SQL,
    "v_avg_shipping_time_by_state": R.AVG_SHIPPING_TIME_BY_STATE_SQL,
    "v_avg_shipping_time_by_route": R.AVG_SHIPPING_TIME_BY_ROUTE_SQL,
    "v_avg_eta_vs_actual_diff": R.AVG_ETA_VS_ACTUAL_DIFF_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.exists(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name], ordered=name.startswith("v_"))


def test_warehouse_refresh_equals_builders_and_sql_refresh(spark, sf001):
    counts = {r.table_name: r.rows for r in jobs.warehouse_refresh(spark, sf001).collect()}
    from_sql = {r.table_name: r.rows for r in jobs.warehouse_from_sql(spark, sf001).collect()}
    assert counts == from_sql
    assert counts["fact_sales"] == jobs.fact_sales(spark, sf001).count()
    assert counts["dim_payments"] == jobs.payment_mapping(spark, sf001).count()
