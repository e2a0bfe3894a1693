"""Session profiles, REST bodies and job summaries against DuckDB reference SQL."""

import os

import pytest

from compare import assert_same_rows
from emporion import jobs
from emporion.plans import api_sql, profile_sql as P, reports_sql, warehouse_sql

CASES = {
    "profile_overview": P.OVERVIEW_SQL, "profile_nulls": P.NULLS_SQL, "profile_describe": P.DESCRIBE_SQL,
    "profile_class_balance": P.CLASS_BALANCE_SQL, "profile_value_counts": P.VALUE_COUNTS_SQL,
    "profile_by_class": P.BY_CLASS_SQL, "profile_histogram": P.HISTOGRAM_SQL, "profile_pairs": P.PAIRS_SQL,
    "profile_correlation": P.CORRELATION_SQL, "drop_collinear": P.DROP_COLLINEAR_SQL, "profile_box": P.BOX_SQL,
    "profile_outliers": P.OUTLIERS_SQL, "parse_api_bodies": api_sql.BODY_SUMMARY_SQL,
    "session_profile_report": P.SESSION_PROFILE_REPORT_SQL,
    "publish_report_views": reports_sql.REPORT_VIEW_ROWS_SQL,
    "nightly_refresh": warehouse_sql.WAREHOUSE_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.exists(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name])
