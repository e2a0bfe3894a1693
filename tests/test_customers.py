"""Customer reports and histories against their reference SQL."""

import os

import pytest

from compare import assert_same_rows
from emporion import jobs
from emporion.plans import customers, customers_sql

CASES = {
    "bought_together": customers_sql.BOUGHT_TOGETHER_SQL, "customer_cohorts": customers_sql.CUSTOMER_COHORTS_SQL,
    "customer_address_history": customers_sql.ADDRESS_HISTORY_SQL, "redelivery_changes": customers_sql.REDELIVERY_CHANGES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.exists(base):
        pytest.skip(f"no {folder} tables")
    assert assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name]) > 0


def test_large_basket_is_shared_by_tasks(spark):
    products = [f"p{i:03d}" for i in range(customers.WHOLE_BASKET + 20)]
    sales = spark.createDataFrame([("big", p) for p in products] + [("small", "p000"), ("small", "p001")] * 2 + [("one", None)], "orderid string, productid string")
    got = {(r.productid, r["rank"]): (r.partnerid, r.orders_together, r.product_orders) for r in customers.bought_together(sales).collect()}
    assert len(got) == 10 * len(products)
    assert got["p000", 1] == ("p001", 2, 2) and got["p000", 2] == ("p002", 1, 2) and got["p005", 1] == ("p002", 1, 1)
