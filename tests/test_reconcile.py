import datetime as dt
import os
import tempfile
from decimal import Decimal

from compare import assert_same_rows
from emporion import jobs
from emporion.plans import reports_sql
from emporion.plans.reconcile import reconcile_payments
from emporion.plans.warehouse import Sources

LANDED = ", file_name string, line_no int, landed_at timestamp_ntz"


def test_orders_balance_against_all_payments(spark):
    def table(rows, columns):
        """Made-up export rows of one delivery."""
        lines = [(*r, "f.csv", i, dt.datetime(2018, 1, 1)) for i, r in enumerate(rows)]
        return spark.createDataFrame(lines, ", ".join(f"{c} string" for c in columns) + LANDED)

    items = table([("a", "1", "10.00", "2.50"), ("a", "2", "1", "0"), ("b", "1", "5", "x"), ("c", "1", "3", "0"), ("c", "?", "9", "0")],
                  ["order_id", "order_item_id", "price", "shipping_cost"])
    paid = table([("a", "1", "10"), ("a", "2", "3.5"), ("b", "1", "5"), ("d", "1", "1")],
                 ["order_id", "payment_sequential", "payment_value"])
    src = Sources(None, None, None, table([("a",), ("c",), ("e",)], ["order_id"]), items, paid, None)
    got = {r.orderid: (r.has_order, r.items_total, r.paid_total, r.status) for r in reconcile_payments(src).collect()}
    assert got == {
        "a": (True, Decimal("13.50"), Decimal("13.50"), "balanced"),
        "b": (False, None, Decimal("5.00"), "unreadable"),
        "c": (True, Decimal("3.00"), None, "no_payments"),
        "d": (False, None, Decimal("1.00"), "no_items"),
        "e": (True, None, None, "no_items"),
    }


def test_late_deliveries_by_seller(spark, sf001):
    assert assert_same_rows(jobs.late_deliveries_by_seller(spark, sf001), sf001, reports_sql.LATE_DELIVERIES_BY_SELLER_SQL) > 0
