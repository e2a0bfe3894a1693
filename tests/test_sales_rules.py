import datetime as dt
from decimal import Decimal

from emporion.context import shared_root
from emporion.plans import reports
from emporion.plans.warehouse import Sources, Warehouse

LANDED = dt.datetime(2018, 2, 1)


def _table(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns) + ", file_name string, line_no int, landed_at timestamp_ntz"
    return spark.createDataFrame([(*r, f"f{len(columns)}.csv", i + 1, LANDED) for i, r in enumerate(rows)], schema)


def test_first_payment_repeats_on_items(spark):
    shared_root(spark)
    # Made-up exports: order o1 has two items and payments of 100 and 30; o2 only a second payment;
    # item x1 names an order that does not exist.
    orders = _table(spark, ["order_id", "user_name", "order_status", "order_date", "order_approved_date",
                            "pickup_date", "delivered_date", "estimated_time_delivery"], [
        ("o1", "u1", "delivered", "2018-01-05 10:00:00", "", "", "2018-01-10 00:30:00", "2018-01-10 00:00:00"),
        ("o2", "u1", "delivered", "2018-01-06 10:00:00", "", "", "", ""),
    ])
    items = _table(spark, ["order_id", "order_item_id", "product_id", "seller_id", "pickup_limit_date", "price",
                           "shipping_cost"], [
        ("o1", "1", "p1", "s1", "", "10.00", "1.00"), ("o1", "2", "p2", "s1", "", "20.00", "2.00"),
        ("o2", "1", "p1", "s1", "", "5.00", "1.00"), ("x1", "1", "p1", "s1", "", "5.00", "1.00"),
    ])
    payments = _table(spark, ["order_id", "payment_sequential", "payment_type", "payment_installments",
                              "payment_value"], [
        ("o1", "1", "credit_card", "3", "100.00"), ("o1", "2", "voucher", "1", "30.00"),
        ("o2", "2", "voucher", "1", "7.00"),
    ])
    users = _table(spark, ["user_name", "customer_zip_code", "customer_city", "customer_state"],
                   [("u1", "01234", "varen", "vr")])
    sellers = _table(spark, ["seller_id", "seller_zip_code", "seller_city", "seller_state"],
                     [("s1", "04321", "ost", "os")])
    empty = spark.createDataFrame([], "x string")
    src = Sources(users=users, sellers=sellers, products=empty, orders=orders, order_items=items,
                  payments=payments, feedback=empty)
    wh = Warehouse.plan(src)
    fact = {(r.orderid, r.orderitemid): r for r in wh.fact_sales.collect()}
    assert set(fact) == {("o1", 1), ("o1", 2), ("o2", 1)}
    assert fact[("o1", 1)].paymentvalue == fact[("o1", 2)].paymentvalue == Decimal("100.00")
    assert fact[("o2", 1)].paymentid is None and fact[("o2", 1)].paymentvalue is None
    kpis = reports.v_kpis(wh).first()
    assert (kpis.total_orders, kpis.total_revenue, kpis.total_payments) == (2, Decimal("200.00"), 2)
    assert kpis.avg_installments == Decimal("3.00")
    late = reports.v_late_orders(wh).first()
    assert late.late_orders == 1
    eta = reports.v_avg_eta_vs_actual_diff(wh).first()
    assert (eta.avg_diff_hours, eta.late_orders, eta.total_with_eta_and_actual) == (Decimal("0.00"), 1, 1)
    delay = reports.v_routes_delay(wh).first()
    assert (delay.origin_state, delay.dest_state, delay.avg_delay_days, delay.late_orders) == ("OS", "VR", Decimal("0.00"), 1)
