"""Rules for odd deliveries and values: failed first deliveries, repeated empty keys, huge amounts, ties. All rows are made up."""

import datetime as dt
from decimal import Decimal

from emporion.operators.constraints import violations
from emporion.operators.current import current_rows, normalized_key
from emporion.plans import profile
from emporion.plans.reconcile import reconcile_payments
from emporion.plans.warehouse import Sources
from emporion.sources.landing import without_redeliveries
from emporion.specs import ORDER_ITEMS, SESSIONS, SPARK_TYPES

LANDED = ", file_name string, line_no int, landed_at timestamp_ntz"


def day(n):
    return dt.datetime(2018, 1, n)


def table(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + LANDED)


def test_repeated_key_with_an_empty_part_breaks_both_rules(spark):
    lines = [("o", "1"), ("o", None), ("o", None), ("", "2"), ("", "2"), ("p", "1")]
    raw = table(spark, ORDER_ITEMS.names, [(*k, "p", "s", None, "1", "1", "a.csv", i, day(1)) for i, k in enumerate(lines)])
    found = {(r.line_no, r.rule) for r in violations(raw, ORDER_ITEMS).collect()}
    assert found == {(i, rule) for i in (1, 2, 3, 4) for rule in ("null_key", "duplicate_key")}


def test_amount_beyond_every_total_is_unreadable(spark):
    place = ("a.csv", 1, day(1))
    src = Sources(None, None, None, table(spark, ["order_id"], [("a", *place)]),
                  table(spark, ["order_id", "order_item_id", "price", "shipping_cost"], [("a", "1", "1e30", "0", *place)]),
                  table(spark, ["order_id", "payment_sequential", "payment_value"], [("a", "1", "2", *place)]), None)
    row = reconcile_payments(src).first()
    assert (row.items_total, row.paid_total, row.status) == (None, Decimal("2.00"), "unreadable")


def test_latest_file_name_breaks_ties(spark):
    raw = table(spark, ["user_name"], [("u", f, 1, day(1)) for f in ("b.csv", "c.csv", "a.csv")])
    assert [r.file_name for r in current_rows(raw, {"userid": normalized_key("user_name")}).collect()] == ["c.csv"]


def test_class_without_values_keeps_its_rows(spark):
    schema = ", ".join(f"{c} {SPARK_TYPES[k].simpleString()}" for c, k in SESSIONS.columns)
    rows = [tuple("TRUE" if c == "Revenue" else None for c in SESSIONS.names),
            tuple("FALSE" if c == "Revenue" else 2 if c == "Administrative" else None for c in SESSIONS.names)]
    found = profile.by_class(spark.createDataFrame(rows, schema)).where("column_name = 'Administrative'").collect()
    assert {r.revenue: (r["count"], r["mean"], r.q50) for r in found} == {"TRUE": (0, None, None), "FALSE": (1, 2.0, 2.0)}


def test_raw_table_is_not_shuffled_to_leave_out_redeliveries(spark):
    raw = table(spark, ["user_name"], [("u", "a.csv", 1, day(d)) for d in (1, 2)])
    kept = without_redeliveries(raw)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert [r.landed_at for r in kept.collect()] == [day(1)]
