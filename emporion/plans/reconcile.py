"""Comparing what orders cost with what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.parse import parse_double, parse_int
from emporion.operators.current import current_rows, normalized_key
from emporion.plans.warehouse import Sources

AMOUNT = "decimal(20,2)"


def _totals(rows: DataFrame, amounts: list[str], name: str) -> DataFrame:
    """Per order the summed amounts, each rounded to cents; NULL if one is unreadable or has more than 18 digits before the point."""
    cents = []
    for amount in amounts:
        value = parse_double(amount)
        cents.append(F.when(F.abs(value) < float("inf"), value).try_cast(AMOUNT))
    whole = sum(cents[1:], cents[0])  # NULL if a part is
    return rows.groupBy("orderid").agg(
        F.when(F.count(whole) == F.count(F.lit(1)), F.sum(whole)).try_cast(AMOUNT).alias(name),
        F.lit(True).alias(f"has_{name}"))


def reconcile_payments(src: Sources) -> DataFrame:
    """One row per order id among orders, items or payments, with both totals and whether they balance."""
    orders = current_rows(src.orders, {"orderid": normalized_key("order_id")}).select("orderid", F.lit(True).alias("known"))
    items = current_rows(src.order_items, {"orderid": normalized_key("order_id"), "orderitemid": parse_int("order_item_id")})
    payments = current_rows(src.payments, {"orderid": normalized_key("order_id"), "paymentsequential": parse_int("payment_sequential")})
    both = (
        orders.join(_totals(items, ["price", "shipping_cost"], "items_total"), "orderid", "full")
        .join(_totals(payments, ["payment_value"], "paid_total"), "orderid", "full")
    )
    difference = F.col("paid_total") - F.col("items_total")
    return both.select(
        "orderid", F.coalesce("known", F.lit(False)).alias("has_order"), "items_total", "paid_total",
        difference.try_cast(AMOUNT).alias("difference"),
        F.when(F.col("has_items_total").isNull(), "no_items").when(F.col("has_paid_total").isNull(), "no_payments")
        .when(difference.isNull(), "unreadable").when(difference == 0, "balanced")
        .when(difference < 0, "underpaid").otherwise("overpaid").alias("status"))
