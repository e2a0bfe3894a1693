"""The fifteen sales, payment, geography and delivery reports.

Each report is a function of the warehouse tables. Where a report counts
distinct orders, the fact is first reduced to one row per order (or per order
and route) so the joins and the final grouping work on orders, not items, and
no ``Expand`` of several distinct counts is needed.

Definitions: ``orders`` is the number of distinct fact order ids; ``revenue``
sums the fact's payment value (the order's first payment, repeated on each
of its items); ``hours(a, b)`` is whole hours truncated toward zero; an
order is late when it was delivered after its estimate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.arith import pearson, round_ratio, whole_hours
from emporion.plans.warehouse import Warehouse

REVENUE_TYPE = "decimal(20,2)"


def _order_revenue(wh: Warehouse) -> DataFrame:
    """Fact reduced to one row per order with its summed payment value."""
    return wh.sales.groupBy("orderid").agg(F.sum("paymentvalue").alias("revenue"))


def _dated_order_revenue(wh: Warehouse) -> DataFrame:
    return (_order_revenue(wh)
            .join(wh.dim_orders.select("orderid", "orderdate"), "orderid")
            .filter(F.col("orderdate").isNotNull()))


def v_kpis(wh: Warehouse) -> DataFrame:
    """Orders, revenue, mean installments and joined payment rows over all sales."""
    per_order = wh.sales.groupBy("orderid").agg(
        F.sum("paymentvalue").alias("revenue"),
        F.sum("paymentinstallments").alias("installments"),
        F.count("paymentinstallments").alias("with_installments"),
        F.count_if("has_payment").alias("payment_rows"),
    )
    return per_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        round_ratio(F.sum("installments"), F.sum("with_installments")).alias("avg_installments"),
        F.coalesce(F.sum("payment_rows"), F.lit(0)).cast("bigint").alias("total_payments"),
    )


def v_orders_by_month(wh: Warehouse) -> DataFrame:
    """Orders and revenue per ``yyyy-MM`` of the order date, ascending."""
    return (_dated_order_revenue(wh)
            .groupBy(F.date_format("orderdate", "yyyy-MM").alias("ym"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
            .orderBy("ym"))


def season_of(month):
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"))


def v_orders_by_season(wh: Warehouse) -> DataFrame:
    """Orders and revenue per season of the order month, most orders first."""
    return (_dated_order_revenue(wh)
            .groupBy(season_of(F.month("orderdate")).alias("season"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
            .orderBy(F.col("orders").desc(), "season"))


def v_orders_by_hour(wh: Warehouse) -> DataFrame:
    """Distinct orders per hour of the order time; empty hours are absent."""
    return (_dated_order_revenue(wh)
            .groupBy(F.hour("orderdate").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("order_hour"))


def v_payment_preferences(wh: Warehouse) -> DataFrame:
    """Fact rows per type of the order's first payment, most first."""
    return (wh.sales.filter("has_payment")
            .groupBy("paymenttype").agg(F.count(F.lit(1)).alias("payments"))
            .orderBy(F.col("payments").desc(), "paymenttype"))


def v_avg_installments(wh: Warehouse) -> DataFrame:
    """Mean installments over all payments (not only first payments)."""
    return wh.all_payments.agg(
        round_ratio(F.sum("paymentinstallments"), F.count("paymentinstallments")).alias("avg_installments"))


def v_avg_installments_by_type(wh: Warehouse) -> DataFrame:
    """Mean installments per payment type, highest first."""
    return (wh.all_payments.groupBy("paymenttype")
            .agg(F.sum("paymentinstallments").alias("s"), F.count("paymentinstallments").alias("n"))
            .filter(F.col("n") > 0)
            .select("paymenttype", round_ratio(F.col("s"), F.col("n")).alias("avg_installments"))
            .orderBy(F.col("avg_installments").desc(), "paymenttype"))


def v_purchases_by_state(wh: Warehouse) -> DataFrame:
    """Orders and revenue per customer state, most orders first."""
    per_order = wh.sales.groupBy("userid", "orderid").agg(F.sum("paymentvalue").alias("revenue"))
    return (per_order.join(wh.dim_users.select("userid", "userstate"), "userid")
            .groupBy(F.col("userstate").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
            .orderBy(F.col("orders").desc(), "state"))


def _order_routes(wh: Warehouse) -> DataFrame:
    """(orderid, userid, sellerid) with its item count: one row per order and seller."""
    return wh.sold_items.groupBy("orderid", "userid", "sellerid").agg(F.count(F.lit(1)).alias("items"))


def _with_states(df: DataFrame, wh: Warehouse) -> DataFrame:
    return (df.join(wh.dim_sellers.select("sellerid", F.col("sellerstate").alias("origin_state")), "sellerid")
            .join(wh.dim_users.select("userid", F.col("userstate").alias("dest_state")), "userid"))


ROUTE_DATES = ["orderdate", "delivereddate", "estimatedtimedelivery"]


def _route_orders(wh: Warehouse) -> DataFrame:
    """One row per route and order with its ``items``; the written copy, if the warehouse has one."""
    if wh.dated_routes is not None:
        return wh.dated_routes
    return _with_states(_order_routes(wh), wh).groupBy("origin_state", "dest_state", "orderid").agg(F.sum("items").alias("items"))


def dated_routes(wh: Warehouse) -> DataFrame:
    """Route orders with the dates of their order: all that the route reports need.

    Written once and shared, it spares each report the joins of all sold items.
    """
    if wh.dated_routes is not None:
        return wh.dated_routes
    return _route_orders(wh).join(wh.dim_orders.select("orderid", *ROUTE_DATES), "orderid", "left")


def v_routes_traffic(wh: Warehouse) -> DataFrame:
    """Distinct orders per seller-state to customer-state route."""
    return (_route_orders(wh).groupBy("origin_state", "dest_state").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("orders").desc(), "origin_state", "dest_state"))


def v_routes_delay(wh: Warehouse) -> DataFrame:
    """Mean calendar-day delay over fact rows, late and total orders per route."""
    dated = dated_routes(wh).filter(F.col("delivereddate").isNotNull() & F.col("estimatedtimedelivery").isNotNull())
    delay_days = F.datediff(F.to_date("delivereddate"), F.to_date("estimatedtimedelivery"))
    return (dated.groupBy("origin_state", "dest_state").agg(
        round_ratio(F.sum(F.col("items") * delay_days), F.sum("items")).alias("avg_delay_days"),
        F.count_if(F.col("delivereddate") > F.col("estimatedtimedelivery")).alias("late_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    ).orderBy(F.col("avg_delay_days").desc(), "origin_state", "dest_state"))


def late_deliveries_by_seller(wh: Warehouse) -> DataFrame:
    """Mean delay in days over a seller's sold items, with late and total orders.

    Covers the items behind ``v_routes_delay``, so a state's sellers together
    have the items of its outgoing routes; an order counts for each of its sellers.
    """
    dated = wh.dim_orders.filter(F.col("delivereddate").isNotNull() & F.col("estimatedtimedelivery").isNotNull())
    per_order = _with_states(_order_routes(wh), wh).join(dated, "orderid").select(
        "sellerid", F.col("origin_state").alias("sellerstate"), "items",
        F.datediff(F.to_date("delivereddate"), F.to_date("estimatedtimedelivery")).alias("delay_days"),
        (F.col("delivereddate") > F.col("estimatedtimedelivery")).alias("late"))
    return (per_order.groupBy("sellerid", "sellerstate").agg(
        round_ratio(F.sum(F.col("items") * F.col("delay_days")), F.sum("items")).alias("avg_delay_days"),
        F.count_if("late").alias("late_orders"),
        F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.col("avg_delay_days").desc(), "sellerid"))


def _late(o: DataFrame):
    return o["delivereddate"] > o["estimatedtimedelivery"]


def v_late_orders(wh: Warehouse) -> DataFrame:
    """Orders delivered after their estimate (per order, not per item)."""
    o = wh.dim_orders
    return o.agg(F.count_if(F.coalesce(_late(o), F.lit(False))).alias("late_orders"))


def v_delay_feedback_corr(wh: Warehouse) -> DataFrame:
    """Pearson r of hours from estimate to delivery and the feedback score."""
    pairs = (wh.dim_orders.join(wh.dim_feedback.select("orderid", "feedbackscore"), "orderid")
             .select(whole_hours("estimatedtimedelivery", "delivereddate").cast("long").alias("x"),
                     F.col("feedbackscore").cast("long").alias("y"))
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    sums = pairs.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.col("y")).alias("sxy"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.col("x")).alias("sxx"),
        F.sum(F.col("y").cast("decimal(38,0)") * F.col("y")).alias("syy"),
    )
    return sums.select(pearson(*[F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx", "syy")]).alias("corr"))


def v_avg_shipping_time_by_state(wh: Warehouse) -> DataFrame:
    """Mean days from order to delivery over fact rows per customer state."""
    dated = wh.dim_orders.filter(F.col("orderdate").isNotNull() & F.col("delivereddate").isNotNull()).select(
        "orderid", whole_hours("orderdate", "delivereddate").alias("hours"))
    per_order = wh.sold_items.groupBy("orderid", "userid").agg(F.count(F.lit(1)).alias("items"))
    return (per_order.join(dated, "orderid")
            .join(wh.dim_users.select("userid", F.col("userstate").alias("dest_state")), "userid")
            .groupBy("dest_state").agg(
                round_ratio(F.sum(F.col("items") * F.col("hours")), F.sum("items") * 24).alias("avg_ship_days"),
                F.sum("items").alias("shipments"))
            .orderBy(F.col("avg_ship_days").desc(), "dest_state"))


def v_avg_shipping_time_by_route(wh: Warehouse) -> DataFrame:
    """Mean days from order to delivery over fact rows per route."""
    dated = dated_routes(wh).filter(F.col("orderdate").isNotNull() & F.col("delivereddate").isNotNull())
    hours = whole_hours("orderdate", "delivereddate")
    return (dated.groupBy("origin_state", "dest_state").agg(
                round_ratio(F.sum(F.col("items") * hours), F.sum("items") * 24).alias("avg_ship_days"),
                F.sum("items").alias("shipments"))
            .orderBy(F.col("avg_ship_days").desc(), "origin_state", "dest_state"))


def v_avg_eta_vs_actual_diff(wh: Warehouse) -> DataFrame:
    """Mean signed and absolute hours from estimate to delivery, over orders."""
    o = wh.dim_orders.filter(F.col("delivereddate").isNotNull() & F.col("estimatedtimedelivery").isNotNull())
    h = whole_hours("estimatedtimedelivery", "delivereddate")
    return o.agg(
        round_ratio(F.sum(h), F.count(F.lit(1)), "decimal(12,2)").alias("avg_diff_hours"),
        round_ratio(F.sum(F.abs(h)), F.count(F.lit(1)), "decimal(12,2)").alias("avg_abs_diff_hours"),
        F.sum(F.when(_late(o), 1).otherwise(0)).cast("bigint").alias("late_orders"),
        F.count(F.lit(1)).alias("total_with_eta_and_actual"),
    )


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "v_kpis": v_kpis,
    "v_orders_by_month": v_orders_by_month,
    "v_orders_by_season": v_orders_by_season,
    "v_orders_by_hour": v_orders_by_hour,
    "v_payment_preferences": v_payment_preferences,
    "v_avg_installments": v_avg_installments,
    "v_avg_installments_by_type": v_avg_installments_by_type,
    "v_purchases_by_state": v_purchases_by_state,
    "v_routes_traffic": v_routes_traffic,
    "v_routes_delay": v_routes_delay,
    "v_late_orders": v_late_orders,
    "v_delay_feedback_corr": v_delay_feedback_corr,
    "v_avg_shipping_time_by_state": v_avg_shipping_time_by_state,
    "v_avg_shipping_time_by_route": v_avg_shipping_time_by_route,
    "v_avg_eta_vs_actual_diff": v_avg_eta_vs_actual_diff,
}


def publish_views(wh: Warehouse) -> DataFrame:
    """Register every report as a temporary view (replacing same-named views).

    Returns one row per view with its row count.
    """
    spark = wh.dim_orders.sparkSession
    counts = []
    for name, report in REPORTS.items():
        report(wh).createOrReplaceTempView(name)
        counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "view_name string, rows bigint")
