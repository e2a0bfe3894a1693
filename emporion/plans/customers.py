"""How customers buy: products bought together, and customers who order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.plans.warehouse import Warehouse

PARTNERS = 10
BASKET_PARTS = 64  # tasks that share one large basket
WHOLE_BASKET = 200  # products up to which one task pairs a basket


def bought_together(sales: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each product the ``partners`` products found with it in most orders.

    ``sales`` has orderid and productid. Pairs are counted before they are
    shuffled; the pairs of a large basket are made by many tasks, each of which
    takes a part of its products as the first of the pair.
    """
    items = sales.where("productid is not null").select("orderid", "productid").distinct()
    sizes = items.groupBy("productid").agg(F.count(F.lit(1)).alias("orders"))
    baskets = items.agg(F.count_distinct("orderid")).scalar()
    amount = items.groupBy("orderid").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    shared = items.join(amount, "orderid").withColumn("parts", F.when(F.col("products") > WHOLE_BASKET, BASKET_PARTS).otherwise(1))
    left = shared.withColumn("part", F.pmod(F.xxhash64("productid"), F.col("parts"))).select("orderid", "part", "productid")
    right = shared.select("orderid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("part"),
                          F.col("productid").alias("partnerid"))
    pairs = left.join(right, ["orderid", "part"]).where("productid != partnerid").groupBy("productid", "partnerid").agg(
        F.count(F.lit(1)).alias("orders_together"))
    rated = (pairs.join(sizes.withColumnRenamed("orders", "product_orders"), "productid")
             .join(sizes.select(F.col("productid").alias("partnerid"), F.col("orders").alias("partner_orders")), "partnerid"))
    best = Window.partitionBy("productid").orderBy(F.desc("orders_together"), "partner_orders", "partnerid")
    kept = rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
    lift = F.col("orders_together") * baskets / (F.col("product_orders").cast("double") * F.col("partner_orders"))
    return kept.select(
        "productid", "rank", "partnerid", "orders_together", "product_orders", "partner_orders", lift.alias("lift"))


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers, orders and revenue by the month of a customer's first order and the months since.

    Sales are first summed up per customer and month, so that a customer with very
    many orders is a few rows. Orders are counted there as well: each has one customer.
    """
    sold = wh.sales.where("userid != ''").join(wh.dim_orders.select("orderid", "orderdate"), "orderid").where("orderdate is not null")
    orders = sold.groupBy("userid", "orderid", F.trunc("orderdate", "month").alias("month")).agg(F.sum("paymentvalue").alias("revenue"))
    monthly = orders.groupBy("userid", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    first = monthly.groupBy("userid").agg(F.min("month").alias("first"))
    since = F.months_between("month", "first").cast("int")
    found = monthly.join(first, "userid").groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").try_cast("decimal(20,2)").alias("revenue"))
    whole = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return found.select("*", (F.col("customers") / whole).alias("share"))
