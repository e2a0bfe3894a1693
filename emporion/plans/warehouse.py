"""The star-schema warehouse: seven dimensions and the sales fact.

Every builder reads raw landing tables and works on *current rows*: a file
delivered again under the same name is ignored, and per normalised key the
row of the latest remaining delivery (then the highest line) wins.

Semantics kept on purpose: the sales fact carries the order's sequence-1
payment value on every item, so revenue counts that payment once per item
and never counts later payments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.functions.parse import parse_double, parse_int, parse_money, parse_timestamp
from emporion.operators.current import current_rows, normalized_key
from emporion.operators.numbering import number_rows
from emporion.sources.landing import read_landing
from emporion.specs import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, USERS, EntitySpec

ORDER_DATES = ("order_date", "order_approved_date", "pickup_date", "delivered_date", "estimated_time_delivery")

TABLES = (
    "dim_users", "dim_sellers", "dim_products", "dim_orders",
    "dim_feedback", "dim_time", "dim_payments", "fact_sales",
)

KEYS = {
    "dim_users": ["userid"],
    "dim_sellers": ["sellerid"],
    "dim_products": ["productid"],
    "dim_orders": ["orderid"],
    "dim_feedback": ["feedbackid"],
    "dim_time": ["timekey"],
    "dim_payments": ["paymentid"],
    "fact_sales": ["orderid", "orderitemid"],
}


@dataclass
class Sources:
    """Raw landing tables of the seven commerce entities."""

    users: DataFrame
    sellers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    feedback: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Sources":
        specs: dict[str, EntitySpec] = {
            "users": USERS, "sellers": SELLERS, "products": PRODUCTS, "orders": ORDERS,
            "order_items": ORDER_ITEMS, "payments": PAYMENTS, "feedback": FEEDBACK,
        }
        return cls(**{k: read_landing(spark, base, s) for k, s in specs.items()})


def dim_users(users: DataFrame) -> DataFrame:
    """One row per customer; city and state upper-cased, empty names dropped."""
    cur = current_rows(users, {"userid": normalized_key("user_name")}).filter(F.col("userid") != "")
    return cur.select(
        "userid",
        F.col("customer_zip_code").alias("userzipcode"),
        F.upper("customer_city").alias("usercity"),
        F.upper("customer_state").alias("userstate"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller; city and state upper-cased."""
    cur = current_rows(sellers, {"sellerid": normalized_key("seller_id")})
    return cur.select(
        "sellerid",
        F.col("seller_zip_code").alias("sellerzipcode"),
        F.upper("seller_city").alias("sellercity"),
        F.upper("seller_state").alias("sellerstate"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product; sizes typed, a missing category becomes ``N/A``.

    An empty category ('' in the export) stays ''.
    """
    cur = current_rows(products, {"productid": normalized_key("product_id")})
    return cur.select(
        "productid",
        F.coalesce(F.col("product_category"), F.lit("N/A")).alias("productcategory"),
        parse_int("product_name_length").alias("productnamelength"),
        parse_int("product_description_length").alias("productdescriptionlength"),
        parse_int("product_photos_qty").alias("productphotosqty"),
        parse_int("product_weight_g").alias("productweight_g"),
        parse_int("product_length_cm").alias("productlength_cm"),
        parse_int("product_height_cm").alias("productheight_cm"),
        parse_int("product_width_cm").alias("productwidth_cm"),
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Current order rows with parsed dates and the normalised customer id."""
    cur = current_rows(orders, {"orderid": normalized_key("order_id")})
    return cur.select(
        "orderid",
        normalized_key("user_name").alias("userid"),
        F.col("order_status").alias("orderstatus"),
        parse_timestamp("order_date").alias("orderdate"),
        parse_timestamp("order_approved_date").alias("orderapproveddate"),
        parse_timestamp("pickup_date").alias("pickupdate"),
        parse_timestamp("delivered_date").alias("delivereddate"),
        parse_timestamp("estimated_time_delivery").alias("estimatedtimedelivery"),
    )


def dim_orders(orders: DataFrame) -> DataFrame:
    """Order status and its five timestamps; the customer is not carried."""
    return current_orders(orders).drop("userid")


def dim_feedback(feedback: DataFrame) -> DataFrame:
    """One row per feedback id; an order may keep several."""
    cur = current_rows(feedback, {"feedbackid": normalized_key("feedback_id")})
    return cur.select(
        "feedbackid",
        normalized_key("order_id").alias("orderid"),
        parse_int("feedback_score").alias("feedbackscore"),
        parse_timestamp("feedback_form_sent_date").alias("feedbackformsentdate"),
        parse_timestamp("feedback_answer_date").alias("feedbackanswerdate"),
    )


def dim_time(orders_dim: DataFrame) -> DataFrame:
    """Distinct calendar dates of order, approval, pickup and delivery.

    One scan of the orders with ``explode`` instead of a union of four scans.
    Not a dense calendar; the delivery estimate is not included.
    """
    dates = orders_dim.select(F.explode(F.array(
        F.to_date("orderdate"), F.to_date("orderapproveddate"),
        F.to_date("pickupdate"), F.to_date("delivereddate"),
    )).alias("fulldate")).filter(F.col("fulldate").isNotNull()).distinct()
    return dates.select(
        F.date_format("fulldate", "yyyyMMdd").cast("int").alias("timekey"),
        "fulldate",
        F.year("fulldate").cast("smallint").alias("year"),
        F.quarter("fulldate").cast("tinyint").alias("quarter"),
        F.month("fulldate").cast("tinyint").alias("month"),
        F.dayofmonth("fulldate").cast("tinyint").alias("day"),
        F.dayofweek("fulldate").cast("tinyint").alias("dayofweek"),
    )


def current_payments(payments: DataFrame) -> DataFrame:
    """Current payments typed, keyed by order id and parsed sequence (no surrogate id).

    Rows whose sequence does not parse are dropped; '_' in the type becomes a space.
    """
    cur = current_rows(payments, {
        "orderid": normalized_key("order_id"),
        "paymentsequential": parse_int("payment_sequential"),
    })
    return cur.select(
        "orderid",
        "paymentsequential",
        F.replace(F.col("payment_type"), F.lit("_"), F.lit(" ")).alias("paymenttype"),
        parse_int("payment_installments").alias("paymentinstallments"),
        parse_double("payment_value").alias("paymentvalue"),
    )


def payment_mapping(payments: DataFrame) -> DataFrame:
    """Current payments numbered gap-free from 1 by order id, then sequence.

    The payment surrogate key shared by ``dim_payments`` and ``fact_sales``.
    The numbering is checkpointed, so reuse the returned frame.
    """
    numbered = number_rows(current_payments(payments), [F.col("orderid"), F.col("paymentsequential")], "paymentid")
    return numbered.select(
        "paymentid", "orderid", "paymentsequential", "paymenttype", "paymentinstallments", "paymentvalue",
    )


def dim_payments(mapping: DataFrame) -> DataFrame:
    """Every numbered payment without its order id or value."""
    return mapping.select("paymentid", "paymentsequential", "paymenttype", "paymentinstallments")


def sold_items(order_items: DataFrame, orders_cur: DataFrame) -> DataFrame:
    """Current items joined to their order: the fact's rows before payments are attached.

    Reports that use no payment column read this directly, since Spark keeps
    an outer join even when none of its columns are used.
    """
    items = current_rows(order_items, {
        "orderid": normalized_key("order_id"),
        "orderitemid": parse_int("order_item_id"),
    })
    orders = orders_cur.select("orderid", "userid", "orderdate")
    return (
        items.join(orders, "orderid", "inner")
        .withColumns({
            "productid": normalized_key("product_id"),
            "sellerid": normalized_key("seller_id"),
            "timekey": F.date_format("orderdate", "yyyyMMdd").cast("int"),
            "price": parse_money("price"),
            "shippingcost": parse_money("shipping_cost"),
        })
    )


def _sold_items(order_items: DataFrame, orders_cur: DataFrame, first_payment: DataFrame) -> DataFrame:
    """Sold items with the order's first payment (left join)."""
    return sold_items(order_items, orders_cur).join(first_payment, "orderid", "left")


FACT_COLUMNS = ["orderid", "orderitemid", "productid", "userid", "sellerid", "paymentid", "timekey",
                "price", "shippingcost", "paymentvalue"]


def fact_sales(order_items: DataFrame, orders_cur: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per current order item whose order exists.

    Carries the order's sequence-1 payment (id and value, NULL when absent),
    the order date's ``yyyyMMdd`` key and money as decimal(10,2).
    """
    first_payment = mapping.filter(F.col("paymentsequential") == 1).select(
        "orderid", "paymentid", F.col("paymentvalue").try_cast("decimal(10,2)").alias("paymentvalue"),
    )
    return _sold_items(order_items, orders_cur, first_payment).select(*FACT_COLUMNS)


def sales(order_items: DataFrame, orders_cur: DataFrame, payments_cur: DataFrame) -> DataFrame:
    """The fact's rows for reporting, without the payment surrogate key.

    Same rows and values as ``fact_sales`` plus the first payment's type and
    installments and a ``has_payment`` flag. Reports read this instead of
    joining the fact to the payment dimension, so they need no numbering job.
    """
    first_payment = payments_cur.filter(F.col("paymentsequential") == 1).select(
        "orderid",
        F.col("paymentvalue").try_cast("decimal(10,2)").alias("paymentvalue"),
        "paymenttype", "paymentinstallments", F.lit(True).alias("has_payment"),
    )
    rows = _sold_items(order_items, orders_cur, first_payment)
    return rows.select(*[c for c in FACT_COLUMNS if c != "paymentid"], "paymenttype", "paymentinstallments",
                       F.coalesce("has_payment", F.lit(False)).alias("has_payment"))


def sales_of(fact: DataFrame, payments_dim: DataFrame) -> DataFrame:
    """``sales`` rebuilt from written fact and payment tables."""
    p = payments_dim.select(F.col("paymentid").alias("_pid"), "paymenttype", "paymentinstallments")
    return (fact.join(p, F.col("paymentid") == F.col("_pid"), "left")
            .withColumn("has_payment", F.col("_pid").isNotNull()).drop("_pid", "paymentid"))


class Warehouse:
    """The eight warehouse tables, planned on first use.

    Built from raw sources with ``Warehouse.plan`` or from written tables
    with ``Warehouse.of``. Only the tables a report touches are planned; the
    payment numbering (a checkpointed job) runs once and is shared.
    """

    def __init__(self, makers: dict):
        self._makers = makers
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        makers = self.__dict__.get("_makers", {})
        if name not in makers:
            raise AttributeError(name)
        built = self.__dict__["_built"]
        if name not in built:
            built[name] = makers[name]()
        return built[name]

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        makers = {name: (lambda df=df: df) for name, df in tables.items()}
        makers["sales"] = lambda: sales_of(tables["fact_sales"], tables["dim_payments"])
        makers["sold_items"] = lambda: tables["fact_sales"]
        makers["all_payments"] = lambda: tables["dim_payments"]
        makers["dated_routes"] = lambda: None  # until a written copy is shared
        return cls(makers)

    @classmethod
    def plan(cls, src: Sources) -> "Warehouse":
        wh: Warehouse

        def orders_cur() -> DataFrame:
            return wh.current_orders

        makers = {
            "current_orders": lambda: current_orders(src.orders),
            "all_payments": lambda: current_payments(src.payments),
            "payment_mapping": lambda: number_rows(
                wh.all_payments, [F.col("orderid"), F.col("paymentsequential")], "paymentid").select(
                "paymentid", "orderid", "paymentsequential", "paymenttype", "paymentinstallments", "paymentvalue"),
            "sales": lambda: sales(src.order_items, orders_cur(), wh.all_payments),
            "sold_items": lambda: sold_items(src.order_items, orders_cur()),
            "dated_routes": lambda: None,
            "dim_users": lambda: dim_users(src.users),
            "dim_sellers": lambda: dim_sellers(src.sellers),
            "dim_products": lambda: dim_products(src.products),
            "dim_orders": lambda: orders_cur().drop("userid"),
            "dim_feedback": lambda: dim_feedback(src.feedback),
            "dim_time": lambda: dim_time(wh.dim_orders),
            "dim_payments": lambda: dim_payments(wh.payment_mapping),
            "fact_sales": lambda: fact_sales(src.order_items, orders_cur(), wh.payment_mapping),
        }
        wh = cls(makers)
        return wh

    def share(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a written copy) as table ``name`` from now on."""
        self._built[name] = df

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}
