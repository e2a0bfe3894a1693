"""Reference SQL (DuckDB dialect) for the warehouse tables.

These texts restate the warehouse rules in plain SQL over the raw landing
tables, registered as views under their own names. Tests run them in DuckDB
and compare with the Spark builders. The expression helpers below only
assemble SQL text.
"""

from __future__ import annotations

from emporion.functions.parse import INT_TEXT, PLAIN_NUMBER, SPECIAL_FLOAT

# The characters that parsing strips, as a regular expression.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def key_sql(x: str) -> str:
    return f"lower({strip_sql(x)})"


def int_sql(x: str) -> str:
    s = strip_sql(x)
    return f"(CASE WHEN regexp_full_match({s}, '{INT_TEXT}') THEN TRY_CAST({s} AS INTEGER) END)"


def double_sql(x: str) -> str:
    s = strip_sql(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{PLAIN_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '{SPECIAL_FLOAT}') THEN TRY_CAST({s} AS DOUBLE) END)")


def money_sql(x: str) -> str:
    return f"TRY_CAST(CAST({double_sql(x)} AS VARCHAR) AS DECIMAL(10,2))"


_SHAPES = {
    "iso_dt": (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
    "us_dt": (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}", "%m/%d/%Y %H:%M"),
    "us_d": (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    "iso_d": (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
}
_PROFILES = {
    "us": (("us_dt", "us_d"), False),
    "iso_us": (("iso_dt", "us_dt", "us_d"), False),
    "iso_us_trim": (("iso_dt", "us_dt", "us_d"), True),
    "full": (("iso_dt", "us_dt", "us_d", "iso_d"), True),
}


def ts_sql(x: str, profile: str = "full") -> str:
    shapes, strip = _PROFILES[profile]
    s = strip_sql(x) if strip else x
    parts = [
        f"CASE WHEN regexp_full_match({s}, '{_SHAPES[k][0]}') THEN try_strptime({s}, '{_SHAPES[k][1]}') END"
        for k in shapes
    ]
    return f"CAST(coalesce({', '.join(parts)}) AS TIMESTAMP)"


def current_sql(table: str, keys: dict[str, str], alias: str) -> str:
    """CTE text ``alias`` holding current rows of ``table`` with key columns."""
    key_cols = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    names = ", ".join(keys)
    return f"""{alias} AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY {names} ORDER BY landed_at DESC, line_no DESC, file_name DESC) AS _rank
    FROM (
      SELECT t.*, {key_cols} FROM {table} t
      WHERE t.landed_at = (SELECT min(u.landed_at) FROM {table} u WHERE u.file_name = t.file_name)
    ) WHERE {not_null}
  ) WHERE _rank = 1
)"""


CURRENT_CTES = ",\n".join([
    current_sql("shoppers", {"userid": key_sql("user_name")}, "cur_users"),
    current_sql("merchants", {"sellerid": key_sql("seller_id")}, "cur_sellers"),
    current_sql("products", {"productid": key_sql("product_id")}, "cur_products"),
    current_sql("shop_orders", {"orderid": key_sql("order_id")}, "cur_orders"),
    current_sql("order_lines", {"orderid": key_sql("order_id"), "orderitemid": int_sql("order_item_id")}, "cur_items"),
    current_sql("payments", {"orderid": key_sql("order_id"), "paymentsequential": int_sql("payment_sequential")}, "cur_payments"),
    current_sql("feedback", {"feedbackid": key_sql("feedback_id")}, "cur_feedback"),
])

WAREHOUSE_CTES = CURRENT_CTES + f""",
dim_users AS (
  SELECT userid, customer_zip_code AS userzipcode, upper(customer_city) AS usercity,
         upper(customer_state) AS userstate
  FROM cur_users WHERE userid <> ''
),
dim_sellers AS (
  SELECT sellerid, seller_zip_code AS sellerzipcode, upper(seller_city) AS sellercity,
         upper(seller_state) AS sellerstate
  FROM cur_sellers
),
dim_products AS (
  SELECT productid, coalesce(product_category, 'N/A') AS productcategory,
         {int_sql('product_name_length')} AS productnamelength,
         {int_sql('product_description_length')} AS productdescriptionlength,
         {int_sql('product_photos_qty')} AS productphotosqty,
         {int_sql('product_weight_g')} AS productweight_g,
         {int_sql('product_length_cm')} AS productlength_cm,
         {int_sql('product_height_cm')} AS productheight_cm,
         {int_sql('product_width_cm')} AS productwidth_cm
  FROM cur_products
),
orders_typed AS (
  SELECT orderid, {key_sql('user_name')} AS userid, order_status AS orderstatus,
         {ts_sql('order_date')} AS orderdate,
         {ts_sql('order_approved_date')} AS orderapproveddate,
         {ts_sql('pickup_date')} AS pickupdate,
         {ts_sql('delivered_date')} AS delivereddate,
         {ts_sql('estimated_time_delivery')} AS estimatedtimedelivery
  FROM cur_orders
),
dim_orders AS (SELECT * EXCLUDE (userid) FROM orders_typed),
dim_feedback AS (
  SELECT feedbackid, {key_sql('order_id')} AS orderid, {int_sql('feedback_score')} AS feedbackscore,
         {ts_sql('feedback_form_sent_date')} AS feedbackformsentdate,
         {ts_sql('feedback_answer_date')} AS feedbackanswerdate
  FROM cur_feedback
),
all_dates AS (
  SELECT DISTINCT d AS fulldate FROM (
    SELECT CAST(orderdate AS DATE) AS d FROM dim_orders
    UNION ALL SELECT CAST(orderapproveddate AS DATE) FROM dim_orders
    UNION ALL SELECT CAST(pickupdate AS DATE) FROM dim_orders
    UNION ALL SELECT CAST(delivereddate AS DATE) FROM dim_orders
  ) WHERE d IS NOT NULL
),
dim_time AS (
  SELECT CAST(strftime(fulldate, '%Y%m%d') AS INTEGER) AS timekey, fulldate,
         CAST(year(fulldate) AS SMALLINT) AS year, CAST(quarter(fulldate) AS TINYINT) AS quarter,
         CAST(month(fulldate) AS TINYINT) AS month, CAST(day(fulldate) AS TINYINT) AS day,
         CAST(dayofweek(fulldate) + 1 AS TINYINT) AS dayofweek
  FROM all_dates
),
payment_mapping AS (
  SELECT CAST(row_number() OVER (ORDER BY orderid, paymentsequential) AS BIGINT) AS paymentid,
         orderid, paymentsequential, replace(payment_type, '_', ' ') AS paymenttype,
         {int_sql('payment_installments')} AS paymentinstallments,
         {double_sql('payment_value')} AS paymentvalue
  FROM cur_payments
),
dim_payments AS (
  SELECT paymentid, paymentsequential, paymenttype, paymentinstallments FROM payment_mapping
),
fact_sales AS (
  SELECT i.orderid, i.orderitemid, {key_sql('i.product_id')} AS productid, o.userid,
         {key_sql('i.seller_id')} AS sellerid, p.paymentid,
         CAST(strftime(o.orderdate, '%Y%m%d') AS INTEGER) AS timekey,
         {money_sql('i.price')} AS price, {money_sql('i.shipping_cost')} AS shippingcost,
         TRY_CAST(CAST(p.paymentvalue AS VARCHAR) AS DECIMAL(10,2)) AS paymentvalue
  FROM cur_items i
  JOIN orders_typed o ON o.orderid = i.orderid
  LEFT JOIN payment_mapping p ON p.orderid = i.orderid AND p.paymentsequential = 1
)"""


def warehouse_select(body: str) -> str:
    """A full statement: the warehouse CTEs followed by ``body``."""
    return f"WITH {WAREHOUSE_CTES}\n{body}"


DIM_USERS_SQL = warehouse_select("SELECT * FROM dim_users")
DIM_SELLERS_SQL = warehouse_select("SELECT * FROM dim_sellers")
DIM_PRODUCTS_SQL = warehouse_select("SELECT * FROM dim_products")
DIM_ORDERS_SQL = warehouse_select("SELECT * FROM dim_orders")
DIM_FEEDBACK_SQL = warehouse_select("SELECT * FROM dim_feedback")
DIM_TIME_SQL = warehouse_select("SELECT * FROM dim_time")
PAYMENT_MAPPING_SQL = warehouse_select("SELECT * FROM payment_mapping")
DIM_PAYMENTS_SQL = warehouse_select("SELECT * FROM dim_payments")
FACT_SALES_SQL = warehouse_select("SELECT * FROM fact_sales")

# Row counts of the eight warehouse tables after a refresh.
WAREHOUSE_ROW_COUNTS_SQL = warehouse_select("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in ("dim_users", "dim_sellers", "dim_products", "dim_orders", "dim_feedback", "dim_time",
              "dim_payments", "fact_sales")))
