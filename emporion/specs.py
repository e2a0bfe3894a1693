"""Dataset specifications: columns, types, business keys and declared limits.

One spec per entity drives every loader, check and warehouse step, so a new
entity or column is a change here rather than in each job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, TimestampNTZType

# Landing columns every CSV export row carries.
LANDING_COLUMNS = ("file_name", "line_no", "landed_at")

TEXT, INT, DOUBLE, TS = "text", "int", "double", "ts"

SPARK_TYPES: dict[str, DataType] = {
    TEXT: StringType(),
    INT: IntegerType(),
    DOUBLE: DoubleType(),
    TS: TimestampNTZType(),
}


@dataclass(frozen=True)
class EntitySpec:
    """One exported entity.

    ``columns`` lists (name, kind) in export order. ``file_keys`` are the
    business keys hashed by file loads; ``primary_key`` is the key the
    warehouse and the direct API load enforce. ``max_lengths`` are declared
    text limits in characters.
    """

    name: str
    landing: str
    endpoint: str
    columns: tuple[tuple[str, str], ...]
    file_keys: tuple[str, ...]
    primary_key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def of_kind(self, kind: str) -> list[str]:
        return [c for c, k in self.columns if k == kind]


ORDERS = EntitySpec(
    name="orders",
    landing="shop_orders",
    endpoint="/orders/",
    columns=(
        ("order_id", TEXT), ("user_name", TEXT), ("order_status", TEXT),
        ("order_date", TS), ("order_approved_date", TS), ("pickup_date", TS),
        ("delivered_date", TS), ("estimated_time_delivery", TS),
    ),
    file_keys=("order_id",),
    primary_key=("order_id",),
    max_lengths={"order_id": 32, "user_name": 64, "order_status": 64},
)

ORDER_ITEMS = EntitySpec(
    name="order_items",
    landing="order_lines",
    endpoint="/order_items/",
    columns=(
        ("order_id", TEXT), ("order_item_id", INT), ("product_id", TEXT), ("seller_id", TEXT),
        ("pickup_limit_date", TS), ("price", DOUBLE), ("shipping_cost", DOUBLE),
    ),
    file_keys=("order_id", "order_item_id"),
    primary_key=("order_id", "order_item_id"),
    max_lengths={"order_id": 64, "product_id": 64, "seller_id": 64},
)

PAYMENTS = EntitySpec(
    name="payments",
    landing="payments",
    endpoint="/payments/",
    columns=(
        ("order_id", TEXT), ("payment_sequential", INT), ("payment_type", TEXT),
        ("payment_installments", INT), ("payment_value", DOUBLE),
    ),
    file_keys=("order_id", "payment_sequential"),
    primary_key=("order_id", "payment_sequential"),
    max_lengths={"order_id": 64, "payment_type": 64},
)

FEEDBACK = EntitySpec(
    name="feedback",
    landing="feedback",
    endpoint="/feedback/",
    columns=(
        ("feedback_id", TEXT), ("order_id", TEXT), ("feedback_score", INT),
        ("feedback_form_sent_date", TS), ("feedback_answer_date", TS),
    ),
    file_keys=("feedback_id", "order_id"),
    primary_key=("feedback_id",),
    max_lengths={"feedback_id": 32, "order_id": 32},
)

USERS = EntitySpec(
    name="users",
    landing="shoppers",
    endpoint="/users/",
    columns=(
        ("user_name", TEXT), ("customer_zip_code", TEXT), ("customer_city", TEXT), ("customer_state", TEXT),
    ),
    file_keys=("user_name",),
    primary_key=("user_name",),
    max_lengths={"user_name": 64, "customer_zip_code": 20, "customer_city": 128, "customer_state": 128},
)

SELLERS = EntitySpec(
    name="sellers",
    landing="merchants",
    endpoint="/sellers/",
    columns=(
        ("seller_id", TEXT), ("seller_zip_code", TEXT), ("seller_city", TEXT), ("seller_state", TEXT),
    ),
    file_keys=("seller_id",),
    primary_key=("seller_id",),
    max_lengths={"seller_id": 64, "seller_zip_code": 20, "seller_city": 128, "seller_state": 128},
)

PRODUCTS = EntitySpec(
    name="products",
    landing="products",
    endpoint="/products/",
    columns=(
        ("product_id", TEXT), ("product_category", TEXT), ("product_name_length", INT),
        ("product_description_length", INT), ("product_photos_qty", INT), ("product_weight_g", INT),
        ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT),
    ),
    file_keys=("product_id",),
    primary_key=("product_id",),
    max_lengths={"product_id": 64, "product_category": 64},
)

SESSIONS = EntitySpec(
    name="sessions",
    landing="web_sessions",
    endpoint="",
    columns=(
        ("Administrative", INT), ("Administrative_Duration", DOUBLE), ("Informational", INT),
        ("Informational_Duration", DOUBLE), ("ProductRelated", INT), ("ProductRelated_Duration", DOUBLE),
        ("BounceRates", DOUBLE), ("ExitRates", DOUBLE), ("PageValues", DOUBLE), ("SpecialDay", DOUBLE),
        ("Month", TEXT), ("OperatingSystems", INT), ("Browser", INT), ("Region", INT),
        ("TrafficType", INT), ("VisitorType", TEXT), ("Weekend", TEXT), ("Revenue", TEXT),
    ),
    file_keys=(),
    primary_key=(),
    max_lengths={"Month": 16, "VisitorType": 32, "Weekend": 6, "Revenue": 6},
)

# The seven commerce entities in the order the nightly load runs them.
COMMERCE = (USERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
