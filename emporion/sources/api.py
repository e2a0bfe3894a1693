"""REST response bodies: JSON arrays of records, exploded into rows.

Bodies are parsed with ``from_json`` on the executors; an empty body, ``[]``,
a non-200 response or text that is not a JSON array yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from emporion.specs import EntitySpec

# The field that identifies a record of each endpoint.
FIRST_KEY = {
    "/orders/": "order_id",
    "/order_items/": "order_id",
    "/payments/": "order_id",
    "/products/": "product_id",
    "/sellers/": "seller_id",
    "/users/": "user_name",
    "/feedback/": "feedback_id",
}

_RECORDS = ArrayType(MapType(StringType(), StringType()))


def successful(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == 200)


def exploded_records(responses: DataFrame) -> DataFrame:
    """One row per array element of every successful response.

    Columns: response_id, endpoint, fetched_at, position (1-based) and
    ``record``, a map of field name to value text (JSON numbers keep their
    text, JSON null is a NULL value).
    """
    parsed = successful(responses).select(
        "response_id", "endpoint", "fetched_at",
        F.from_json("body", _RECORDS).alias("records"))
    return parsed.select(
        "response_id", "endpoint", "fetched_at",
        F.posexplode("records").alias("position", "record"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def body_summary(responses: DataFrame) -> DataFrame:
    """Record positions with their key text and number of non-null fields."""
    key_text = F.lit(None).cast("string")
    for endpoint, field in FIRST_KEY.items():
        key_text = F.when(F.col("endpoint") == endpoint, F.col("record")[field]).otherwise(key_text)
    non_null = F.size(F.filter(F.map_values("record"), lambda v: v.isNotNull()))
    return exploded_records(responses).filter(F.col("record").isNotNull()).select(
        "response_id", "endpoint", "position", key_text.alias("key_text"), non_null.cast("int").alias("field_count"))


def records_of(responses: DataFrame, spec: EntitySpec) -> DataFrame:
    """Records of ``spec``'s endpoint as text columns named like its CSV export."""
    rows = exploded_records(responses.filter(F.col("endpoint") == spec.endpoint)).filter(F.col("record").isNotNull())
    return rows.select("response_id", "fetched_at", "position",
                       *[F.col("record")[c].alias(c) for c in spec.names])
