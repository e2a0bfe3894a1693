"""The staged-load rules applied to a table split at a landing-time cutoff.

Rows landed before the cutoff play the already-loaded (final) table, rows
landed at or after it the incoming batch. This shows each rule on the whole
landing history without writing tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.hashing import content_hash
from emporion.functions.parse import parse_int
from emporion.operators.current import normalized_key
from emporion.operators.dedup import insert_ignore, mark_first_in_delivery, promote_if_new, split_against_loaded
from emporion.plans.sessions import hashed_sessions
from emporion.sources.landing import typed_columns
from emporion.specs import LANDING_COLUMNS, ORDERS, SPARK_TYPES

DEFAULT_CUTOFF = dt.datetime(2018, 1, 1)


def _before(cutoff: dt.datetime):
    return F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")


def session_dispositions(web_sessions: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """'new' or 'duplicate' for every session row landed at or after ``cutoff``."""
    s = hashed_sessions(web_sessions)
    split = split_against_loaded(s.filter(~_before(cutoff)), s.filter(_before(cutoff)), "md5_hash")
    return split.select(*LANDING_COLUMNS, "disposition")


def session_repeats_in_delivery(web_sessions: DataFrame) -> DataFrame:
    """First copy of each session within a delivery, and the copy count."""
    marked = mark_first_in_delivery(hashed_sessions(web_sessions), "md5_hash")
    return marked.select(*LANDING_COLUMNS, "is_first", "copies_in_delivery")


def promoted_orders(shop_orders: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Staged orders whose order id and exact typed content are both new."""
    typed = shop_orders.select(*LANDING_COLUMNS, *typed_columns(ORDERS))
    fields = sorted(ORDERS.names)
    hashed = typed.withColumn(
        "_content", content_hash([(F.col(c), SPARK_TYPES[ORDERS.kind(c)]) for c in fields]))
    promoted = promote_if_new(hashed.filter(~_before(cutoff)), hashed.filter(_before(cutoff)),
                              "order_id", "_content")
    return promoted.select(*LANDING_COLUMNS, *ORDERS.names)


def _keyed_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(*LANDING_COLUMNS, normalized_key("order_id").alias("order_key"),
                              parse_int("order_item_id").alias("order_item_id"))


def _split_lines(order_lines: DataFrame, cutoff: dt.datetime):
    keyed = _keyed_lines(order_lines)
    return insert_ignore(keyed.filter(~_before(cutoff)), keyed.filter(_before(cutoff)),
                         ["order_key", "order_item_id"])


def promoted_order_lines(order_lines: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Staged order lines with a new key, first staged row per key."""
    promoted, _ = _split_lines(order_lines, cutoff)
    return promoted.select(*LANDING_COLUMNS, "order_key", "order_item_id")


def archived_order_lines(order_lines: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Staged order lines not promoted: one row per rejected key, with the reason."""
    _, archived = _split_lines(order_lines, cutoff)
    return archived.select(*LANDING_COLUMNS, "order_key", "order_item_id", "reason")
