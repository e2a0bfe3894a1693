"""Selecting one row per key.

``first_per_key`` keeps the best row of each key by an explicit ordering. It is
written as ``row_number() == 1`` so Spark plans a partial ``WindowGroupLimit``
before the shuffle: a key held by a third of all rows is cut down to one row per
input partition before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.parse import strip_outer
from emporion.sources.landing import without_redeliveries


def normalized_key(c: Column | str) -> Column:
    """Key text compared without case and outer white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_outer(col))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of every key under ``order`` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row of the latest delivery per key, then the highest line, then the last file name."""
    return first_per_key(df, keys, [F.col("landed_at").desc(), F.col("line_no").desc(), F.col("file_name").desc()])


def current_rows(raw: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Current rows of a landing table.

    Re-deliveries of an already landed file name are ignored; per key the row
    of the latest remaining delivery wins, then the highest line number. Rows
    with a NULL key part are dropped. ``keys`` maps output key columns to
    their normalising expressions.
    """
    keyed = without_redeliveries(raw).withColumns(keys)
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    return latest_per_key(keyed, list(keys))
