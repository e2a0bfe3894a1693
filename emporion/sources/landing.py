"""Landing tables: raw export rows with their delivery columns.

Each landing table holds one row per exported CSV line, every business field
still text, plus ``file_name``, ``line_no`` and ``landed_at``. A delivery is
one (file_name, landed_at); a file may be delivered again under the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.functions.parse import parse_double, parse_int, parse_timestamp
from emporion.specs import DOUBLE, INT, TS, EntitySpec


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, base: str, spec: EntitySpec) -> DataFrame:
    return read_table(spark, base, spec.landing)


def landed_before(raw: DataFrame, end: str | None) -> DataFrame:
    """Deliveries that landed before the date ``end``; all, if there is none."""
    return raw if end is None else raw.where(F.col("landed_at") < F.lit(end).cast("timestamp_ntz"))


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery with its row count (map-side combined, skew-safe)."""
    return raw.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def first_landings(raw: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the earliest delivery of every file name."""
    return raw.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


# Deliveries up to this number are held as a local list and broadcast.
LISTED_DELIVERIES = 50_000


def listed(few: DataFrame) -> DataFrame:
    """``few``, computed once as a broadcast list, so that large tables joined with it stay where they are.

    More than LISTED_DELIVERIES rows remain a distributed table.
    """
    rows = few.limit(LISTED_DELIVERIES + 1).collect()
    return few if len(rows) > LISTED_DELIVERIES else F.broadcast(few.sparkSession.createDataFrame(rows, few.schema))


def redeliveries(raw: DataFrame) -> DataFrame:
    """(file_name, landed_at) of every delivery whose file name had landed before.

    There are few of them, so they are listed first.
    """
    first = first_landings(raw).select("file_name", F.col("landed_at").alias("_first"))
    return listed(deliveries(raw).join(first, "file_name").where("landed_at > _first").select("file_name", "landed_at"))


def without_redeliveries(raw: DataFrame) -> DataFrame:
    """Rows of deliveries whose file name had not landed before."""
    return raw.join(redeliveries(raw), ["file_name", "landed_at"], "left_anti")


def typed_value(spec: EntitySpec, column: str, profile: str = "full") -> Column:
    """Typed expression for one export column of ``spec``."""
    kind = spec.kind(column)
    if kind == INT:
        return parse_int(column)
    if kind == DOUBLE:
        return parse_double(column)
    if kind == TS:
        return parse_timestamp(column, profile)
    return F.col(column)


def typed_columns(spec: EntitySpec, profile: str = "full", overrides: dict[str, Column] | None = None) -> list[Column]:
    """All export columns of ``spec`` typed, in export order."""
    overrides = overrides or {}
    return [overrides.get(c, typed_value(spec, c, profile)).alias(c) for c in spec.names]
