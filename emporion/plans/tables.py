"""The typed tables that loads and the warehouse refresh fill, declared before the first load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporion.plans.loads import landing_schema, load_schemas, session_schemas
from emporion.plans.warehouse import TABLES, Sources, Warehouse
from emporion.sources.store import TableStore
from emporion.specs import COMMERCE

SESSIONS_TABLE = "dim_online_shoppers_intention"  # what users call the final session table


def warehouse_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The columns of the eight warehouse tables, taken from their plans over empty sources."""
    empty = {s.name: spark.createDataFrame([], landing_schema(s)) for s in COMMERCE}
    return {name: df.schema for name, df in Warehouse.plan(Sources(**empty)).tables().items()}


def create_tables(store: TableStore) -> list[str]:
    """Declare staging, final and archive tables of the eight entities and the warehouse; returns the names of new ones."""
    schemas = session_schemas(store.spark) | warehouse_schemas(store.spark)
    for spec in COMMERCE:
        schemas |= load_schemas(store.spark, spec)
    return [name for name, schema in schemas.items() if store.create(name, schema)]


def describe_tables(store: TableStore) -> DataFrame:
    """Each column of the final and warehouse tables: its place, type and the rows of its table."""
    stored = {s.name: f"{s.name}_final" for s in COMMERCE} | {SESSIONS_TABLE: "sessions_final"} | {t: t for t in TABLES}
    rows = []
    for shown, name in stored.items():
        table = store.table(name)
        count = table.count()
        rows += [(shown, column, place, kind, count) for place, (column, kind) in enumerate(table.dtypes, 1)]
    return store.spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, rows bigint")


def part_summary(parts: DataFrame, column: str, count: int) -> DataFrame:
    """Rows, smallest and largest value of each of ``count`` parts, also of empty ones."""
    found = parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("min_value"), F.max(column).alias("max_value"))
    every = parts.sparkSession.range(count).select(F.col("id").cast("int").alias("part"))
    return every.join(found, "part", "left").select("part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "min_value", "max_value")
