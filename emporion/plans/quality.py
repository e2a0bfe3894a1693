"""What a refreshed warehouse holds: key violations, and what changed between two versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.plans.warehouse import KEYS, TABLES
from emporion.sources.store import TableStore

# The dimension whose key each column of the fact refers to.
REFERENCES = {"orderid": "dim_orders", "productid": "dim_products", "userid": "dim_users",
              "sellerid": "dim_sellers", "paymentid": "dim_payments", "timekey": "dim_time"}


def orphans(fact: DataFrame, column: str, dimension: DataFrame, key: str) -> int:
    """Fact rows whose non-null value is missing from the dimension's key; values are counted before they are joined."""
    used = fact.where(F.col(column).isNotNull()).groupBy(column).count()
    known = dimension.select(F.col(key).alias("_known"))
    return used.join(known, F.col(column) == F.col("_known"), "left_anti").agg(F.sum("count")).first()[0] or 0


def warehouse_quality(store: TableStore) -> DataFrame:
    """One row per table and column of the stored warehouse, also without violations; stored as ``warehouse_quality``.

    ``nulls`` counts null values. For key columns, ``repeated`` counts the rows
    whose whole key, without nulls, occurs more than once. ``orphans`` counts fact
    rows whose value is missing from its dimension.
    """
    found = []
    for name in TABLES:
        table, keys = store.table(name), KEYS[name]
        sizes = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns]).first()
        times = table.dropna(subset=keys).groupBy(*keys).count().where("count > 1")
        repeated = times.agg(F.sum("count")).first()[0] or 0
        for column in table.columns:
            missing = None
            if name == "fact_sales" and column in REFERENCES:
                dimension = REFERENCES[column]
                missing = orphans(table, column, store.table(dimension), KEYS[dimension][0])
            is_key = column in keys
            found.append((name, column, sizes["_rows"], is_key, sizes["_rows"] - sizes[column], repeated if is_key else None, missing))
    report = store.spark.createDataFrame(
        found, "table_name string, column_name string, rows bigint, is_key boolean, nulls bigint, repeated bigint, orphans bigint")
    return store.write(report, "warehouse_quality")


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``rows`` of the new table, keys ``added``, ``removed``, and ``changed`` in any other column."""
    def sided(df: DataFrame, side: str) -> DataFrame:
        others = F.struct(*[F.col(c) for c in df.columns if c not in keys], F.lit(1).alias("_present"))
        return df.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], others.alias(side))

    same_key = reduce(lambda a, b: a & b, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    both = sided(old, "old").join(sided(new, "new"), same_key, "full")
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(after).alias("rows"), F.count_if(after & ~before).alias("added"), F.count_if(before & ~after).alias("removed"),
                    F.count_if(before & after & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))


def version_changes(store: TableStore) -> DataFrame:
    """For every published version and table, what changed since the version before; the first is compared with empty tables."""
    found, before = [], None
    for number in store.versions():
        version = store.version(number)
        for name in TABLES:
            table = version.table(name)
            old = before.table(name) if before else table.limit(0)
            found.append(table_changes(old, table, KEYS[name]).select(F.lit(number).alias("version"), F.lit(name).alias("table_name"), "*"))
        before = version
    return reduce(DataFrame.unionByName, found)
