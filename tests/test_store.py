"""Lasting tables: declared columns, versions, parts, and file loads continued over many runs. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporion.plans import loads, quality, tables
from emporion.plans.warehouse import KEYS, TABLES
from emporion.sources.store import SchemaMismatch, TableStore, UnknownTable, range_parts, read_parts
from emporion.specs import FEEDBACK

LANDED = ", file_name string, line_no int, landed_at timestamp_ntz"


def test_declared_tables_keep_their_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.range(3).write.parquet(store.path("older"))
    assert store.create("sales", "id long, price decimal(10,2)") and not store.create("sales", "other int")
    assert not store.create("older", "id long, more string") and store.table("older").count() == 3
    assert store.table("sales").count() == 0 and store.tables() == ["older", "sales"]
    with pytest.raises(SchemaMismatch):
        store.append(spark.range(1), "sales")
    store.append(spark.sql("SELECT cast(1 AS decimal(10,2)) AS price, 5L AS id"), "sales")
    assert store.table("sales").dtypes == [("id", "bigint"), ("price", "decimal(10,2)")] and store.table("sales").first().id == 5
    with pytest.raises(UnknownTable, match="older, sales"):
        store.table("sale")


def test_all_tables_are_declared_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert len(tables.create_tables(store)) == 32 and tables.create_tables(store) == []
    assert all(r.rows == 0 for r in tables.describe_tables(store).collect())


def test_readers_turn_to_a_version_when_it_is_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 2, 3):
        version = store.new_version()
        for name in TABLES:
            rows = spark.range(n).select(*[F.col("id").alias(k) for k in KEYS[name]]).selectExpr("*", f"{n if n < 3 else 2} AS other")
            version.write(rows, name)
        assert store.read("dim_users") is None if n == 1 else store.table("dim_users").count() == n - 1
        store.publish(version)
        assert store.table("dim_users").count() == n
    store.new_version().write(spark.range(9), "dim_users")  # a refresh that stopped midway
    assert store.table("dim_users").count() == 3 and store.version(1).table("dim_users").count() == 1
    changes = {(r.version, r.table_name): (r.rows, r.added, r.removed, r.changed) for r in quality.version_changes(store).collect()}
    assert len(changes) == 3 * len(TABLES)
    assert [changes[n, "fact_sales"] for n in (1, 2, 3)] == [(1, 1, 0, 0), (2, 1, 0, 1), (3, 1, 0, 0)]


def test_quality_counts_violations(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    values = "(1L, 1L), (1L, 1L), (null, 2L), (null, 2L), (7L, null)"
    for name in TABLES:
        first, *more = KEYS[name]
        store.write(spark.sql(f"SELECT a AS {first}, b AS {more[0] if more else 'other'} FROM VALUES {values} AS t(a, b)"), name)
    store.write(store.table("dim_orders").where("orderid = 1"), "dim_copy")
    store.write(store.table("dim_copy"), "dim_orders")
    got = {(r.table_name, r.column_name): (r.rows, r.is_key, r.nulls, r.repeated, r.orphans) for r in quality.warehouse_quality(store).collect()}
    assert got["fact_sales", "orderid"] == (5, True, 2, 2, 1) and got["fact_sales", "orderitemid"] == (5, True, 1, 2, None)
    assert got["dim_users", "userid"] == (5, True, 2, 2, None) and got["dim_users", "other"] == (5, False, 1, None, None)
    assert store.table("warehouse_quality").count() == len(got)


def test_parts_take_every_row_once(spark):
    rows = spark.sql("SELECT * FROM VALUES (-5), (0), (9), (10), (99), (100), (5000), (null) AS t(x)")
    assert sorted((r.x is None, r.x, r.part) for r in read_parts(rows, "x", 0, 100, 10).collect())[:7] == [
        (False, -5, 0), (False, 0, 0), (False, 9, 0), (False, 10, 1), (False, 99, 9), (False, 100, 9), (False, 5000, 9)]
    for parts in (1, 2, 10):
        assert sum(rows.where(c).count() for c in range_parts("x", 0, 100, parts)) == 8


def feedback(spark):
    """Deliveries of several days: b.csv fails at first, a.csv is delivered again, one file repeats a key."""
    rows = [("f1", "5", "a.csv", 1, 1), ("F1 ", "5", "a.csv", 2, 1), ("f2", "1", "a.csv", 3, 1), ("f3", "x", "b.csv", 1, 1),
            ("f3", "4", "b.csv", 1, 2), ("f4", "4", "a.csv", 1, 3), ("f5", "?", "c.csv", 1, 3), ("f1", "2", "d.csv", 1, 3)]
    return spark.createDataFrame([(f, "o1", s, None, None, file, line, dt.datetime(2018, 1, day)) for f, s, file, line, day in rows],
                                 ", ".join(f"{c} string" for c in FEEDBACK.names) + LANDED)


def contents(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))
