import datetime as dt

from pyspark.sql import functions as F

from emporion.context import shared_root
from emporion.operators.dedup import insert_ignore, promote_if_new
from emporion.operators.numbering import number_rows


def test_numbering_is_gap_free_for_any_partitioning(spark):
    shared_root(spark)
    rows = [(f"k{i % 37:03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, n int")
    expected = sorted(rows)
    for parts in (1, 3, 16):
        out = number_rows(df.repartition(7), [F.col("k"), F.col("n")], "id", partitions=parts)
        got = sorted((r.id, r.k, r.n) for r in out.collect())
        assert [g[0] for g in got] == list(range(1, 501))
        assert [(g[1], g[2]) for g in got] == expected


def _t(day):
    return dt.datetime(2018, 1, day)


def test_insert_ignore_reasons(spark):
    # Made-up staged keys: a repeat, a key already final, a NULL key part.
    staged = spark.createDataFrame([
        ("a.csv", 1, _t(2), "o1", 1), ("a.csv", 2, _t(2), "o1", 1), ("b.csv", 1, _t(3), "o1", 1),
        ("a.csv", 3, _t(2), "o2", 1), ("a.csv", 4, _t(2), "o3", None), ("a.csv", 5, _t(2), "o3", None),
        ("a.csv", 6, _t(2), "o4", 2),
    ], "file_name string, line_no int, landed_at timestamp_ntz, order_key string, order_item_id int")
    final = spark.createDataFrame([("o2", 1)], "order_key string, order_item_id int")
    promoted, archived = insert_ignore(staged, final, ["order_key", "order_item_id"])
    assert sorted((r.order_key, r.line_no) for r in promoted.collect()) == [("o1", 1), ("o4", 6)]
    got = sorted((r.order_key, r.line_no, r.reason) for r in archived.collect())
    assert got == [("o1", 2, "repeat_in_batch"), ("o2", 3, "in_final"),
                   ("o3", 4, "null_key"), ("o3", 5, "null_key")]


def test_promote_if_new_checks_key_and_content(spark):
    final = spark.createDataFrame([("o1", "h1")], "order_id string, h string")
    staged = spark.createDataFrame([
        ("s.csv", 1, _t(5), "o1", "h9"), ("s.csv", 2, _t(5), "o2", "h1"),
        ("s.csv", 3, _t(5), "o3", "h3"), ("s.csv", 4, _t(6), "o3", "h4"),
    ], "file_name string, line_no int, landed_at timestamp_ntz, order_id string, h string")
    out = promote_if_new(staged, final, "order_id", "h")
    assert [(r.order_id, r.line_no) for r in out.collect()] == [("o3", 3)]


def test_constraint_violations(spark):
    from emporion.operators.constraints import violations
    from emporion.specs import PAYMENTS

    # Made-up payment export lines: a repeated key, an empty key part and an over-long type.
    rows = [
        ("o1", "1", "credit_card", "p.csv", 1), ("o1", "1", "voucher", "p.csv", 2),
        ("", "1", "voucher", "p.csv", 3), ("o2", "1", "x" * 65, "p.csv", 4),
        ("o1", "1", "voucher", "q.csv", 1),
    ]
    df = spark.createDataFrame([(a, b, c, "3", "9.90", f, n, _t(1)) for a, b, c, f, n in rows],
                               "order_id string, payment_sequential string, payment_type string, "
                               "payment_installments string, payment_value string, file_name string, line_no int, "
                               "landed_at timestamp_ntz")
    got = sorted((r.file_name, r.line_no, r.rule, r.column_name) for r in violations(df, PAYMENTS).collect())
    assert got == [
        ("p.csv", 1, "duplicate_key", "order_id+payment_sequential"),
        ("p.csv", 2, "duplicate_key", "order_id+payment_sequential"),
        ("p.csv", 3, "null_key", "order_id+payment_sequential"),
        ("p.csv", 4, "too_long", "payment_type"),
    ]
