import datetime as dt
import tempfile

from emporion.context import shared_root
from emporion.plans import loads
from emporion.plans.loads import continue_files, load_files, load_sessions, mark_first
from emporion.sources.store import TableStore
from emporion.specs import FEEDBACK, ORDERS, SESSIONS

ORDER_COLS = "order_id string, user_name string, order_status string, order_date string, " \
             "order_approved_date string, pickup_date string, delivered_date string, " \
             "estimated_time_delivery string, file_name string, line_no int, landed_at timestamp_ntz"


def _order(oid, file, line, day, status="delivered"):
    """A made-up order export row for these tests."""
    return (oid, "u1", status, "2017-10-02 10:56:33", "", "", "", "10/20/2017", file, line, dt.datetime(2017, 10, day))


def test_file_load_guard_dedup_and_rerun(spark):
    shared_root(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    raw = spark.createDataFrame([
        _order("O1", "order_a.csv", 1, 3), _order(" o1 ", "order_a.csv", 2, 3),  # same key twice in a run
        _order("O2", "order_a.csv", 3, 3),
        _order("O3", "order_a.csv", 1, 9),  # the same file name delivered again: skipped
        _order("O1", "order_b.csv", 1, 5),  # a new file: the key loads again with a new salt
    ], ORDER_COLS)
    result = load_files(raw, ORDERS, store)
    final = result.final.collect()
    assert sorted((r.order_id, r.event_id) for r in final) == [("O1", "order_a.csv"), ("O1", "order_b.csv"),
                                                               ("O2", "order_a.csv")]
    assert result.archive.count() == 1
    counts = {(r.file_name, r.landed_at.day): (r.skipped, r.promoted, r.archived) for r in result.counts.collect()}
    assert counts[("order_a.csv", 9)] == (True, 0, 0)
    assert counts[("order_a.csv", 3)] == (False, 2, 1)
    again = load_files(raw, ORDERS, store)
    assert again.final.count() == 3 and again.archive.count() == 1


def test_feedback_delivery_with_invalid_score_fails_whole(spark):
    shared_root(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    cols = ("feedback_id string, order_id string, feedback_score string, feedback_form_sent_date string, "
            "feedback_answer_date string, file_name string, line_no int, landed_at timestamp_ntz")
    # Made-up feedback exports: one delivery holds an invalid score.
    raw = spark.createDataFrame([
        (" F1 ", "o1", "5", "2018-01-18 00:00:00", "", "fb_a.csv", 1, dt.datetime(2018, 1, 19)),
        ("F2", "o2", "3.0", "", "", "fb_a.csv", 2, dt.datetime(2018, 1, 19)),
        ("F3", "o3", " 4 ", "", "", "fb_b.csv", 1, dt.datetime(2018, 1, 20)),
    ], cols)
    final = load_files(raw, FEEDBACK, store).final.collect()
    assert [(r.feedback_id, r.feedback_score) for r in final] == [("F3", 4)]


def test_session_load_keeps_one_copy(spark):
    shared_root(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    names = SESSIONS.names
    # A made-up session and a copy differing only in case, padding and '' for 0.0.
    base = ["1", "2.5", "0", "0.0", "3", "10.0", "0.01", "0.02", "0.0", "0.0", "Feb", "2", "2", "1", "1",
            "Returning_Visitor", "FALSE", "FALSE"]
    copy = list(base)
    copy[15] = " returning_visitor "
    copy[3] = ""
    schema = ", ".join(f"`{n}` string" for n in names) + ", file_name string, line_no int, landed_at timestamp_ntz"
    raw = spark.createDataFrame([
        (*base, "s1.csv", 1, dt.datetime(2018, 1, 1)),
        (*copy, "s1.csv", 2, dt.datetime(2018, 1, 1)),
        (*base, "s2.csv", 1, dt.datetime(2018, 1, 8)),
    ], schema)
    first = load_sessions(raw, store)
    assert first.final.count() == 1 and first.archive.count() == 2
    again = load_sessions(raw, store)
    assert again.final.count() == 1 and again.archive.count() == 2


def test_delivery_in_parts_loads_whole(spark):
    shared_root(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    lines = [_order("O1", "a.csv", 1, 3), _order("O2", "a.csv", 2, 3), _order(" o1 ", "a.csv", 3, 3), _order("O3", "a.csv", 4, 3)]
    for part in (lines[:1], lines[1:3], lines[3:], lines):  # the last call repeats everything
        result = load_files(spark.createDataFrame(part, ORDER_COLS), ORDERS, store)
    assert sorted(r.order_id for r in result.final.collect()) == ["O1", "O2", "O3"]
    assert [r.line_no for r in result.archive.collect()] == [3]


def test_large_deliveries_are_shuffled_once(spark):
    shared_root(spark)
    shuffles = {}

    class Watched(TableStore):
        def conform(self, df, name):
            shuffles[name] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
            return super().conform(df, name)

    store = Watched(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        for day in (3, 5):
            continue_files(spark.createDataFrame([_order("O1", f"{day}.csv", 1, day), _order("O2", f"{day}.csv", 2, day)], ORDER_COLS), ORDERS, store)
            # The rows themselves and the first line of each key; promoted rows are then appended where they are.
            assert shuffles["orders_staging"] <= 2 and shuffles["orders_final"] == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert store.read("orders_final").count() == 4


def test_rows_stay_in_place_while_few_keys_repeat(spark, monkeypatch):
    # Made-up keys: k0 is on a third of all rows, k1 twice, the others once.
    rows = spark.createDataFrame([("k0" if i % 3 == 0 else "k1" if i in (1, 2) else f"x{i}", -i) for i in range(300)], "key string, line int")
    expected = {("k0", -297), ("k1", -2)} | {(f"x{i}", -i) for i in range(4, 300) if i % 3}
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, moved in ((2, False), (1, True)):
            monkeypatch.setattr(loads, "LISTED_REPEATS", most)
            marked = mark_first(rows, "key", ["line"])
            assert ("SortMergeJoin" in marked._jdf.queryExecution().executedPlan().toString()) == moved
            got = marked.collect()
            assert len(got) == 300 and {(r.key, r.line) for r in got if r._first} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
