import datetime as dt
import json
import os
import tempfile

from emporion.context import shared_root
from emporion.plans.api_direct import decide_batches, load_direct
from emporion.plans.loads import load_files
from emporion.sources.store import TableStore
from emporion.specs import ORDERS
from emporion.streaming.jobs import stream_file_loads


def test_batches_decided_as_in_sequence(spark):
    shared_root(spark)
    # Made-up (batch, key) pairs: 2 repeats a key inside itself; 3 clashes with 1;
    # 4 clashes only with the rejected 2 and with 3, which is rejected too, so it loads.
    pairs = spark.createDataFrame([
        (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "a"), (3, "d"), (4, "c"), (4, "d"), (5, "b"),
    ], "batch long, key string")
    preloaded = spark.createDataFrame([("z",)], "key string")
    got = {r.batch: r.accepted for r in decide_batches(pairs, preloaded).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False}


def test_direct_load_counts_per_endpoint(spark):
    shared_root(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
    t = dt.datetime(2018, 3, 1)
    # Made-up REST responses of the sellers endpoint.
    bodies = [
        (1, "/sellers/", t, 200, json.dumps([{"seller_id": "s1", "seller_zip_code": "01234"}, {"seller_id": "s2"}])),
        (2, "/sellers/", t + dt.timedelta(days=1), 200, json.dumps([{"seller_id": "s2"}])),
        (3, "/sellers/", t + dt.timedelta(days=2), 500, "<html>error</html>"),
        (4, "/sellers/", t + dt.timedelta(days=3), 200, ""),
        (5, "/sellers/", t + dt.timedelta(days=4), 200, json.dumps([{"seller_id": "s3"}, {"seller_id": "s3"}])),
    ]
    responses = spark.createDataFrame(bodies, "response_id long, endpoint string, fetched_at timestamp_ntz, "
                                              "http_status int, body string")
    rows = {r.endpoint: r for r in load_direct(spark, responses, store).collect()}
    sellers = rows["/sellers/"]
    assert (sellers.responses, sellers.batches_loaded, sellers.batches_rejected, sellers.records_loaded) == (5, 1, 2, 2)
    assert sorted(r.seller_id for r in store.read("sellers_direct_final").collect()) == ["s1", "s2"]


def test_stream_resumes_without_loading_twice(spark):
    shared_root(spark)
    root = tempfile.mkdtemp(prefix="emporion-test-")
    cols = ("order_id string, user_name string, order_status string, order_date string, order_approved_date string, "
            "pickup_date string, delivered_date string, estimated_time_delivery string, file_name string, "
            "line_no int, landed_at timestamp_ntz")

    def order(oid, file, line, day):
        # A made-up order export row.
        return (oid, "u", "delivered", "2017-10-02 10:56:33", "", "", "", "", file, line, dt.datetime(2017, 10, day))

    first = [order("o1", "order_a.csv", 1, 2), order("o2", "order_a.csv", 2, 2), order("o1", "order_b.csv", 1, 3)]
    second = [order("o3", "order_c.csv", 1, 4), order("o9", "order_a.csv", 1, 6)]
    landing = os.path.join(root, "landing")
    schema = spark.createDataFrame([], cols).schema
    spark.createDataFrame(first, cols).coalesce(1).write.mode("append").parquet(landing)
    streamed = TableStore(spark, os.path.join(root, "streamed"))
    stream_file_loads(spark, landing, schema, ORDERS, streamed)
    spark.createDataFrame(second, cols).coalesce(1).write.mode("append").parquet(landing)
    final = stream_file_loads(spark, landing, schema, ORDERS, streamed)
    batch = load_files(spark.createDataFrame(first + second, cols), ORDERS,
                       TableStore(spark, os.path.join(root, "batch"))).final
    def key(r):
        return (r.md5_hash, r.event_id)

    assert sorted(map(key, final.collect())) == sorted(map(key, batch.collect()))
    assert final.count() == 4
