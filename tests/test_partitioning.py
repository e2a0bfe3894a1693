"""Results do not depend on how many shuffle partitions the session uses."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from emporion import jobs
from emporion.plans.loads import load_files
from emporion.sources.landing import read_table
from emporion.sources.store import TableStore
from emporion.specs import ORDER_ITEMS


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=3, deadline=None)
@given(st.sampled_from([1, 3, 7, 16]))
def test_reports_and_ids_ignore_partition_count(spark, data_dir, partitions):
    base = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    expected = {name: _rows(getattr(jobs, name)(spark, base))
                for name in ("v_routes_delay", "payment_mapping", "ml_stratified_split")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        for name, rows in expected.items():
            assert _rows(getattr(jobs, name)(spark, base)) == rows, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_file_load_ignores_partition_count(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, base, "order_lines")
    results = []
    for partitions in ("2", "9"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        store = TableStore(spark, tempfile.mkdtemp(prefix="emporion-test-"))
        results.append(_rows(load_files(raw.repartition(int(partitions)), ORDER_ITEMS, store).final))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
