import os
import tempfile

import pytest

from emporion.sources.file_drop import InvalidUtf8, scan_csv


def _drop(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_quoted_fields_empty_text_and_header_only(spark):
    folder = tempfile.mkdtemp(prefix="emporion-drop-")
    # Made-up dropped exports.
    _drop(folder, "order_a.csv", b'order_id,order_status,user_name\n"o1","said ""hi""\nthen left",\n"o2",,u2\n')
    _drop(folder, "order_b.csv", b"order_id,order_status,user_name\n")
    rows = sorted(scan_csv(spark, folder, ["order_id", "user_name", "order_status", "pickup_date"]).collect())
    assert [(r.order_id, r.user_name, r.order_status, r.pickup_date, r.file_name) for r in rows] == [
        ("o1", "", 'said "hi"\nthen left', None, "order_a.csv"),
        ("o2", "u2", "", None, "order_a.csv"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_columns_are_matched_by_each_files_header(spark, multi_line):
    folder = tempfile.mkdtemp(prefix="emporion-drop-")
    # Made-up exports whose columns differ in order and number.
    _drop(folder, "order a.csv", b"order_id,user_name\no1,u1\n")
    _drop(folder, "order_b.csv", b'"user_name","note","order_id"\r\nu2,x,o2\r\nu3\r\n')
    _drop(folder, "order_c.csv", b"order_id\no4\n")
    rows = scan_csv(spark, folder, ["order_id", "user_name"], multi_line=multi_line).collect()
    assert sorted((r.file_name[-5], r.order_id, r.user_name) for r in rows) == [
        ("a", "o1", "u1"), ("b", "", "u3"), ("b", "o2", "u2"), ("c", "o4", None)]


def test_invalid_utf8_strict_or_repaired(spark):
    folder = tempfile.mkdtemp(prefix="emporion-drop-")
    # Made-up export with an invalid byte sequence in a city name.
    _drop(folder, "user_a.csv", b"user_name,customer_city\nu1,v\xe1ren\n")
    with pytest.raises(InvalidUtf8):
        scan_csv(spark, folder, ["user_name", "customer_city"], utf8="strict")
    row = scan_csv(spark, folder, ["user_name", "customer_city"], utf8="replace").first()
    assert row.user_name == "u1" and "�" in row.customer_city
