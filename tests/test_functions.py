import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType

from emporion.functions.hashing import content_hash, key_hash, key_part
from emporion.functions.parse import parse_double, parse_int, parse_timestamp, strict_int_error, strip_outer


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_timestamp_profiles(spark):
    values = ["10/2/2017 9:05", "01/02/2017", "2017-10-02 10:56:33", " 1/2/2017 ", "2017-10-02",
              "2/30/2017", "10/2/17", "10/2/2017 10:56:33", "None", "", None, "0000-00-00 00:00:00"]
    got = {p: _one(spark, values, lambda c, p=p: parse_timestamp(c, p)) for p in ("us", "iso_us", "iso_us_trim", "full")}
    oct2 = dt.datetime(2017, 10, 2, 9, 5)
    jan2 = dt.datetime(2017, 1, 2)
    iso = dt.datetime(2017, 10, 2, 10, 56, 33)
    assert got["us"][:5] == [oct2, jan2, None, None, None]
    assert got["iso_us"][:5] == [oct2, jan2, iso, None, None]
    assert got["iso_us_trim"][:5] == [oct2, jan2, iso, jan2, None]
    assert got["full"][:5] == [oct2, jan2, iso, jan2, dt.datetime(2017, 10, 2)]
    for p in got:
        assert got[p][5:] == [None] * 7


def test_int_and_double(spark):
    ints = _one(spark, ["3", "+3", "3.0", "x", "", " 7 ", "99999999999", None], parse_int)
    assert ints == [3, 3, None, None, None, 7, None, None]
    errors = _one(spark, ["3", "3.0", "x", "", None], strict_int_error)
    assert errors == [False, True, True, False, False]
    doubles = _one(spark, ["1.5", "1e2", "", "12,90", "1d", "0.5f", "n/a", "-inf", ".5"], parse_double)
    assert doubles[:2] == [1.5, 100.0] and doubles[2:7] == [None] * 5
    assert doubles[7] == float("-inf") and doubles[8] == 0.5


def test_strip_outer_is_idempotent(spark):
    # Made-up key text with tabs, newlines and Unicode spaces around it.
    values = [" 3F2A ", "\t\nab　", " x y ", None]
    once = _one(spark, values, strip_outer)
    assert once == ["3F2A", "ab", "x y", None]
    assert _one(spark, once, strip_outer) == once


def test_strip_outer_takes_every_space_without_a_regular_expression(spark):
    # Made-up text with each character that Python strips on both sides, and inside.
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    values = [f"{s}{s}a{s}b{s}" for s in spaces] + ["".join(spaces), "\u200bx\u200b", "\x00x", ""]
    assert _one(spark, values, strip_outer) == [v.strip() for v in values]
    assert "regexp" not in str(strip_outer("s"))


def test_hash_vectors(spark):
    load = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("O1", 1, load), ("O1", 0, load)], "k string, n int, t timestamp_ntz")
    salted = [r[0] for r in df.select(key_hash([key_part(F.col("k"), StringType()), key_part(F.col("n"), IntegerType())],
                                                F.col("t"))).collect()]
    assert salted == ["c2fd31ea811b927893760b5f495733b8", "1f1b41a9b0b1080b94080afdf944be57"]
    fb = spark.createDataFrame([("f1", "o1", load)], "f string, o string, t timestamp_ntz")
    micro = fb.select(key_hash([key_part(F.col("f"), StringType()), key_part(F.col("o"), StringType())],
                               F.col("t"), micros=True)).first()[0]
    assert micro == "b513984c30d8e0402127cd3390a717cf"
    stable = spark.createDataFrame([(" F1 ", "O1")], "a string, b string").select(
        key_hash([key_part(F.col("a"), StringType()), key_part(F.col("b"), StringType())])).first()[0]
    assert stable == "2df08e30b1ca545f40bf6819450c04e8"
    content = spark.createDataFrame([(None, dt.datetime(2018, 1, 18), "f1", 5, "o1")],
                                    "a timestamp_ntz, s timestamp_ntz, f string, n int, o string")
    digest = content.select(content_hash([
        (F.col("a"), TimestampNTZType()), (F.col("s"), TimestampNTZType()), (F.col("f"), StringType()),
        (F.col("n"), IntegerType()), (F.col("o"), StringType())])).first()[0]
    assert digest == "453f1a2dcd2c270cec632ced3e6a0d33"
