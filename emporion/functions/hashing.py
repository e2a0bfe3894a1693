"""MD5 fingerprints of rows and business keys.

Three kinds are used by the loaders:

* content hash: every typed field in column-name order, NULL printed ``None``;
* salted key hash: normalised business keys plus the load time, so each load
  of a key gets a new digest;
* stable key hash: normalised values only, equal across runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType, TimestampNTZType, TimestampType

from emporion.functions.parse import strip_outer

SEPARATOR = "|"
# Load-time renderings appended to salted key hashes.
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_INTEGRAL = (IntegerType, LongType, ShortType, ByteType)
_FRACTIONAL = (DoubleType, FloatType)


def md5_of(parts: list[Column]) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|`` (parts must be non-NULL)."""
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def key_part(c: Column, data_type: DataType) -> Column:
    """A business-key value as hash text: NULL, '' and a typed zero give ''.

    Text is stripped and lower-cased; numbers are printed in decimal.
    """
    if isinstance(data_type, _INTEGRAL + _FRACTIONAL):
        return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.lower(strip_outer(F.coalesce(c.cast("string"), F.lit(""))))


def key_hash(parts: list[Column], load_time: Column | None = None, micros: bool = False) -> Column:
    """MD5 of normalised key parts, optionally salted with the load time."""
    salted = list(parts)
    if load_time is not None:
        salted.append(F.date_format(load_time, MICROS_FORMAT if micros else SECONDS_FORMAT))
    return md5_of(salted)


def content_text(c: Column, data_type: DataType) -> Column:
    """A typed value as content-hash text: NULL as ``None``, times to the second."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        rendered = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit("None"))


def content_hash(columns: list[tuple[Column, DataType]]) -> Column:
    """MD5 over typed fields, given in the order they are hashed."""
    return md5_of([content_text(c, t) for c, t in columns])
