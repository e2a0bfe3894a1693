"""Visitor sessions: typing, the stable session fingerprint and distinct sessions.

A session export row carries 18 columns. Two rows are the same session when
all 18 typed values agree after normalising each to text: NULL, '', 0 and
0.0 become '', text is stripped and lower-cased. The fingerprint is an MD5 of
those normalised values, so it is equal for copies across deliveries and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.functions.hashing import md5_of
from emporion.functions.parse import strip_outer
from emporion.operators.current import first_per_key
from emporion.sources.landing import read_landing, typed_columns
from emporion.specs import DOUBLE, INT, LANDING_COLUMNS, SESSIONS, TEXT

SESSION_COLUMNS = SESSIONS.names
NUMERIC = [c for c, k in SESSIONS.columns if k in (INT, DOUBLE) and c not in
           ("OperatingSystems", "Browser", "Region", "TrafficType")]
CATEGORICAL = ["Month", "OperatingSystems", "Browser", "Region", "TrafficType", "VisitorType", "Weekend"]
LABEL = "Revenue"
# The measures kept for modelling once ProductRelated and ExitRates are dropped.
RETAINED = [c for c in NUMERIC if c not in ("ProductRelated", "ExitRates")]


def typed_sessions(raw: DataFrame) -> DataFrame:
    """Landing columns plus the 18 session columns typed (ints, doubles, text)."""
    return raw.select(*LANDING_COLUMNS, *typed_columns(SESSIONS))


def normalized_text(c: str) -> Column:
    """A typed session value as comparison text."""
    kind = SESSIONS.kind(c)
    if kind == TEXT:
        plain = F.lower(strip_outer(F.coalesce(F.col(c), F.lit(""))))
        # Escaped, so that the separator of the hashed text cannot come from a value.
        return F.replace(F.replace(plain, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit("")).otherwise(F.col(c).cast("string"))


def session_hash() -> Column:
    """Stable MD5 of the 18 normalised values in export order."""
    return md5_of([normalized_text(c) for c in SESSION_COLUMNS])


def hashed_sessions(raw: DataFrame) -> DataFrame:
    return typed_sessions(raw).withColumn("md5_hash", session_hash())


def distinct_sessions(raw: DataFrame) -> DataFrame:
    """One row per distinct session: its earliest copy by landed_at, then line.

    Copies of one session may be a large share of all rows; the first-row
    window is cut per input partition before the shuffle.
    """
    return first_per_key(
        hashed_sessions(raw), ["md5_hash"],
        [F.col("landed_at"), F.col("line_no"), F.col("file_name")],
    )


def read_sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_landing(spark, base, SESSIONS)


def label_of(revenue: Column) -> Column:
    """1 for 'true', 0 for 'false' (any case and padding), else NULL."""
    t = F.lower(strip_outer(revenue))
    return F.when(t == "true", 1).when(t == "false", 0).cast("int")
