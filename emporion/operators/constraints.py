"""Declared constraints checked on data instead of enforced by a database.

Returns the violating rows rather than failing on the first one, so a whole
delivery can be inspected. Checks are per delivery (file_name, landed_at).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.specs import LANDING_COLUMNS, EntitySpec

VIOLATION_COLUMNS = ["table_name", "file_name", "line_no", "landed_at", "rule", "column_name"]


def violations(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows breaking the primary key (NULL/'' or repeated in the delivery) or a length limit.

    Keys are compared as given, and NULL equals NULL, so a repeated key with an
    empty part breaks both key rules.
    """
    keys = list(spec.primary_key)
    key_label = "+".join(keys)
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() | (F.col(k) == "") for k in keys])
    base = raw.select(*LANDING_COLUMNS, *set(keys) | set(spec.max_lengths))

    null_key = base.filter(missing).select(*LANDING_COLUMNS, F.lit("null_key").alias("rule"),
                                           F.lit(key_label).alias("column_name"))

    group = ["file_name", "landed_at", *keys]
    repeated = (base.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                .select(*[F.col(c).alias(f"_{c}") for c in group]))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    duplicate_key = base.join(repeated, same, "left_semi").select(
        *LANDING_COLUMNS, F.lit("duplicate_key").alias("rule"), F.lit(key_label).alias("column_name"))

    too_long = base.select(*LANDING_COLUMNS, F.explode(F.array(*[
        F.when(F.char_length(c) > limit, F.lit(c)) for c, limit in spec.max_lengths.items()
    ])).alias("column_name")).filter(F.col("column_name").isNotNull()).select(
        *LANDING_COLUMNS, F.lit("too_long").alias("rule"), "column_name")

    return (null_key.unionByName(duplicate_key).unionByName(too_long)
            .select(F.lit(spec.landing).alias("table_name"), *VIOLATION_COLUMNS[1:]))
