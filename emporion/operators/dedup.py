"""Duplicate detection and promotion rules of the staged loads.

All rules are joins and per-key windows limited to the first one or two rows,
which Spark cuts per partition before shuffling (``WindowGroupLimit``), so a
key or hash repeated in a third of all rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANDING_ORDER = ["landed_at", "line_no", "file_name"]


def mark_first_in_delivery(df: DataFrame, hash_col: str) -> DataFrame:
    """Flag the lowest line of every (delivery, hash) group and count the group.

    Group sizes are aggregated map-side and joined back on the group key;
    AQE splits a hot group's partition on the join.
    """
    group = ["file_name", "landed_at", hash_col]
    sizes = df.groupBy(*group).agg(
        F.min("line_no").alias("_first_line"), F.count(F.lit(1)).alias("copies_in_delivery"))
    return (df.join(sizes, group)
            .withColumn("is_first", F.col("line_no") == F.col("_first_line"))
            .drop("_first_line"))


def split_against_loaded(batch: DataFrame, loaded: DataFrame, hash_col: str) -> DataFrame:
    """Add ``disposition``: 'duplicate' when the hash already exists in ``loaded``."""
    known = loaded.select(F.col(hash_col).alias("_known")).distinct()
    return (batch.join(known, batch[hash_col] == known["_known"], "left")
            .withColumn("disposition", F.when(F.col("_known").isNotNull(), "duplicate").otherwise("new"))
            .drop("_known"))


def promote_if_new(staged: DataFrame, final: DataFrame, key: str, content: str) -> DataFrame:
    """Staged rows whose key *and* content hash are both absent from ``final``.

    A correlated ``NOT EXISTS (key = key OR hash = hash)`` would plan a
    nested-loop join; two equi anti joins give the same rows with hash joins.
    Among promoted rows only the earliest per key is kept.
    """
    fresh = (staged
             .join(final.select(F.col(key).alias("_k")).distinct(), F.col(key) == F.col("_k"), "left_anti")
             .join(final.select(F.col(content).alias("_h")).distinct(), F.col(content) == F.col("_h"), "left_anti"))
    w = Window.partitionBy(key).orderBy(*LANDING_ORDER)
    return fresh.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def insert_ignore(staged: DataFrame, final_keys: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split staged rows by ``INSERT IGNORE`` semantics on ``keys``.

    Returns (promoted, archived). A row is promoted when its key is in no
    final row and it is the earliest staged row of its key; rows with a NULL
    key part are never promoted. The archive keeps one row per rejected key
    (the earliest rejected), with a ``reason``; NULL-key rows are archived
    each on their own.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    nulls = staged.filter(has_null)
    keyed = staged.filter(~has_null)
    in_final = final_keys.select(*keys).distinct().withColumn("_in_final", F.lit(True))
    w = Window.partitionBy(*keys).orderBy(*LANDING_ORDER)
    firsts = (keyed.withColumn("_rank", F.row_number().over(w)).filter("_rank <= 2")
              .join(in_final, keys, "left")
              .withColumn("_in_final", F.coalesce(F.col("_in_final"), F.lit(False))))
    promoted = firsts.filter((F.col("_rank") == 1) & ~F.col("_in_final")).drop("_rank", "_in_final")
    archived_keyed = firsts.filter(
        (F.col("_in_final") & (F.col("_rank") == 1)) | (~F.col("_in_final") & (F.col("_rank") == 2))
    ).withColumn("reason", F.when(F.col("_in_final"), "in_final").otherwise("repeat_in_batch")).drop("_rank", "_in_final")
    archived = archived_keyed.unionByName(nulls.withColumn("reason", F.lit("null_key")))
    return promoted, archived
