"""Gap-free global row numbers without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition runs in one task. The
numbering here range-partitions the rows instead, freezes that partitioning
with a reliable checkpoint (so re-evaluation cannot resample the ranges),
counts rows per partition, turns the counts into offsets and adds each row's
position inside its sorted partition. Only one count per partition reaches a
window, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def number_rows(df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n in ``order``, which must be a total order.

    Requires a checkpoint directory on the SparkContext (see
    ``emporion.context.shared_root``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    placed = frozen.withColumns({
        "_part": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id(),
    }).withColumn("_pos", F.col("_pos") - F.col("_part").cast("long") * F.lit(_PARTITION_SHIFT))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    # One offset per partition: a bounded table, safe to broadcast.
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def running_totals(df: DataFrame, group: str, order: str, sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Add the sums of columns over all rows of the same ``group`` up to and including the row, by ascending ``order``.

    ``sums`` maps new columns to the columns they add up. (group, order) must be
    unique and without NULLs. Rows are ranged over tasks as in ``number_rows``, so
    one group may hold most of them. Requires a checkpoint directory.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(group, "_part").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
        .select(group, "_part", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums])
    )
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per group and partition: a bounded table, as groups are few.
    return (
        placed.join(F.broadcast(offsets), [group, "_part"])
        .withColumns({new: F.sum(c).over(inside) + F.col(f"_{new}") for new, c in sums.items()})
        .drop("_part", *[f"_{new}" for new in sums])
    )
