"""Shuffling a table into training shards of equal row counts.

Two passes, as for data that fits no single memory: seeded hashes scatter the
rows uniformly into buckets of a size one task can hold, then each bucket is
permuted by a Fisher-Yates shuffle. The buckets laid end to end form one
random order of all rows, which is cut into shards whose row counts differ by
one at most. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written

BUCKET_BYTES = 32 << 20


def permutations(rows: DataFrame, bucket: Column, seed: int) -> DataFrame:
    """Per bucket: its first place in the global order and a random order of its rows.

    ``shuffle`` is Spark's Fisher-Yates shuffle of an array. Only the number of
    rows per bucket crosses the cluster.
    """
    counts = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_bucket",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_begin"),
        F.shuffle(F.sequence(F.lit(0), (F.col("rows") - 1).cast("int")), F.lit(seed)).alias("_order"),
    )


def write_shards(
    rows: DataFrame, folder: str, shards: int, key: str, text: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``rows`` as ``shards`` shuffled shards below ``folder`` and return them as read back.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard);
    an input column of either name is replaced. ``key`` should be nearly unique:
    rows with equal keys share a bucket, and null keys count as equal. Equal
    rows keep their number. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    total, volume = rows.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = 1 + (volume or 0) // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    # Written once, so that a task run again after a loss sees the same permutation.
    order = written(permutations(rows, bucket, seed), folder, "permutations")
    within = Window.partitionBy("_bucket").orderBy(F.col(key), F.xxhash64(text))
    placed = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(within))
        .join(order, "_bucket")
        .withColumn("_place", F.col("_begin") + F.get("_order", F.col("_rank") - 1))
        .withColumn("shard", F.expr(f"int((_place * {shards}) div {max(total, 1)}L)"))
        # Shard s holds the places from s * total / shards, rounded up.
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_bucket", "_rank", "_begin", "_order", "_place")
    )
    path = f"{folder}/shards"
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards; one row per document, read from the shards.

    ``size`` is the text's UTF-8 bytes plus one (null: 1), ``text_crc32`` its
    unsigned checksum, ``law`` names what the shards keep equal: their rows.
    """
    docs = read_table(spark, folder, "documents")
    shards = write_shards(docs, new_folder(spark, "sharding"), 16, "doc_id", "text")
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
