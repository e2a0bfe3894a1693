"""Finding equal texts with counting quotient filters.

A fingerprint's high bits (quotient) choose a run, its low bits (remainder) are
kept there in order with a count, so the filter holds every fingerprint in
full. Each partition builds its own filter; filters merge without loss, run by
run, by sorting remainders. Only texts whose fingerprint counts above one are
looked at again and compared byte by byte; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written

REMAINDER_BITS = 44
BLANKS = r"[\x20\x09-\x0D]+"


class QuotientFilter(NamedTuple):
    """Sorted runs of remainders with counts; ``starts[i]`` is where run ``quotients[i]`` begins."""

    quotients: np.ndarray
    starts: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Count 64-bit fingerprints; ``counts`` are those of entries already counted."""
        values = fingerprints.astype(np.uint64)
        order = np.argsort(values, kind="stable")
        values = values[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
        weights = np.ones(len(values), np.int64) if counts is None else counts[order]
        totals = np.add.reduceat(weights, first) if len(first) else np.zeros(0, np.int64)
        quotients, starts = np.unique(values[first] >> np.uint64(REMAINDER_BITS), return_index=True)
        return cls(quotients, starts, values[first] & np.uint64((1 << REMAINDER_BITS) - 1), totals)

    def fingerprints(self) -> np.ndarray:
        runs = np.diff(self.starts, append=len(self.remainders))
        return np.repeat(self.quotients, runs) << np.uint64(REMAINDER_BITS) | self.remainders

    def merge(self, *others: QuotientFilter) -> QuotientFilter:
        """One filter that counts what all of them counted."""
        every = (self, *others)
        return self.build(np.concatenate([f.fingerprints() for f in every]), np.concatenate([f.counts for f in every]))

    def count(self, fingerprint: int) -> int:
        """How often a fingerprint was added."""
        run = np.searchsorted(self.quotients, np.uint64(fingerprint >> REMAINDER_BITS))
        if run == len(self.quotients) or int(self.quotients[run]) != fingerprint >> REMAINDER_BITS:
            return 0
        low, high = self.starts[run], self.starts[run + 1] if run + 1 < len(self.starts) else len(self.remainders)
        rest = fingerprint & (1 << REMAINDER_BITS) - 1
        at = low + np.searchsorted(self.remainders[low:high], np.uint64(rest))
        return int(self.counts[at]) if at < high and int(self.remainders[at]) == rest else 0


def repeated_fingerprints(fingerprints: DataFrame, segments: int) -> DataFrame:
    """Fingerprints (column ``fingerprint``) counted more than once.

    Each partition's filter is cut into ``segments`` ranges of quotients, and
    the filters of one range merge in one task. A value that fills a partition
    reaches the merge as a single entry.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = QuotientFilter.build(np.zeros(0, np.uint64))
        for batch in batches:
            merged = merged.merge(QuotientFilter.build(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
        values = merged.fingerprints()
        edges = np.searchsorted(merged.quotients, np.arange(segments + 1, dtype=np.uint64) * np.uint64((1 << 64 - REMAINDER_BITS) // segments + 1))
        edges = np.append(merged.starts, len(values))[edges]
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array([i for i, _, _ in rows], pa.int32()),
            "entries": pa.array([values[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "counts": pa.array([merged.counts[a:b].tobytes() for _, a, b in rows], pa.binary()),
        })

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task may hold several ranges; their fingerprints never meet, so one filter serves all.
        merged = QuotientFilter.build(np.zeros(0, np.uint64))
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            merged = merged.merge(QuotientFilter.build(values, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)))
        yield pa.RecordBatch.from_pydict({"fingerprint": pa.array(merged.fingerprints()[merged.counts > 1].view(np.int64))})

    parts = fingerprints.mapInArrow(cut, "segment int, entries binary, counts binary")
    return parts.repartition(segments, "segment").mapInArrow(join, "fingerprint long")


def normalised(text: str) -> Column:
    """The text with every run of white space as one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def exact_groups(docs: DataFrame, folder: str, key: str, text: str) -> DataFrame:
    """Assign every row to its group of equal texts; one row out per row in.

    Returns ``key``, ``keep_id`` (the smallest key of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. Rows that repeat the
    smallest key are all kept; a null key is smallest only among nulls. Null
    texts equal empty ones.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key), normalised(text).alias("_text")).withColumn("_fingerprint", F.xxhash64("_text"))
    marks = written(texts.select(key, "_fingerprint", F.sha2("_text", 256).alias("text_sha256")), folder, "marks")
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated = written(repeated_fingerprints(marks.select("_fingerprint"), segments), folder, "repeated")
    # Grouping by the text itself compares bytes; equal texts meet as one row per task.
    groups = (
        texts.join(repeated, F.col("_fingerprint") == F.col("fingerprint"), "left_semi")
        .groupBy("_text").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("_size"))
        .where("_size > 1")
        .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "_size")
    )
    groups = written(groups, folder, "groups")
    return marks.join(groups, "text_sha256", "left").select(
        key,
        F.when(F.col("_size").isNull(), F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("_size").isNull(), True).otherwise(F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_groups(read_table(spark, folder, "documents"), new_folder(spark, "exact_dedup"), "doc_id", "text")
