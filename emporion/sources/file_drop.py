"""Dropped CSV files in a landing folder on any Hadoop-compatible file system.

Files are parsed with quoting that keeps doubled quotes and embedded line
breaks inside one field, columns are matched by header name, and each row
carries its file's base name. UTF-8 is either validated (a file with an
invalid byte sequence stops the load) or repaired (invalid bytes become
U+FFFD).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.context import run_folder


class InvalidUtf8(ValueError):
    """A dropped file is not valid UTF-8."""


def invalid_utf8_files(spark: SparkSession, path: str) -> DataFrame:
    """Base names of files holding a line that is not valid UTF-8."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")
    return lines.filter(~F.is_valid_utf8("value")).select("file_name").distinct()


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file: ``file_path`` and ``header``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("place"))
    return (lines.filter("start = 0").groupBy("file_path")
            .agg(F.regexp_replace(F.min_by("value", "place"), "^\ufeff", "").alias("header")))


def scan_csv(spark: SparkSession, path: str, columns: list[str], utf8: str = "strict", multi_line: bool = True) -> DataFrame:
    """Rows of every CSV under ``path`` as text columns ``columns`` plus ``file_name``.

    Each file's own header says where its columns are, so files may order them
    differently. An empty field stays '' (also at the end of a line, and for
    fields a short line leaves out); a column missing from a file's header is
    NULL. Without ``multi_line`` no field may hold a line break, and Spark splits
    large files among tasks.
    """
    if utf8 not in ("strict", "replace"):
        raise ValueError("utf8 must be 'strict' or 'replace'")
    if utf8 == "strict":
        bad = [r.file_name for r in invalid_utf8_files(spark, path).limit(20).collect()]
        if bad:
            raise InvalidUtf8(f"not valid UTF-8: {bad}")
    # Written, so that the planner knows the size of this list of files.
    listed = f"{run_folder(spark, 'file_drop')}/headers"
    file_headers(spark, path).write.parquet(listed)
    headers = spark.read.schema("file_path string, header string").parquet(listed)
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    fields = [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"{f} string" for f in fields)
    names = F.from_csv("header", schema, {"escape": '"'})
    headers = headers.select("file_path", F.array(*[names[f] for f in fields]).alias("names"))
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", multi_line).option("escape", '"')
           .option("mode", "PERMISSIVE").option("nullValue", "\u0000").option("emptyValue", "").option("encoding", "UTF-8")
           .csv(path))
    rows = raw.select(F.array(*[F.coalesce(F.col(f), F.lit("")) for f in fields]).alias("fields"),
                      F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"))
    # Place 0 means that the header lacks the column; get() then finds nothing at -1.
    return rows.join(headers, "file_path").select(
        *[F.get("fields", (F.array_position("names", c) - 1).cast("int")).alias(c) for c in columns], "file_name")
