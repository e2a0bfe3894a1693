"""Prepare a corpus for training: drop toxic texts and copies, then pack what stays.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``folder``
holds the tables ``documents`` and ``labels``. All stages but the last return
the columns of ``docs``; the last returns the pieces of training sequences.
Each row is judged alone, also where its doc_id is null or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.llm.exact_dedup import exact_groups
from emporion.llm.near_dedup import near_classes
from emporion.llm.packing import pack_documents
from emporion.llm.storage import new_folder, read_table, written
from emporion.llm.tokens import read_text, tokenizer_file
from emporion.llm.toxicity import toxicity


ROW, FILE = "_row", "_file"
FILE_ROWS = 1 << 40  # more than any file has


def numbered(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with an id of its own for each row, as doc_id may be null or repeated.

    Rows read straight from files are numbered by file and place, which stay the same
    whenever they are read. All others are written, so that their ids stay.
    """
    plain = docs._jdf.queryExecution().analyzed().children().isEmpty()  # a join may repeat a file's rows
    try:
        placed = docs.withColumns({FILE: F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")}) if plain else None
    except AnalysisException:
        placed = None
    if placed is None:
        return written(docs.withColumn(ROW, F.monotonically_increasing_id()), folder, "numbered")
    number = F.row_number().over(Window.orderBy(FILE)).cast("long")  # one row per file
    files = written(placed.select(FILE).distinct().withColumn("_number", number), folder, "files")
    return placed.join(files, FILE).withColumn(ROW, F.col("_number") * FILE_ROWS + F.col(ROW)).drop(FILE, "_number")


def without(docs: DataFrame, dropped: DataFrame, folder: str) -> DataFrame:
    """The numbered rows of ``docs`` that are not in ``dropped``, which is broadcast if it is small."""
    return docs.join(written(dropped.select(ROW), folder, "dropped"), ROW, "left_anti").drop(ROW)


def all_but_first(docs: DataFrame, groups: DataFrame, group: str, folder: str) -> DataFrame:
    """The rows of each group but the one with the smallest doc_id; null ids come last."""
    members = written(groups.select(ROW, group).join(docs.select(ROW, "doc_id"), ROW), folder, "members")
    first = members.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return members.join(first.select(f"first.{ROW}"), ROW, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop each row that scores as toxic and passes its language's threshold."""
    own = new_folder(spark, "drop_toxic")
    docs = numbered(docs, own)
    marked = toxicity(docs.select(ROW, "doc_id", "lang", "text"), read_table(spark, folder, "labels"))
    return without(docs, marked.where("toxic"), own)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of those with equal texts: the one with the smallest doc_id."""
    own = new_folder(spark, "drop_copies")
    docs = numbered(docs, own)
    groups = exact_groups(docs, own, ROW, "text").where("group_size > 1")
    return without(docs, all_but_first(docs, groups, "keep_id", own), own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: the one with the smallest doc_id."""
    own = new_folder(spark, "drop_near_copies")
    docs = numbered(docs, own)
    classes = near_classes(docs, own, ROW, "text").where("class_size > 1")
    return without(docs, all_but_first(docs, classes, "class_id", own), own)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs, read_text(tokenizer_file("byte_bpe_50k.json")), "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read by the next."""
    own, docs = new_folder(spark, "pipeline"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), own, name)
    return docs
