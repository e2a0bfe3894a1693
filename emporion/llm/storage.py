"""Tables, written stages and binary files in the cluster's shared storage."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from emporion.context import run_folder, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder; also makes this package importable on executors."""
    ship_package(spark)
    return run_folder(spark, f"llm/{job}")


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the
    table's true size, so that it broadcasts the table only if it is small.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_file(uri: str, data: bytes) -> None:
    """Write a whole file to any file system Arrow knows (local, S3, GCS, HDFS)."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(path) as out:
        out.write(data)


def open_file(uri: str):
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
