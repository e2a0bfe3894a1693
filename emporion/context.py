"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less times are read as UTC, AQE re-plans
# joins and aggregates from runtime sizes and splits skewed shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may leave
    that unset; it gets a private temporary folder as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporion-"))
    # setCheckpointDir adds a unique sub-folder; tables go next to it.
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/emporion/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on executors (as ``--py-files`` would).

    Needed by code Spark runs in Python workers by reference, such as Python
    data sources. Spark copies the zip from the driver to every executor.
    """
    import shutil

    package_dir = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="emporion-"), name), "zip", os.path.dirname(package_dir), name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
