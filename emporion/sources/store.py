"""Parquet tables under one root folder: staging, final, archive and warehouse tables.

Tables may be declared before they are filled: a declared table reads as empty,
and later writes must have its columns and types. Tables that belong together
are replaced together by publishing a *version*: they are written to a folder
of their own, and readers turn to it once its marker file exists. Earlier
versions stay readable; delete their folders when nobody needs them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DECLARED, VERSIONS, PUBLISHED = "_declared", "_versions", "_PUBLISHED"
# Every loaded row has a key hash as hex text, which faster codecs leave at its full length.
COMPRESSION = "zstd"


class UnknownTable(KeyError):
    """No table of this name is stored."""


class SchemaMismatch(ValueError):
    """Rows do not have the columns and types their table was declared with."""


class TableStore:
    """Named Parquet tables below ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file(self, name: str):
        """Hadoop's path of ``name`` and the file system that holds it."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def _folders(self, name: str) -> list[str]:
        path, files = self._file(name)
        return sorted(f.getPath().getName() for f in files.listStatus(path) if f.isDirectory()) if files.exists(path) else []

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def read(self, name: str) -> DataFrame | None:
        """The table, of the current version if it belongs to one, or None when it was neither written nor declared."""
        published = self.versions()
        places = [f"{VERSIONS}/{published[-1]:06d}/{name}"] if published else []
        for place in [*places, name, f"{DECLARED}/{name}"]:
            found = self._stored(place)
            if found is not None:
                return found
        return None

    def read_or_empty(self, name: str, schema) -> DataFrame:
        df = self.read(name)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def tables(self) -> list[str]:
        """The names of all stored tables."""
        published = self.versions()
        current = self._folders(f"{VERSIONS}/{published[-1]:06d}") if published else []
        return sorted({n for n in [*self._folders(""), *self._folders(DECLARED), *current] if not n.startswith("_")})

    def table(self, name: str) -> DataFrame:
        """The table ``name``; raises UnknownTable if there is none."""
        df = self.read(name)
        if df is None:
            raise UnknownTable(f"no table {name!r} in {self.root}; stored are {', '.join(self.tables()) or 'none'}")
        return df

    def create(self, name: str, schema) -> bool:
        """Declare an empty table, unless there is one of this name; says whether it is new."""
        if self.read(name) is not None:
            return False
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(f"{DECLARED}/{name}"))
        return True

    def conform(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` in the declared order of columns; raises SchemaMismatch if they are others. Any rows fit an undeclared table."""
        declared = self._stored(f"{DECLARED}/{name}")
        if declared is None:
            return df
        if sorted(declared.dtypes) != sorted(df.dtypes):
            raise SchemaMismatch(f"{name} is declared with {declared.dtypes}, not {df.dtypes}")
        return df.select(declared.columns)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Write and return the table read back, cutting the lineage."""
        self.conform(df, name).write.mode(mode).parquet(self.path(name), compression=COMPRESSION)
        return self.spark.read.parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        self.conform(df, name).write.mode("append").parquet(self.path(name), compression=COMPRESSION)

    def remove(self, name: str) -> None:
        """Delete a table this store wrote earlier in the same job."""
        path, files = self._file(name)
        files.delete(path, True)

    def versions(self) -> list[int]:
        """The numbers of all published versions; the last one is current."""
        return [int(v) for v in self._folders(VERSIONS) if self._published(v)]

    def _published(self, version: str) -> bool:
        path, files = self._file(f"{VERSIONS}/{version}/{PUBLISHED}")
        return files.exists(path)

    def version(self, number: int) -> TableStore:
        """The tables of one version."""
        return TableStore(self.spark, self.path(f"{VERSIONS}/{number:06d}"))

    def new_version(self) -> TableStore:
        """A place for the next version's tables, which readers ignore until it is published."""
        return self.version(max(map(int, self._folders(VERSIONS)), default=0) + 1)

    def publish(self, version: TableStore) -> None:
        """Turn all readers to ``version`` at once."""
        path, files = version._file(PUBLISHED)
        files.create(path, False).close()


def range_parts(column: str, lower: int, upper: int, parts: int) -> list[Column]:
    """One condition per part that together take every row once.

    The parts divide [lower, upper) equally. The bounds never filter: the first
    part also has smaller values and nulls, the last one larger values.
    """
    value, edges = F.col(column), [lower + (upper - lower) * k / parts for k in range(1, parts)]
    if not edges:
        return [F.lit(True)]
    inner = [(value >= a) & (value < b) for a, b in zip(edges, edges[1:])]
    return [(value < edges[0]) | value.isNull(), *inner, value >= edges[-1]]


def read_parts(table: DataFrame, column: str, lower: int, upper: int, parts: int) -> DataFrame:
    """``table`` with the number of each row's ``part`` (see ``range_parts``), read in one scan."""
    conditions = range_parts(column, lower, upper, parts)
    return table.withColumn("part", F.coalesce(*[F.when(c, F.lit(k)) for k, c in enumerate(conditions)]))
