"""Reading and writing catalogue tables as Parquet.

A catalogue folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Writers never touch the folder they read: each run writes a new folder and
marks it complete last, so readers only switch to a finished catalogue.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from numisma import schema as S
from numisma.session import new_run_dir

COMPLETE_MARKER = "_CATALOG_COMPLETE"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (no inference)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(S.ALL_TABLES[name]).parquet(table_path(folder, name))


def _coerce(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(v))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(v)
    return v


def from_values(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """A literal multi-row source shaped like a stored table; omitted columns are NULL."""
    sch = S.ALL_TABLES[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in sch.fields) for r in rows]
    return spark.createDataFrame(data, sch)


@dataclass(frozen=True)
class Catalog:
    """An immutable mapping of table name to DataFrame."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def replace(self, **changes: DataFrame) -> Catalog:
        return Catalog({**self.tables, **changes})

    def names(self) -> list[str]:
        return list(self.tables)


def read_catalog(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> Catalog:
    """Scan the named tables of a catalogue folder (all stored tables by default)."""
    wanted = list(names) if names is not None else list(S.CATALOG_TABLES)
    return Catalog({n: read_table(spark, folder, n) for n in wanted})


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_catalog(spark: SparkSession, cat: Catalog, folder: str, written: Iterable[str] = ()) -> str:
    """Write every table of ``cat`` to ``folder``, then mark the folder complete.

    Tables named in ``written`` were already written to ``folder`` by this run
    (and ``cat`` reads them from there), so they are not written again.  The
    marker is written last, so a reader that requires it never sees a
    partially written catalogue.
    """
    done = set(written)
    for name in cat.names():
        if name not in done:
            write_table(cat[name], folder, name)
    marker = spark.createDataFrame([(name,) for name in cat.names()], "table string")
    marker.coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    return folder


def is_complete(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    return bool(path.getFileSystem(conf).exists(path))


def reread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read back a table this run wrote, with the columns it was written with."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query run inside as soon as the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class WorkTables:
    """Intermediate tables of one job, each removable once later tables hold what is needed of it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a new folder of the shared work root and read it back.

        Later stages then restart from the written table when an executor is lost.
        """
        path = new_run_dir(self.spark, label)
        with _shuffle_files_removed(self.spark):
            df.write.parquet(path)
        self._made[label] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *labels: str) -> None:
        """Remove the tables last saved under these labels; nothing may read them any more."""
        for label in labels:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made.pop(label))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work root, where it stays, and read it back."""
    return WorkTables(df.sparkSession).save(df, label)


def empty_catalog(spark: SparkSession) -> Catalog:
    """All catalogue tables without rows."""
    return Catalog({name: spark.createDataFrame([], sch) for name, sch in S.CATALOG_TABLES.items()})
