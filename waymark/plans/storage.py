"""Table locations for the jobs that write: append-only tables and versioned tables.

Plain Parquet has no transactions, so a table that is rewritten (the golden
table) is written as a new version folder, and only after that write has
committed is the version recorded in the table's small ``_versions`` log.
Readers take the newest recorded version, so a failed run leaves the last
good version in place, and nothing is ever deleted or overwritten. Each
version folder carries a unique suffix, so a retry after a failed write never
collides with the leftovers. A :class:`BucketedTable` is replaced bucket by
bucket, so a small change costs what it touches. Append-only tables (registry, history,
quarantine) are Parquet appends; every writer of them makes its writes
idempotent by anti-joining the keys already stored. One writer per table is
assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_LOG = T.StructType([T.StructField("version", T.LongType()), T.StructField("path", T.StringType())])
BUCKET_LOG = T.StructType([*VERSION_LOG.fields, T.StructField("bucket", T.IntegerType()), T.StructField("filled", T.BooleanType())])


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolve now, so a missing folder fails here
        return df
    except AnalysisException:
        return None


class VersionedTable:
    """A table replaced as a whole: each write is a new folder, switched to only on success.

    Old versions stay where they are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.root}/_versions", VERSION_LOG)

    def current_version(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        top = log.orderBy(F.col("version").desc()).select("version", "path").first()
        return (int(top.version), top.path) if top is not None else None

    def read(self) -> DataFrame:
        current = self.current_version()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read_version(current[1])

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def publish(self, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``df`` as the next version and switch to it; returns the new version number.

        ``check`` gets the written rows before the switch; if it raises, the current version stays.
        """

        def write(path: str) -> None:
            df.select(*self.schema.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(path)
            if check is not None:
                check(self.read_version(path))

        return self.publish_folder(write)

    def publish_folder(self, write: Callable[[str], None]) -> int:
        """Let ``write`` fill a new version folder, then switch to it."""
        current = self.current_version()
        version = 1 if current is None else current[0] + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        write(path)
        self.spark.createDataFrame([(version, path)], VERSION_LOG).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_versions"
        )
        return version


class BucketedTable:
    """A table in a fixed number of buckets by key, of which a write replaces only those it touches.

    A version is a folder with the buckets it replaced. One file in the
    ``_buckets`` log names them all, so they change together or not at all;
    every other bucket keeps the files it has.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        self.all_buckets = list(range(buckets))

    def _log(self) -> DataFrame:
        log = _read_or_none(self.spark, f"{self.root}/_buckets", BUCKET_LOG)
        return log if log is not None else self.spark.createDataFrame([], BUCKET_LOG)

    def current_version(self) -> tuple[int, str] | None:
        """The newest version and its folder, which holds the buckets replaced last."""
        top = self._log().agg(F.max(F.struct("version", "path")).alias("top")).first().top
        return (int(top.version), top.path) if top is not None else None

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets in which rows with these keys belong; at most their fixed number."""
        return sorted(r.bucket for r in rows.select(self.bucket.alias("bucket")).distinct().collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all or of the given buckets."""
        newest = self._log().groupBy("bucket").agg(F.max_by(F.struct("path", "filled"), "version").alias("v")).select("bucket", "v.*")
        wanted = None if buckets is None else set(buckets)
        paths = [f"{r.path}/bucket={r.bucket}" for r in newest.collect() if r.filled and (wanted is None or r.bucket in wanted)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, check: Callable[[DataFrame], None] | None = None, buckets: list[int] | None = None) -> int:
        """Replace the given buckets (default: all) by the rows of ``df``, which must all belong there.

        ``check`` gets the written rows before the switch; if it raises, every bucket stays as it is.
        """
        current = self.current_version()
        version = 1 if current is None else current[0] + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        rows = df.select(*self.schema.fieldNames(), self.bucket.alias("bucket"))
        # Few files per bucket; a bucket far larger than the others is split.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").option("compression", "zstd").parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path)
        if check is not None:
            check(written.drop("bucket"))
        filled = {r.bucket for r in written.select("bucket").distinct().collect()}
        replaced = self.all_buckets if buckets is None else buckets
        if not filled <= set(replaced):
            raise ValueError(f"rows of buckets {sorted(filled - set(replaced))} in a write of {replaced}")
        log = self.spark.createDataFrame([(version, path, b, b in filled) for b in replaced], BUCKET_LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_buckets")
        return version


class AppendTable:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        df = _read_or_none(self.spark, self.path, self.schema)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").option("compression", "zstd").parquet(self.path)
