"""Durable tables as versioned Parquet folders.

Parquet has no transactions, and overwriting a folder that is being read
deletes its files before the new ones exist.  So a job never rewrites a
table in place.  Each run writes a *version folder*:

    <version>/attempt-<id>/<table>/     Parquet files, one folder per table
    <version>/_commit/attempt-<id>/     one JSON row naming the attempt

A version is complete only once its ``_commit`` record exists; it is written
last, after every table of the attempt has its ``_SUCCESS`` marker.  A run
that stopped part-way, even while committing, leaves an attempt without a
complete record: readers never see it and a restart writes a fresh attempt
beside it.  Everything is
written and read through Spark, so it works on any shared file system.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT = "_commit"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.  A
    local session without it gets a private folder, made once per session.
    The context's checkpoint folder is pointed at the same place.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and job output")
        base = tempfile.mkdtemp(prefix="skumend-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder name under the shared folder."""
    return f"{shared_dir(spark)}/skumend/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder."""
    shared_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can list ``path`` (a file or a folder)."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, or a folder with data files or partitions of a table directly in it."""
    try:
        return not spark.read.format("binaryFile").load(path).select("path").isEmpty()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


@dataclass(frozen=True)
class Version:
    """A committed version folder and the attempt that holds its tables."""

    path: str
    attempt: str

    def table_path(self, table: str) -> str:
        return f"{self.path}/{self.attempt}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.table_path(table))


def committed(spark: SparkSession, path: str) -> Version | None:
    """The committed version at ``path``, or None if there is none."""
    path = path.rstrip("/")
    try:
        rows = spark.read.schema("attempt string").json(f"{path}/{COMMIT}/*").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    if not rows:
        return None
    if len(rows) != 1:
        raise RuntimeError(f"{path} holds {len(rows)} commit records")
    return Version(path, rows[0]["attempt"])


class VersionWriter:
    """Writes the tables of one attempt at a version folder, then commits it.

    Refuses a folder that already holds a committed version or files of
    another table.  Leftovers of a stopped attempt are left where they are and
    ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        if committed(spark, self.path) is not None:
            raise FileExistsError(f"{self.path} already holds a committed version")
        if holds_files(spark, self.path):
            raise FileExistsError(f"{self.path} already holds other files")
        self.attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []

    def table_path(self, table: str) -> str:
        return f"{self.path}/{self.attempt}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as ``table`` of this attempt and return it read back.

        With ``partition_by`` the table is laid out in one folder per value,
        so readers filtering on those columns skip the other folders.
        """
        target = self.table_path(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self.tables.append(table)
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    def commit(self) -> Version:
        record = self.spark.createDataFrame([(self.attempt,)], "attempt string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{COMMIT}/{self.attempt}")
        return Version(self.path, self.attempt)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet table at ``path`` unless one exists; return it.

    Existing rows are never touched (``mode("ignore")`` skips the write when
    the folder exists).  The table is read back with ``schema``.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def table_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet table, all columns or the named ones (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store ``df`` at ``path`` and return it read back.

    ``append`` adds rows to an existing table; the default refuses an
    existing path, so a new version never replaces one that may be read.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_like(df: DataFrame, schema: StructType, scratch: str) -> DataFrame:
    """Hold one batch in a per-run table shaped like its target.

    Columns are taken by name in the target's order and cast to its types;
    the batch is written to the fresh folder ``scratch`` and read back, so
    later steps read the staged copy instead of recomputing the batch.
    """
    shaped = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return write_table(shaped, scratch)
