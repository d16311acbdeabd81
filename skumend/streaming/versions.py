"""Versioned state of streaming jobs: one committed version per micro-batch.

Parquet cannot be updated in place, so a streaming job that keeps tables
(products, per-buyer counts, alerts) writes a complete new version of them
for each micro-batch at ``<state_dir>/v=<batch_id>`` and commits it last
(see ``skumend.sources.tables``).  Spark re-runs a micro-batch whose sink
did not finish; the re-run finds the batch's version already committed and
does nothing, so each batch is applied exactly once.  Readers take the
newest committed version, which is always complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.sources.tables import COMMIT, Version, VersionWriter, committed


def version_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/v={batch_id}"


def committed_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(version, attempt)`` of every committed version under ``state_dir``."""
    pattern = f"{state_dir.rstrip('/')}/v=*/{COMMIT}/*"
    try:
        records = spark.read.schema("attempt string").json(pattern)
        return records.select(
            F.regexp_extract(F.col("_metadata.file_path"), rf"/v=([0-9]+)/{COMMIT}/", 1)
            .cast("long")
            .alias("version"),
            "attempt",
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "version long, attempt string")
        raise


def latest_version(spark: SparkSession, state_dir: str, before: int | None = None) -> Version | None:
    """The newest committed version (below ``before`` when given), or None."""
    versions = committed_versions(spark, state_dir)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    rows = versions.orderBy(F.col("version").desc()).limit(1).collect()
    if not rows:
        return None
    return Version(version_path(state_dir, rows[0]["version"]), rows[0]["attempt"])


def read_latest(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """``table`` of the newest committed version; raises if there is none."""
    version = latest_version(spark, state_dir)
    if version is None:
        raise FileNotFoundError(f"{state_dir} holds no committed version")
    return version.read(spark, table)


def upsert_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """``old`` with the rows whose key ``new`` holds replaced by ``new`` (NULL matching NULL)."""
    key = list(key)
    cond = [old[k].eqNullSafe(new[k]) for k in key]
    kept = old.join(new.select(*key), cond, "left_anti").select(*[old[c] for c in old.columns])
    return kept.unionByName(new.select(*old.columns))


class ArrivalLog:
    """``foreachBatch`` handler that stores the rows of each micro-batch, each batch once.

    Jobs that must see all input there is before they publish a result read
    the stored rows once the stream has stopped.  ``schema`` lists the stored
    columns; ``after_commit`` is called with each batch id once its rows are
    committed (a restart drill raises there).
    """

    def __init__(self, folder: str, schema: str, after_commit: Callable[[int], None] | None = None):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.after_commit = after_commit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = version_path(self.folder, batch_id)
        if committed(spark, target) is None:
            writer = VersionWriter(spark, target)
            writer.write("rows", batch.select(*spark.createDataFrame([], self.schema).columns))
            writer.commit()
        if self.after_commit is not None:
            self.after_commit(batch_id)

    def newest(self, spark: SparkSession) -> int:
        """Number of the last stored micro-batch, -1 before the first."""
        last = committed_versions(spark, self.folder).agg(F.max("version")).first()[0]
        return -1 if last is None else last

    def rows(self, spark: SparkSession) -> DataFrame:
        """All stored rows, with the number of their micro-batch as ``arrival``."""
        if self.newest(spark) < 0:
            return spark.createDataFrame([], f"{self.schema}, arrival long")
        found = spark.read.schema(self.schema).parquet(f"{self.folder}/v=*/attempt-*/rows")
        place = F.regexp_extract(F.col("_metadata.file_path"), r"/v=[0-9]+/(attempt-[0-9a-f]+)/rows/", 1)
        stored = committed_versions(spark, self.folder).withColumnRenamed("version", "arrival")
        return found.select("*", place.alias("attempt")).join(stored, "attempt").drop("attempt")


class VersionedUpsert:
    """``foreachBatch`` sink that upserts each micro-batch into a versioned table.

    Meant for streaming aggregations in ``update`` mode: a batch holds the
    new values of the groups it changed, which replace the stored rows of
    the same key.  Each batch commits a complete version of the table.
    """

    def __init__(self, state_dir: str, key: Sequence[str], table: str = "result"):
        self.state_dir = state_dir.rstrip("/")
        self.key = list(key)
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = version_path(self.state_dir, batch_id)
        if committed(spark, target) is not None:
            return
        prev = latest_version(spark, self.state_dir, before=batch_id)
        writer = VersionWriter(spark, target)
        if prev is None:
            result = batch
        else:
            result = upsert_rows(prev.read(spark, self.table), batch, self.key)
        writer.write(self.table, result)
        writer.commit()


def run_until_done(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    timeout_seconds: int | None = None,
) -> None:
    """Process everything the stream's sources hold now, then stop.

    Uses the ``availableNow`` trigger: progress is kept in ``checkpoint_dir``,
    so a later call with the same folder starts where this one stopped.
    Raises the query's error if it failed.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("the stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()
