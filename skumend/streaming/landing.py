"""Continuous ingest of raw CSV files as they land.

Each delivery lands as one CSV file (plain or gzip) in a folder
``delivery_id=<id>`` of the landing area.  The landing area is read as a
stream of whole files, so each file is seen exactly once and judged as a
whole: its records are split with the feed dialect and checked one by one,
and a file with any bad record is quarantined with its first bad record.
Accepted files are parsed with the fixed schema, each renamed within
itself, and merged into products in ``(delivered_at, delivery_id)`` order,
using the same versioned state as the staged-record stream.  A file that
lands before its manifest row waits for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.sources.csv_feed import bad_records, csv_scan, delivery_of_file, quarantine, split_records
from skumend.sources.tables import VersionWriter
from skumend.streaming.stream_ingest import applied_arrivals, apply_run_writes, load_state, run_writes
from skumend.streaming.versions import ArrivalLog, latest_version, run_until_done, version_path

LANDED_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, delivery_id bigint"
QUARANTINE_SCHEMA = (
    "delivery_id bigint, file_name string, first_bad_record int, bad_records bigint, data_records bigint"
)


def landed_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``delivery_id, record_no, record`` of landed files, plain or gzip; record 0 is the header."""
    files = delivery_of_file(spark.read.text(paths, wholetext=True))
    split = files.select("delivery_id", F.posexplode(split_records(F.col("value"))))
    return split.select("delivery_id", F.col("pos").cast("int").alias("record_no"), F.col("col").alias("record"))


def publish_files(
    spark: SparkSession, log: ArrivalLog, state_dir: str, deliveries: DataFrame, base_products: DataFrame
) -> None:
    """Judge all new files that ``deliveries`` lists, quarantine bad ones and merge the rest into a new version.

    Files without a manifest row wait in the table ``waiting``.
    """
    last = latest_version(spark, state_dir)
    prev, newest = load_state(spark, last, base_products), log.newest(spark)
    fresh = log.rows(spark).where(F.col("arrival") > applied_arrivals(spark, last)).select("path", "delivery_id")
    stored = spark.createDataFrame([], QUARANTINE_SCHEMA) if last is None else last.read(spark, "quarantine")
    writer = VersionWriter(spark, version_path(state_dir, prev.number + 1))
    files = writer.write("files", fresh if last is None else fresh.unionByName(last.read(spark, "waiting")))
    ready = files.join(deliveries, "delivery_id", "left_semi")
    # File names only: as many as files have landed since the last version.
    paths = [r["path"] for r in ready.select("path").collect()]
    if not paths and fresh.isEmpty():
        return
    rejected, records = stored.limit(0), spark.createDataFrame([], "name string, sku string, description string, delivery_id bigint")
    if paths:
        raw = landed_records(spark, paths)
        rejected = writer.write("rejected", quarantine(raw, deliveries, bad_records(raw)))
        accepted = ready.join(rejected, "delivery_id", "left_anti")
        paths = [r["path"] for r in accepted.select("path").collect()]
    if paths:
        records = delivery_of_file(csv_scan(spark, paths))
    apply_run_writes(writer, prev, run_writes(records, deliveries.select("delivery_id", "delivered_at")))
    writer.write("quarantine", stored.unionByName(rejected))
    writer.write("waiting", files.join(deliveries, "delivery_id", "left_anti").select("path", "delivery_id"))
    writer.write("applied", spark.createDataFrame([(newest,)], "arrival long"))
    writer.commit()


def run_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    products: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Ingest every file in ``landing_dir`` not yet processed; return the state folder.

    Progress is kept in ``work_dir``: calling again with the same folder
    processes only files that landed since, and those that ``deliveries``
    did not list before.
    """
    work = work_dir.rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(LANDED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(landing_dir.rstrip("/"))
    log = ArrivalLog(f"{work}/files", "path string, delivery_id bigint")
    run_until_done(files.select("path", "delivery_id"), log, f"{work}/checkpoint")
    publish_files(spark, log, f"{work}/state", deliveries, products)
    return f"{work}/state"
