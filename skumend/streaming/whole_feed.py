"""The continuous job in full: manifest rows, staged records and landed CSV files, in any order.

Three streams only store what arrives, each row once.  When all of them have read
what there is, one new version of the tables is published.  It has the stored
records of all staged deliveries that the manifest lists by now, and the files of
all pending ones, as if the deliveries had been applied one by one in order of
``(delivered_at, delivery_id)``.  What the manifest doesn't list yet waits in the
stored rows.

Besides the tables of the record stream (see ``stream_ingest``) a version has:

``quarantine``  files rejected whole, with their first bad record;
``waiting``     landed files without a manifest row;
``applied``     for each stream the last micro-batch that the version has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators.deliveries import run_writes
from skumend.schemas import PRODUCT_COLUMNS
from skumend.sources.csv_feed import bad_records, csv_scan, delivery_of_file, quarantine
from skumend.sources.feed import pending_deliveries, staged_deliveries
from skumend.sources.tables import Version, VersionWriter
from skumend.streaming.landing import LANDED_FILE_SCHEMA, QUARANTINE_SCHEMA, landed_records
from skumend.streaming.stream_ingest import FEED_ROWS_SCHEMA, apply_run_writes, load_state, parquet_stream
from skumend.streaming.versions import ArrivalLog, latest_version, run_until_done, version_path

MANIFEST_SCHEMA = "delivery_id bigint, file_name string, delivered_at timestamp, status string"
_STREAMS = ("manifest", "records", "files")


def _applied(version: Version | None, spark: SparkSession) -> dict[str, int]:
    if version is None:
        return dict.fromkeys(_STREAMS, -1)
    return version.read(spark, "applied").first().asDict()


def _file_writes(
    spark: SparkSession, writer: VersionWriter, ready: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)`` of landed files; a file with a bad record is rejected whole."""
    # File names only: as many as files have landed since the last version.
    paths = [r["path"] for r in ready.select("path").collect()]
    none = spark.createDataFrame([], f"{', '.join(f'{c} string' for c in PRODUCT_COLUMNS)}, delivery_id bigint")
    if not paths:
        return none, spark.createDataFrame([], QUARANTINE_SCHEMA)
    raw = landed_records(spark, paths)
    rejected = writer.write("rejected", quarantine(raw, manifest, bad_records(raw)))
    accepted = [r["path"] for r in ready.join(rejected, "delivery_id", "left_anti").select("path").collect()]
    return (delivery_of_file(csv_scan(spark, accepted)) if accepted else none), rejected


def publish_feed(spark: SparkSession, logs: dict[str, ArrivalLog], state_dir: str, products: DataFrame, summary: DataFrame | None = None) -> None:
    """Publish a version with everything that has arrived and is listed; without any news the last version stays."""
    last = latest_version(spark, state_dir)
    newest = {name: log.newest(spark) for name, log in logs.items()}
    before = _applied(last, spark)
    if last is not None and newest == before:
        return
    prev = load_state(spark, last, products, summary)
    writer = VersionWriter(spark, version_path(state_dir, prev.number + 1))
    manifest = writer.write("manifest", logs["manifest"].rows(spark).drop("arrival").distinct())

    records = logs["records"].rows(spark)
    fresh = records.where(F.col("arrival") > before["records"]).select("delivery_id")
    waiting = fresh.limit(0) if last is None else last.read(spark, "pending")
    # Ids of deliveries whose records are new or were not listed so far.
    due = writer.write("open", fresh.unionByName(waiting).distinct())
    runs = staged_deliveries(manifest).select("delivery_id", "delivered_at")
    staged = records.join(due.join(runs, "delivery_id", "left_semi"), "delivery_id", "left_semi")

    files = logs["files"].rows(spark).where(F.col("arrival") > before["files"]).select("path", "delivery_id")
    files = writer.write("files", files if last is None else files.unionByName(last.read(spark, "waiting")))
    listed = pending_deliveries(manifest)
    landed, rejected = _file_writes(spark, writer, files.join(listed, "delivery_id", "left_semi"), manifest)

    # Staged records may have arrived twice; equal rows of a file are records of their own.
    dated = manifest.select("delivery_id", "delivered_at")
    writes = run_writes(staged, dated, record_id=["line_no"]).unionByName(run_writes(landed, dated))
    apply_run_writes(writer, prev, writes)
    stored = spark.createDataFrame([], QUARANTINE_SCHEMA) if last is None else last.read(spark, "quarantine")
    writer.write("quarantine", stored.unionByName(rejected))
    writer.write("pending", due.join(runs, "delivery_id", "left_anti"))
    writer.write("waiting", files.join(listed, "delivery_id", "left_anti"))
    writer.write("applied", spark.createDataFrame([tuple(newest[s] for s in _STREAMS)], ", ".join(f"{s} long" for s in _STREAMS)))
    writer.commit()


def run_whole_feed(
    spark: SparkSession,
    manifest_path: str,
    records_path: str,
    landing_dir: str,
    products: DataFrame,
    work_dir: str,
    summary: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Take in all that has arrived since the last call; return the folder of the published versions.

    ``manifest_path`` and ``records_path`` are Parquet tables that grow by files,
    ``landing_dir`` gets one CSV file for each pending delivery, in a folder
    ``delivery_id=<id>``.  Progress, stored rows and versions lie in ``work_dir``;
    a call that was stopped is made up for by the next one.
    """
    work = work_dir.rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(LANDED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    streams = {
        "manifest": parquet_stream(spark, manifest_path, MANIFEST_SCHEMA, max_files_per_trigger),
        "records": parquet_stream(spark, records_path, FEED_ROWS_SCHEMA, max_files_per_trigger),
        "files": reader.load(landing_dir.rstrip("/")).select("path", "delivery_id"),
    }
    schemas = {"manifest": MANIFEST_SCHEMA, "records": FEED_ROWS_SCHEMA, "files": "path string, delivery_id bigint"}
    logs = {name: ArrivalLog(f"{work}/{name}", schemas[name]) for name in _STREAMS}
    for name, stream in streams.items():
        run_until_done(stream, logs[name], f"{work}/checkpoints/{name}")
    publish_feed(spark, logs, f"{work}/state", products, summary)
    return f"{work}/state"
