"""Continuous ingest: staged records arrive as a stream and are merged into products.

Records may arrive in any order and grouping, a delivery may be split over
many micro-batches, and the same ``(delivery_id, line_no)`` may arrive more
than once.  The result must still be what applying every delivery as one run,
in ``(delivered_at, delivery_id)`` order, would give: each run renames its
own repeated SKUs and replaces or adds one row per resulting SKU.

Replaying runs one by one is not needed.  The table after all runs holds,
for each key, the row of the last run that wrote it.  Micro-batches only store
the records they bring.  Once the stream has read all there is, one new version
of the tables is published:

``winners``  per written key, the winning run and its values;
``pending``  deliveries with stored records that the manifest doesn't list yet;
``products`` the stored products with the winners applied;
``counts``   products per buyer, maintained from +1/-1 changes;
``summary``  the stored summary with these counts; buyers without products keep their last one;
``applied``  the last micro-batch whose records are in these tables.

Only deliveries with new records are ranked again, from all their records;
their writes compete with the stored winners of the same keys.  A late
delivery never overrides a run that landed after it, because the winner is
decided by ``(delivered_at, delivery_id)``, not by arrival in the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.functions.columns import null_last_struct
from skumend.operators.deliveries import run_writes
from skumend.operators.summary import count_by
from skumend.schemas import PRODUCT_COLUMNS
from skumend.sources.feed import products_table, read_table, staged_deliveries, summary_table
from skumend.sources.tables import Version, VersionWriter, scratch_dir
from skumend.streaming.versions import (
    ArrivalLog,
    VersionedUpsert,
    latest_version,
    read_latest,
    run_until_done,
    version_path,
)

FEED_ROWS_SCHEMA = "delivery_id bigint, line_no int, name string, sku string, description string"
RECORD_KEY = ["delivery_id", "line_no"]
SUMMARY_SCHEMA = "name string, no_of_products int"
WINNER_COLUMNS = [*PRODUCT_COLUMNS, "delivery_id", "delivered_at"]


def parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet table at ``path`` (a folder or a single file) as a stream.

    A file stream watches a folder; a table stored as one file is watched
    through its parent folder with a file-name filter.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    if len(files) == 1 and files[0]["path"].endswith(path):
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


@dataclass(frozen=True)
class MergeState:
    products: DataFrame
    winners: DataFrame
    counts: DataFrame
    summary: DataFrame
    number: int


def initial_state(spark: SparkSession, products: DataFrame, summary: DataFrame | None = None) -> MergeState:
    products = products.select(*PRODUCT_COLUMNS)
    winners = spark.createDataFrame(
        [], "name string, sku string, description string, delivery_id bigint, delivered_at timestamp"
    )
    if summary is None:
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    return MergeState(products, winners, count_by(products), summary, -1)


def load_state(
    spark: SparkSession, version: Version | None, base_products: DataFrame, base_summary: DataFrame | None = None
) -> MergeState:
    """The tables of a published version, or the initial ones if there is none."""
    if version is None:
        return initial_state(spark, base_products, base_summary)
    tables = (version.read(spark, t) for t in ("products", "winners", "counts", "summary"))
    return MergeState(*tables, int(version.path.rsplit("=", 1)[1]))


def apply_run_writes(writer: VersionWriter, prev: MergeState, writes: DataFrame) -> None:
    """Write ``changed``, ``winners``, ``products``, ``counts`` and ``summary`` of a new version.

    ``writes`` holds the complete writes of some runs (see ``run_writes``); a
    run already applied before is replaced by its new writes.  Per key, the
    write of the greatest ``(delivered_at, delivery_id)`` wins, and among
    writes of the same run the new one.
    """
    new = writes.select(
        "sku",
        F.struct("delivered_at", "delivery_id", F.lit(1).alias("_new"), "name", "description").alias("_w"),
    )
    old = prev.winners.join(new.select("sku"), "sku", "left_semi").select(
        "sku",
        F.struct("delivered_at", "delivery_id", F.lit(0).alias("_new"), "name", "description").alias("_w"),
    )
    best = old.unionByName(new).groupBy("sku").agg(F.max("_w").alias("_w")).where(F.col("_w._new") == 1)
    changed = writer.write(
        "changed",
        best.select(
            F.col("_w.name").alias("name"),
            "sku",
            F.col("_w.description").alias("description"),
            F.col("_w.delivery_id").alias("delivery_id"),
            F.col("_w.delivered_at").alias("delivered_at"),
        ),
    )
    keys = changed.select("sku")
    kept_winners = prev.winners.join(keys, "sku", "left_anti").select(*WINNER_COLUMNS)
    writer.write("winners", kept_winners.unionByName(changed.select(*WINNER_COLUMNS)))
    replaced = prev.products.join(keys, "sku", "left_semi")
    kept = prev.products.join(keys, "sku", "left_anti").select(*PRODUCT_COLUMNS)
    writer.write("products", kept.unionByName(changed.select(*PRODUCT_COLUMNS)))
    deltas = replaced.select("name", F.lit(-1).cast("long").alias("_d")).unionByName(
        changed.select("name", F.lit(1).cast("long").alias("_d"))
    )
    stored = prev.counts.select("name", F.col("no_of_products").cast("long").alias("_d"))
    counts = (
        stored.unionByName(deltas)
        .groupBy("name")
        .agg(F.sum("_d").alias("_n"))
        .where(F.col("_n") > 0)
        .select("name", F.col("_n").cast("int").alias("no_of_products"))
    )
    counts = writer.write("counts", counts)
    stale = prev.summary.join(counts, prev.summary["name"].eqNullSafe(counts["name"]), "left_anti")
    writer.write("summary", stale.unionByName(counts))


class StopDrill(RuntimeError):
    """Raised by a restart drill to stop a stream part-way."""


def applied_arrivals(spark: SparkSession, version: Version | None) -> int:
    """The last micro-batch that ``version`` includes, -1 if none."""
    return -1 if version is None else version.read(spark, "applied").first()["arrival"]


def publish_records(
    spark: SparkSession,
    log: ArrivalLog,
    state_dir: str,
    runs: DataFrame,
    base_products: DataFrame,
    base_summary: DataFrame | None = None,
) -> None:
    """Publish a version with all stored records whose delivery is in ``runs (delivery_id, delivered_at)``.

    Without new records or newly listed deliveries the last version stays.
    """
    last = latest_version(spark, state_dir)
    prev, newest = load_state(spark, last, base_products, base_summary), log.newest(spark)
    waiting = spark.createDataFrame([], "delivery_id bigint") if last is None else last.read(spark, "pending")
    records = log.rows(spark)
    fresh = records.where(F.col("arrival") > applied_arrivals(spark, last)).select("delivery_id")
    writer = VersionWriter(spark, version_path(state_dir, prev.number + 1))
    open_ids = writer.write("open", fresh.unionByName(waiting).distinct())
    listed = open_ids.join(runs, "delivery_id", "left_semi")
    if fresh.isEmpty() and listed.isEmpty():
        return
    # Copies of a (delivery_id, line_no) carry the same values.
    affected = records.join(listed, "delivery_id", "left_semi")
    apply_run_writes(writer, prev, run_writes(affected, runs, record_id=["line_no"]))
    writer.write("pending", open_ids.join(runs, "delivery_id", "left_anti"))
    writer.write("applied", spark.createDataFrame([(newest,)], "arrival long"))
    writer.commit()


def run_feed_stream(
    spark: SparkSession,
    feed_path: str,
    deliveries: DataFrame,
    products: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    after_commit: Callable[[int], None] | None = None,
    summary: DataFrame | None = None,
) -> str:
    """Stream the staged records at ``feed_path`` into products; return the state folder.

    Records whose delivery ``deliveries`` doesn't list yet are kept and applied
    by the first call that lists it.  ``work_dir`` holds the stream's progress
    (``checkpoint``), the records (``records``) and the published versions
    (``state``); calling again with the same folder resumes.  ``products`` and
    ``summary`` are the tables before the first version.
    """
    work = work_dir.rstrip("/")
    runs = staged_deliveries(deliveries).select("delivery_id", "delivered_at")
    log = ArrivalLog(f"{work}/records", FEED_ROWS_SCHEMA, after_commit)
    stream = parquet_stream(spark, feed_path, FEED_ROWS_SCHEMA, max_files_per_trigger)
    run_until_done(stream, log, f"{work}/checkpoint")
    publish_records(spark, log, f"{work}/state", runs, products, summary)
    return f"{work}/state"


def current_table(spark: SparkSession, state_dir: str, table: str, base_products: DataFrame) -> DataFrame:
    """``table`` of the newest version, or of the initial state when nothing was applied."""
    if latest_version(spark, state_dir) is None:
        state = initial_state(spark, base_products)
        return {"products": state.products, "counts": state.counts}[table]
    return read_latest(spark, state_dir, table)


def _feed_stream_state(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    base = data_dir.rstrip("/")
    products = products_table(spark, base)
    state = run_feed_stream(
        spark,
        f"{base}/feed_rows.parquet",
        read_table(spark, base, "feed_deliveries"),
        products,
        scratch_dir(spark, "stream-ingest"),
        summary=summary_table(spark, base),
    )
    return state, products


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products after streaming every staged record in; one row per SKU."""
    state, products = _feed_stream_state(spark, data_dir)
    return current_table(spark, state, "products", products).select(*PRODUCT_COLUMNS)


def stream_products_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per buyer, maintained by the streaming ingest as records arrive."""
    state, products = _feed_stream_state(spark, data_dir)
    return current_table(spark, state, "counts", products)


def stream_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-buyer summary stored with the products after streaming every staged record in."""
    state, _ = _feed_stream_state(spark, data_dir)
    if latest_version(spark, state) is None:
        return summary_table(spark, data_dir)
    return read_latest(spark, state, "summary")


def new_sku_alerts(records: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming aggregate of SKUs that ``products`` lacks: first delivery and record count.

    The anti join against the static products table runs first, so the
    de-duplication state only holds records of new SKUs.  The first
    delivery is the earliest ``delivered_at``, then the smallest id, with
    deliveries missing from the manifest last.
    """
    fresh = records.select(*RECORD_KEY, "sku").join(products.select("sku"), "sku", "left_anti")
    once = fresh.dropDuplicates(RECORD_KEY)
    dated = once.join(deliveries.select("delivery_id", "delivered_at"), "delivery_id", "left")
    first = dated.groupBy("sku").agg(
        F.min(null_last_struct(["delivered_at", "delivery_id"])).alias("_first"),
        F.count(F.lit(1)).alias("records"),
    )
    return first.select(
        "sku",
        F.col("_first.delivery_id").alias("first_delivery_id"),
        F.col("_first.delivered_at").alias("first_delivered_at"),
        F.col("records").cast("long").alias("records"),
    )


def stream_new_sku_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-product alerts over the streamed feed: one row per SKU products lacks."""
    base = data_dir.rstrip("/")
    work = scratch_dir(spark, "new-skus")
    stream = parquet_stream(spark, f"{base}/feed_rows.parquet", FEED_ROWS_SCHEMA)
    alerts = new_sku_alerts(stream, read_table(spark, base, "feed_deliveries"), products_table(spark, base))
    run_until_done(alerts, VersionedUpsert(f"{work}/state", ["sku"]), f"{work}/checkpoint", "update")
    if latest_version(spark, f"{work}/state") is None:
        return spark.createDataFrame(
            [], "sku string, first_delivery_id bigint, first_delivered_at timestamp, records bigint"
        )
    return read_latest(spark, f"{work}/state", "result")
