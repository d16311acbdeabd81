"""Feed volume monitor: staged records per source and export hour, as a stream.

Records are dated by their file's export time.  The state holds one bit per
record: for each delivery, bitmaps of the line numbers seen.  That keeps a
repeated ``(delivery_id, line_no)`` from counting twice however late it comes,
and needs no record to be dropped.

Files can land days after they were exported.  The watermark lies ``LATE_FILES``
behind the newest export seen; records exported before it are counted like all
others, and also reported as late, since their hour may have been read already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.sources.feed import read_table
from skumend.sources.tables import VersionWriter, committed, scratch_dir
from skumend.streaming.stream_ingest import FEED_ROWS_SCHEMA, parquet_stream
from skumend.streaming.versions import latest_version, read_latest, run_until_done, version_path

#: How long after its export a file may land without being reported as late.
LATE_FILES = 6 * 24 * 3600 * 1_000_000  # microseconds
SEEN_SCHEMA = "delivery_id bigint, bucket bigint, bits binary, records bigint, late bigint"


class VolumeCount:
    """``foreachBatch`` handler that keeps which lines of each delivery were seen, and how many came late."""

    def __init__(self, state_dir: str, deliveries: DataFrame, lateness: int = LATE_FILES):
        self.state_dir = state_dir.rstrip("/")
        self.exports = deliveries.select("delivery_id", F.unix_micros("exported_at").alias("exported"))
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = version_path(self.state_dir, batch_id)
        if committed(spark, target) is not None:
            return
        last = latest_version(spark, self.state_dir, before=batch_id)
        seen = spark.createDataFrame([], SEEN_SCHEMA) if last is None else last.read(spark, "seen")
        newest = seen.join(self.exports, "delivery_id").agg(F.max("exported")).first()[0]
        came_late = F.lit(False) if newest is None else F.col("exported") < newest - self.lateness
        arrived = batch.groupBy("delivery_id", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("bits")
        )
        nothing = F.lit(0).cast("long")
        both = seen.unionByName(arrived.select("*", nothing.alias("records"), nothing.alias("late")))
        merged = both.groupBy("delivery_id", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.sum("records").alias("before"), F.sum("late").alias("late")
        )
        records = F.bitmap_count("bits")
        late = F.col("late") + F.when(came_late, records - F.col("before")).otherwise(0)
        writer = VersionWriter(spark, target)
        writer.write(
            "seen",
            merged.join(self.exports, "delivery_id", "left").select(
                "delivery_id", "bucket", "bits", records.alias("records"), late.alias("late")
            ),
        )
        writer.commit()


def run_volume_stream(
    spark: SparkSession, feed_path: str, deliveries: DataFrame, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count what has arrived at ``feed_path``; ``source, export_hour, records, late_records`` of all so far.

    Records of deliveries that ``deliveries`` doesn't list yet are kept and
    appear once it does.  Calling again with the same ``work_dir`` resumes.
    """
    work = work_dir.rstrip("/")
    stream = parquet_stream(spark, feed_path, FEED_ROWS_SCHEMA, max_files_per_trigger)
    run_until_done(stream, VolumeCount(f"{work}/state", deliveries), f"{work}/checkpoint")
    if latest_version(spark, f"{work}/state") is None:
        seen = spark.createDataFrame([], SEEN_SCHEMA)
    else:
        seen = read_latest(spark, f"{work}/state", "seen")
    files = seen.groupBy("delivery_id").agg(F.sum("records").alias("records"), F.sum("late").alias("late"))
    return (
        files.join(deliveries.select("delivery_id", "source", "exported_at"), "delivery_id")
        .groupBy("source", F.date_trunc("hour", "exported_at").alias("export_hour"))
        .agg(F.sum("records").alias("records"), F.sum("late").alias("late_records"))
    )


def stream_hourly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per source and export hour over the streamed feed, and how many of them came late."""
    base = data_dir.rstrip("/")
    deliveries = read_table(spark, base, "feed_deliveries")
    return run_volume_stream(spark, f"{base}/feed_rows.parquet", deliveries, scratch_dir(spark, "feed-volume"))
