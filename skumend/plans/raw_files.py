"""Jobs over raw CSV deliveries: validation, quarantine and ingest of landed files.

Pending deliveries arrive as raw CSV text (``feed_text``: one row per record,
record 0 the header) and as files in a landing folder, one folder
``delivery_id=<id>`` per delivery.  A file is rejected whole when any of its
records is bad; accepted files are read with the fixed schema and ingested
as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.plans.ingest import IngestResult, ingest
from skumend.schemas import PRODUCT_COLUMNS
from skumend.sources.csv_feed import READ_OPTIONS, bad_records, quarantine
from skumend.sources.feed import pending_deliveries, read_table
from skumend.sources.tables import VersionWriter


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw data record the loader must reject, with the reason."""
    return bad_records(read_table(spark, data_dir, "feed_text"))


def quarantine_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending deliveries rejected whole, with their first bad record and counts."""
    deliveries = read_table(spark, data_dir, "feed_deliveries")
    pending = pending_deliveries(deliveries).select("delivery_id")
    raw = read_table(spark, data_dir, "feed_text").join(pending, "delivery_id", "left_semi")
    return quarantine(raw, deliveries)


def accepted_deliveries(raw: DataFrame, deliveries: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pending deliveries with raw records and no bad one: ``delivery_id``."""
    with_text = raw.select("delivery_id").distinct()
    pending = pending_deliveries(deliveries).select("delivery_id").join(with_text, "delivery_id", "left_semi")
    return pending.join(rejected.select("delivery_id"), "delivery_id", "left_anti")


def delivery_paths(landing_dir: str, delivery_ids: DataFrame) -> list[str]:
    """Folders of the given deliveries in a landing folder.

    One path per file, the same list a file scan of the folder would build.
    """
    base = landing_dir.rstrip("/")
    ids = [r["delivery_id"] for r in delivery_ids.select("delivery_id").orderBy("delivery_id").collect()]
    return [f"{base}/delivery_id={i}" for i in ids]


def read_landed(spark: SparkSession, landing_dir: str, delivery_ids: DataFrame) -> DataFrame:
    """Records of the given landed deliveries, with ``delivery_id`` from the folder name."""
    paths = delivery_paths(landing_dir, delivery_ids)
    if not paths:
        return spark.createDataFrame([], "name string, sku string, description string, delivery_id bigint")
    df = spark.read.schema("name string, sku string, description string")
    df = df.options(**READ_OPTIONS).option("basePath", landing_dir.rstrip("/")).csv(paths)
    return df.withColumn("delivery_id", F.col("delivery_id").cast("long"))


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    raw: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
    summary: DataFrame,
    out_dir: str,
) -> IngestResult:
    """Whole job from landed CSV files.

    Records are judged on the raw text; every pending delivery with a bad
    record is written to a ``quarantine`` table of the new version and none
    of its records is loaded.  The accepted files are read with the fixed
    schema and ingested as one batch (renamed, upserted, summary refreshed).
    """
    rejected = quarantine(raw, deliveries)
    accepted = accepted_deliveries(raw, deliveries, rejected)
    batch = read_landed(spark, landing_dir, accepted).select(*PRODUCT_COLUMNS)

    def write_quarantine(writer: VersionWriter) -> None:
        writer.write("quarantine", rejected)

    return ingest(
        spark,
        batch,
        out_dir,
        prev_products=products,
        prev_summary=summary,
        before_commit=write_quarantine,
    )
