"""Reading the feed tables and shaping staged records into a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.schemas import PRODUCT_COLUMNS, SUMMARY_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Columns that tell staged records apart; rows equal in them are copies of one record.
RECORD_ID = ["delivery_id", "line_no"]


def staged_records(feed_rows: DataFrame) -> DataFrame:
    """One row per distinct ``(delivery_id, line_no)``.

    A pair seen more than once is one record staged twice; its copies carry
    the same values, so dropping whole-row copies keeps exactly one row per
    pair.  That is a key-only hash aggregate (no per-group buffers) whose
    partitioning includes the pair, so the shuffle is balanced.
    """
    return feed_rows.select(*RECORD_ID, *PRODUCT_COLUMNS).distinct()


def feed_batch(feed_rows: DataFrame) -> DataFrame:
    """The staged feed as one batch shaped like products: ``(name, sku, description)``."""
    return staged_records(feed_rows).select(*PRODUCT_COLUMNS)


def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").select(*PRODUCT_COLUMNS)


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_counts").select(
        "name", F.col("no_of_products").cast("int").alias("no_of_products")
    ).select(*SUMMARY_COLUMNS)


def staged_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose records are in ``feed_rows``."""
    return deliveries.where(F.col("status") == "staged")


def pending_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose raw text is in ``feed_text``."""
    return deliveries.where(F.col("status") == "pending")
