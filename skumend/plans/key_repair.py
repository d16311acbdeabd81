"""Key-repair jobs over the staged feed.

Each function takes a session and the folder holding the feed tables, reads
``feed_rows`` and returns a DataFrame.  The staged batch is one record per
distinct ``(delivery_id, line_no)``: a pair seen twice is one record staged
twice.  Within a SKU, records are ordered by name, then description,
ascending by code point with NULL after every value; that order decides
which record keeps the bare key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators import keys
from skumend.plans.ingest import stage_batch
from skumend.schemas import PRODUCT_COLUMNS, RECORD_ORDER
from skumend.sources.feed import feed_batch, read_table, staged_records


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_batch(read_table(spark, data_dir, "feed_rows"))


def stage_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as one batch shaped like products, before key repair.

    Writes the batch to a fresh per-run staging table under the shared folder
    and returns it read back, so later steps read the staged copy rather than
    recomputing it.  A record with a NULL SKU fails the write, which leaves
    nothing behind.
    """
    return stage_batch(_batch(spark, data_dir))


def occurrence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged record with ``rn``, its position 1..n within its SKU."""
    return keys.number_occurrences(_batch(spark, data_dir), "sku", RECORD_ORDER).select(
        *PRODUCT_COLUMNS, "rn"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged record after the first of its SKU, with its ``rn``."""
    return keys.duplicate_rows(_batch(spark, data_dir), "sku", RECORD_ORDER).select(*PRODUCT_COLUMNS, "rn")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that are NULL or held by more than one staged record, with counts."""
    return keys.key_violations(_batch(spark, data_dir), "sku").select("sku", F.col("n").cast("long"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: staged records minus distinct SKUs (NULL as one value)."""
    return keys.duplicate_count(_batch(spark, data_dir), "sku")


def rekey_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged batch with repeated SKUs renamed ``-dup-1``, ``-dup-2``, ...; nothing dropped."""
    return keys.rekey_duplicates(_batch(spark, data_dir), "sku", RECORD_ORDER).select(*PRODUCT_COLUMNS)


def rekey_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated SKUs renamed within each delivery, as one run per file would."""
    records = staged_records(read_table(spark, data_dir, "feed_rows")).select("delivery_id", *PRODUCT_COLUMNS)
    return keys.rekey_duplicates(records, "sku", RECORD_ORDER, partition_by=["delivery_id"]).select(
        "delivery_id", *PRODUCT_COLUMNS
    )


def distinct_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged record per SKU: the first in the fixed order."""
    return keys.distinct_on(_batch(spark, data_dir), "sku", RECORD_ORDER).select(*PRODUCT_COLUMNS)


def rekey_until_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renaming passes repeated until no SKU repeats, so no record is lost."""
    return keys.rekey_until_unique(_batch(spark, data_dir), "sku", RECORD_ORDER).select(*PRODUCT_COLUMNS)


def suffix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys still repeated after one renaming pass, with their record counts."""
    rekeyed = keys.rekey_duplicates(_batch(spark, data_dir), "sku", RECORD_ORDER)
    return keys.suffix_collisions(rekeyed, "sku").select("sku", F.col("n").cast("long"))
