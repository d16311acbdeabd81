"""Merge jobs: the halves of the keyed upsert, its change report and the
delivery-by-delivery replay.

The repaired batch is the staged feed with repeated SKUs renamed, reduced to
the first record per resulting SKU.  Merging it replaces matched products
rows wholly (even by NULLs), adds new keys and deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skumend.operators import deliveries as dl
from skumend.operators import keys, merge
from skumend.schemas import PRODUCT_COLUMNS, RECORD_ORDER
from skumend.sources.feed import feed_batch, products_table, read_table, staged_records, summary_table


def repaired_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged feed renamed once and reduced to one record per SKU."""
    rekeyed = keys.rekey_duplicates(feed_batch(read_table(spark, data_dir, "feed_rows")), "sku", RECORD_ORDER)
    return keys.distinct_on(rekeyed, "sku", RECORD_ORDER)


def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with rows whose SKU the repaired batch holds overwritten by it."""
    return merge.update_matched(products_table(spark, data_dir), repaired_batch(spark, data_dir), "sku")


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired-batch records whose SKU products does not hold yet."""
    return merge.new_rows(products_table(spark, data_dir), repaired_batch(spark, data_dir), "sku")


def upsert_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the merge classed inserted, changed, unchanged or untouched."""
    return merge.change_classes(products_table(spark, data_dir), repaired_batch(spark, data_dir), "sku")


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row tally of ``upsert_change_classes``."""
    return merge.change_counts(upsert_change_classes(spark, data_dir))


def upsert_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed merge without renaming: the first record per SKU wins, others are dropped."""
    first = keys.distinct_on(feed_batch(read_table(spark, data_dir, "feed_rows")), "sku", RECORD_ORDER)
    return merge.upsert(products_table(spark, data_dir), first, "sku")


def _replay_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    records = staged_records(read_table(spark, data_dir, "feed_rows"))
    return products_table(spark, data_dir), records, read_table(spark, data_dir, "feed_deliveries")


def ingest_deliveries_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products after replaying every staged delivery as one run, in arrival order."""
    products, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.replay_in_order(products, records, deliveries).select(*PRODUCT_COLUMNS)


def ingest_deliveries_in_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary after refreshing it (stale names kept) after every replayed run."""
    products, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.replay_summary(products, summary_table(spark, data_dir), records, deliveries)


def products_by_delivery_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key of the replayed table, the delivery that last wrote it, or NULL."""
    products, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.replay_lineage(products, records, deliveries)


def resent_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-sent file: rows its run rewrites with equal values, and rows it changes back."""
    return dl.resent_impact(*_replay_inputs(spark, data_dir))


def records_kept_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: how many of its records the replayed products still hold."""
    _, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.kept_records(records, deliveries)


def late_file_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products rows that late files set back to older values, with the newest export's values."""
    _, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.late_repairs(records, deliveries)


def delivery_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log of the replay: per staged file, repeated keys, rows added and changed, and the sizes of both tables."""
    products, records, deliveries = _replay_inputs(spark, data_dir)
    return dl.run_reports(products, summary_table(spark, data_dir), records, deliveries)
