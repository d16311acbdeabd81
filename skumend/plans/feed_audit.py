"""Audits of the staged feed and its delivery manifest.

Profiles of hot and repeated keys, spelling variants, sketches that size a
merge without exact distinct counts, and reconciliation of the file
manifest against what was staged or received.  Each function takes a
session and the folder holding the feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators import deliveries as dl
from skumend.operators import profile, similar
from skumend.sources.feed import feed_batch, read_table, staged_deliveries, staged_records
from skumend.sources.tables import scratch_dir, write_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows")


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL buyer names in the feed."""
    return profile.approx_distinct(_rows(spark, data_dir), "name", "distinct_names")


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs in the feed, to size the merge."""
    return profile.approx_distinct(_rows(spark, data_dir), "sku", "distinct_skus")


def approx_distinct_skus_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, an estimate of its distinct SKUs."""
    return profile.approx_distinct_by(_rows(spark, data_dir), "delivery_id", "sku", "distinct_skus")


def approx_top_repeated_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs holding at least 1% of the staged records."""
    records = staged_records(_rows(spark, data_dir))
    return profile.heavy_hitters(records, "sku", 0.01, "n_records")


def top_repeated_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 SKUs with the most staged records and their share of the batch."""
    return profile.top_keys(feed_batch(_rows(spark, data_dir)), "sku", 20)


def duplicate_sku_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated SKU: records, distinct names and texts, exact copies."""
    return profile.repeated_key_profile(feed_batch(_rows(spark, data_dir)), "sku")


def duplicates_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: records, distinct SKUs, surplus repeats and re-staged rows."""
    rows = _rows(spark, data_dir)
    return profile.per_delivery_duplicates(rows, staged_records(rows))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer names that differ only by case, spacing or Unicode composition."""
    return profile.spelling_variants(feed_batch(_rows(spark, data_dir)), "name", "buyer_name", "normal_name")


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that differ only by case or outer spaces."""
    return profile.spelling_variants(feed_batch(_rows(spark, data_dir)), "sku", "sku", "normal_sku")


def buyer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: records, files, and first and last export time of those files."""
    records = staged_records(_rows(spark, data_dir))
    return profile.activity_span(records, read_table(spark, data_dir, "feed_deliveries"), "name")


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus received records per delivered file, with a verdict."""
    return dl.reconcile(
        read_table(spark, data_dir, "feed_deliveries"),
        _rows(spark, data_dir),
        read_table(spark, data_dir, "feed_text"),
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files whose records equal those of an earlier-arrived file."""
    return dl.resent(_rows(spark, data_dir), read_table(spark, data_dir, "feed_deliveries"))


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after a later-exported file of the same source."""
    return dl.overtaken(read_table(spark, data_dir, "feed_deliveries"))


def feed_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records per source and export hour (the batch form of the volume monitor)."""
    records = staged_records(_rows(spark, data_dir)).select("delivery_id")
    files = read_table(spark, data_dir, "feed_deliveries").select("delivery_id", "source", "exported_at")
    return (
        records.join(files, "delivery_id")
        .groupBy("source", F.date_trunc("hour", "exported_at").alias("export_hour"))
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )


def partly_resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files that hold more than half of the content of an earlier file."""
    staged = staged_deliveries(read_table(spark, data_dir, "feed_deliveries"))
    # NULL and the empty string differ in JSON.
    value = F.unhex(F.md5(F.to_json(F.struct("name", "sku", "description")).cast("binary"))).alias("value")
    contents = _rows(spark, data_dir).join(staged, "delivery_id", "left_semi").select(F.col("delivery_id").alias("id"), value).distinct()
    found = similar.mostly_contained(contents, staged.select(F.col("delivery_id").alias("id"), F.col("delivered_at").alias("at")))
    return found.select(F.col("id").alias("delivery_id"), "earlier_id", F.col("earlier_size").alias("earlier_records"), F.col("size").alias("records"), "shared")


def buyer_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer names one typing slip apart, with how many staged records carry each."""
    counts = staged_records(_rows(spark, data_dir)).where("name is not null").groupBy("name").agg(F.count("*").alias("records"))
    pairs = similar.one_edit_apart(counts.select("name"))
    others = counts.select(F.col("name").alias("similar_name"), F.col("records").alias("similar_records"))
    return pairs.join(counts, "name").join(others, "similar_name").select("name", "similar_name", "records", "similar_records")


def distinct_skus_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SKUs for any range of export dates, from one stored digest per date."""
    files = staged_deliveries(read_table(spark, data_dir, "feed_deliveries")).select("delivery_id", F.to_date("exported_at").alias("day"))
    sketches = profile.daily_sketches(_rows(spark, data_dir).join(files, "delivery_id"), "day", "sku")
    stored = write_table(sketches, scratch_dir(spark, "sketches"))
    return profile.distinct_between(stored).withColumnRenamed("distinct_values", "distinct_skus")


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than a day in which an upstream system delivered no file."""
    return dl.silences(read_table(spark, data_dir, "feed_deliveries"))
