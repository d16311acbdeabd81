"""Jobs over products and the stored per-buyer summary.

Counting, refreshing and auditing the summary, the quick-look getters, and
distribution reports of products per buyer.  Each function takes a session
and the folder holding ``products`` and ``product_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators import keys, profile
from skumend.operators import summary as sm
from skumend.plans.ingest import read_version
from skumend.sources.feed import products_table, summary_table
from skumend.sources.tables import scratch_dir


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per buyer, NULL names as one group: the fresh summary figures."""
    return sm.count_by(products_table(spark, data_dir), "name")


def count_by_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 buyers with their full live counts."""
    return sm.count_by_preview(products_table(spark, data_dir), 20, "name")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 rows of products."""
    return sm.preview(products_table(spark, data_dir), 20)


def summary_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 stored summary rows by buyer name (code point order, NULLs last)."""
    return sm.summary_top_k(summary_table(spark, data_dir), 20, "name")


def summary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summary rows with counts replaced by live recounts where the name is live."""
    return sm.summary_update(summary_table(spark, data_dir), count_by(spark, data_dir), "name")


def summary_new_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live buyers the stored summary lacks, with their counts."""
    return sm.summary_new_groups(summary_table(spark, data_dir), count_by(spark, data_dir), "name")


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary refreshed from a full recount, stale names kept."""
    return sm.refresh_summary(summary_table(spark, data_dir), count_by(spark, data_dir), "name")


def refresh_summary_drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new summary version holding just the full recount of products.

    Written to a fresh folder under the shared folder; the stored summary is
    only read.
    """
    fresh = sm.refresh_summary(summary_table(spark, data_dir), count_by(spark, data_dir), "name", drop_stale=True)
    path = scratch_dir(spark, "summary")
    fresh.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stale_summary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summary rows whose buyer holds no product any more."""
    return sm.stale_names(summary_table(spark, data_dir), products_table(spark, data_dir), "name")


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus live count per buyer, flagged ok, wrong, missing or stale."""
    return sm.summary_drift(summary_table(spark, data_dir), products_table(spark, data_dir), "name")


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 buyers holding the most products, ranked."""
    return sm.top_groups(products_table(spark, data_dir), 20, "name")


def products_per_name_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each count k, how many buyers hold exactly k products."""
    return sm.count_histogram(products_table(spark, data_dir), "name")


def approx_products_per_name_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of products per buyer."""
    return profile.approx_count_quantiles(products_table(spark, data_dir), "name")


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original SKU, its ``-dup-N`` variants in products."""
    return profile.duplicate_families(products_table(spark, data_dir), "sku")


def summary_in_name_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary as an alphabetical list in dictionary order, with positions."""
    return sm.in_name_order(summary_table(spark, data_dir), "name")


def table_counts(products: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: products rows, surplus duplicate keys in products, summary rows."""
    rows = sm.row_count(products, "product_rows")
    dups = keys.duplicate_count(products, "sku").select(F.col("duplicates").alias("duplicate_keys"))
    srows = sm.row_count(summary, "summary_rows")
    # Three one-row aggregates side by side.
    return rows.crossJoin(dups).crossJoin(srows)


def inspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_counts`` of the tables in ``data_dir``."""
    return table_counts(products_table(spark, data_dir), summary_table(spark, data_dir))


def inspect_versions(spark: SparkSession, data_dir: str, versions: Sequence[str]) -> DataFrame:
    """``table_counts`` of the tables in ``data_dir`` (version 0) and of stored versions, one row each."""
    tables = [(products_table(spark, data_dir), summary_table(spark, data_dir)), *(read_version(spark, v) for v in versions)]
    rows = [table_counts(*t).select(F.lit(n).alias("version"), "*") for n, t in enumerate(tables)]
    return reduce(DataFrame.unionByName, rows)
