"""Jobs about how products came to be what they are: periods, lookups in time, files taken back, changes between versions.

Each function takes a session and the folder holding the feed tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators import deliveries as dl
from skumend.operators import history
from skumend.operators.keys import first_per_new_key
from skumend.operators.merge import upsert
from skumend.operators.summary import count_by
from skumend.plans.ingest import rekeyed_batch
from skumend.schemas import PRODUCT, PRODUCT_COLUMNS, RECORD_ORDER
from skumend.sources.buckets import create_buckets, differences, upsert_buckets
from skumend.sources.feed import RECORD_ID, products_table, read_table, staged_deliveries, staged_records
from skumend.sources.tables import Version, VersionWriter, scratch_dir, write_table


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.all_writes(staged_records(read_table(spark, data_dir, "feed_rows")), read_table(spark, data_dir, "feed_deliveries"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each product kept its name and description, over the replay of all staged files."""
    return history.product_periods(products_table(spark, data_dir), _writes(spark, data_dir))


def product_values_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each SKU in a staged file, what products held when the sender exported the file."""
    exported = staged_deliveries(read_table(spark, data_dir, "feed_deliveries")).select("delivery_id", F.col("exported_at").alias("at"))
    sent = read_table(spark, data_dir, "feed_rows").select("delivery_id", "sku").distinct().join(exported, "delivery_id")
    found = history.values_at(products_table(spark, data_dir), _writes(spark, data_dir), sent)
    return found.select("delivery_id", "sku", "present", "name", "description", "last_delivery_id")


def largest_file(records: DataFrame, deliveries: DataFrame) -> str | None:
    """Name of the staged file with the most records, on a tie that of the smallest delivery; None if there is none."""
    sizes = records.groupBy("delivery_id").agg(F.count_distinct("line_no").alias("n"))
    staged = staged_deliveries(deliveries).select("delivery_id", "file_name").join(sizes, "delivery_id", "left")
    row = staged.orderBy(F.desc_nulls_last("n"), "delivery_id").first()
    return row and row["file_name"]


def apply_deliveries(spark: SparkSession, data_dir: str, path: str) -> Version:
    """Replay all staged deliveries into a version at ``path`` from which any one file can be taken back.

    ``last_writes`` keeps for each key the last write and the last by another file.
    """
    writer = VersionWriter(spark, path)
    writes = _writes(spark, data_dir)
    two = writer.write("last_writes", history.last_two_writes(writes, read_table(spark, data_dir, "feed_deliveries")))
    last = two.where("place = 1").select(*PRODUCT_COLUMNS)
    writer.write("counts", count_by(writer.write("products", upsert(products_table(spark, data_dir), last))))
    return writer.commit()


def take_back_file(spark: SparkSession, version: Version, given: DataFrame, file_name: str, path: str) -> Version:
    """Store at ``path`` what ``version`` would be without one file; ``given`` are the products before all deliveries.

    ``version`` stays as it is.
    """
    writer = VersionWriter(spark, path)
    products = writer.write("products", history.without_file(given, version.read(spark, "last_writes"), file_name))
    writer.write("counts", count_by(products))
    return writer.commit()


def products_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products after all staged files were applied and the largest one, with its re-sent copies, was taken back."""
    given = products_table(spark, data_dir)
    file_name = largest_file(read_table(spark, data_dir, "feed_rows"), read_table(spark, data_dir, "feed_deliveries"))
    if file_name is None:
        return given
    applied = apply_deliveries(spark, data_dir, scratch_dir(spark, "version"))
    return take_back_file(spark, applied, given, file_name, scratch_dir(spark, "version")).read(spark, "products")


#: Products in one bucket when a table is created; runs may add as many again.
BUCKET_ROWS = 500_000


def changes_by_run(
    spark: SparkSession, products: DataFrame, batches: Sequence[DataFrame], record_id: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Merge batches one after another into ``products`` and list what each run changed.

    Every run renames its repeated SKUs and stores a version of its own.  Columns:
    ``version`` (from 1), ``sku``, ``change``, and the values before and after.
    A batch that has the columns ``record_id`` is a stored table (see ``rekeyed_batch``).
    """
    buckets = max(16, products.count() // BUCKET_ROWS)
    version = create_buckets(products.select(*PRODUCT_COLUMNS), scratch_dir(spark, "products"), buckets=buckets)
    found = None
    for number, batch in enumerate(batches, start=1):
        _, rekeyed = rekeyed_batch(batch, record_id if set(record_id) <= set(batch.columns) else ())
        first = first_per_new_key(write_table(rekeyed, scratch_dir(spark, "rekeyed")), "sku", RECORD_ORDER)
        before, version = version, upsert_buckets(spark, version, scratch_dir(spark, "products"), first.select(*PRODUCT_COLUMNS))
        changed = differences(spark, before, version, PRODUCT).select(F.lit(number).alias("version"), "*")
        found = changed if found is None else found.unionByName(changed)
    return found.select("version", "sku", "change", "old_name", "old_description", "name", "description")
