"""Ingest that overwrites no purchase: every record of every new file joins products.

The plain job replaces a product when a later batch holds its key, so earlier
purchases are lost.  Here each record gets a free key of its own.  Upserts
make a repeated run harmless in the plain job; this one has to remember which
files it has applied instead, and leaves out files that were sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators.deliveries import resent
from skumend.operators.keys import free_keys
from skumend.operators.summary import count_by
from skumend.plans.ingest import NullKeyError, empty_products
from skumend.schemas import PRODUCT_COLUMNS
from skumend.sources.feed import products_table, read_table, staged_deliveries, staged_records
from skumend.sources.tables import Version, VersionWriter, committed, scratch_dir

#: Files in the order of their arrival, then records in the order of the file.
ARRIVAL = ["delivered_at", "delivery_id", "line_no"]


def keep_all_purchases(
    feed_rows: DataFrame,
    deliveries: DataFrame,
    out_dir: str,
    prev_dir: str | None = None,
    prev_products: DataFrame | None = None,
) -> Version:
    """Add the records of all new staged files to the products and commit a new version at ``out_dir``.

    The previous products come from the version at ``prev_dir``, or from
    ``prev_products``, or are empty; their rows stay as they are.  The version holds

    - ``applied``: every file seen so far; ``original_id`` names the earlier
      file that one repeats, whose records are then not added again,
    - ``staging``: the records of the new files as sent,
    - ``products`` and ``summary``: the new products and their count per buyer.

    A NULL key in a new file raises ``NullKeyError`` before anything is written.
    """
    spark = feed_rows.sparkSession
    staged = staged_deliveries(deliveries)
    new, applied = staged, None
    if prev_dir is not None:
        previous = committed(spark, prev_dir)
        if previous is None:
            raise FileNotFoundError(f"{prev_dir} holds no committed version")
        prev_products, applied = previous.read(spark, "products"), previous.read(spark, "applied")
        new = staged.join(applied, "delivery_id", "left_anti")
    if not feed_rows.where("sku is null").join(new, "delivery_id", "left_semi").isEmpty():
        raise NullKeyError("a new file holds a record with a NULL sku")
    products = empty_products(spark) if prev_products is None else prev_products.select(*PRODUCT_COLUMNS)

    writer = VersionWriter(spark, out_dir)
    copies = resent(feed_rows, deliveries).select("delivery_id", "original_id")
    seen = new.select("delivery_id", "delivered_at").join(copies, "delivery_id", "left").withColumn("new", F.lit(True))
    if applied is not None:
        seen = seen.unionByName(applied.withColumn("new", F.lit(False)))
    seen = writer.write("applied", seen)
    first_sent = seen.where("new and original_id is null").select("delivery_id", "delivered_at")
    batch = writer.write("staging", staged_records(feed_rows).join(first_sent, "delivery_id"))
    added = free_keys(batch, products, "sku", ARRIVAL).select(*PRODUCT_COLUMNS)
    written = writer.write("products", products.unionByName(added))
    writer.write("summary", count_by(written))
    return writer.commit()


def ingest_keep_all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every purchase of the staged feed to the stored products; returns the new products."""
    rows, deliveries = read_table(spark, data_dir, "feed_rows"), read_table(spark, data_dir, "feed_deliveries")
    out_dir = scratch_dir(spark, "version")
    return keep_all_purchases(rows, deliveries, out_dir, prev_products=products_table(spark, data_dir)).read(spark, "products")
