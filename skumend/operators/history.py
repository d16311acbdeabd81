"""The products table over time: what each key held when, and what it would hold without some file.

Deliveries take effect one after another, by ``(delivered_at, delivery_id)``.  All
functions start from ``writes``, the rows each delivery upserts (see
``deliveries.all_writes``).  A delivery writes a key at most once, so the events of
one key are no more than there are deliveries, however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumend.schemas import PRODUCT_COLUMNS

_ORDER = ["delivered_at", "delivery_id"]


def last_two_writes(writes: DataFrame, files: DataFrame) -> DataFrame:
    """Per key the last write, and the last one by another file: what remains if one file is taken back.

    ``files`` is ``(delivery_id, file_name)``; the result has the columns of
    ``writes``, ``file_name`` and ``place`` (1 or 2).
    """
    columns = [*PRODUCT_COLUMNS, *_ORDER, "file_name"]
    named = writes.join(files.select("delivery_id", "file_name"), "delivery_id")
    last = named.groupBy("sku", "file_name").agg(F.max(F.struct(*_ORDER, "name", "description")).alias("_w"))
    last = last.select("sku", "file_name", "_w.*")
    latest = Window.partitionBy("sku").orderBy(*[F.desc(c) for c in _ORDER])
    return last.withColumn("place", F.row_number().over(latest)).where("place <= 2").select(*columns, "place")


def without_file(products: DataFrame, last_two: DataFrame, file_name: str) -> DataFrame:
    """``products`` after all deliveries but those of one file.

    A key last written by the file gets back the values before it, by another
    file or in ``products``; a key that only the file brought is gone.
    """
    others = last_two.where(F.col("file_name") != file_name)
    rest = others.groupBy("sku").agg(F.min(F.struct("place", "name", "description")).alias("_w"))
    rest = rest.select("_w.name", "sku", "_w.description")
    return products.select(*PRODUCT_COLUMNS).join(rest, "sku", "left_anti").select(*PRODUCT_COLUMNS).unionByName(rest)


def product_periods(products: DataFrame, writes: DataFrame) -> DataFrame:
    """The periods in which each key kept its name and description.

    Columns: ``sku``, ``version`` (from 1), ``name``, ``description``,
    ``valid_from`` (NULL: since before the first delivery), ``valid_to`` (NULL:
    until now) and ``delivery_id``, which brought the values.  Of deliveries at
    the same time only the last counts, and equal values begin no new period.
    """
    values = F.struct("name", "description").alias("value")
    last = writes.groupBy("sku", "delivered_at").agg(F.max(F.struct("delivery_id", "name", "description")).alias("_w"))
    last = last.select("sku", F.col("delivered_at").alias("valid_from"), "_w.delivery_id", F.struct("_w.name", "_w.description").alias("value"))
    states = last.unionByName(products.select("sku", values), allowMissingColumns=True)
    in_time = Window.partitionBy("sku").orderBy(F.asc_nulls_first("valid_from"))
    states = states.withColumns({"_before": F.lag("value").over(in_time), "version": F.row_number().over(in_time)})
    begun = states.where((F.col("version") == 1) | ~F.col("value").eqNullSafe(F.col("_before")))
    return begun.select(
        "sku",
        F.row_number().over(in_time).alias("version"),
        "value.name",
        "value.description",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "delivery_id",
    )


def values_at(products: DataFrame, writes: DataFrame, moments: DataFrame) -> DataFrame:
    """What ``products`` held at given moments, for ``moments(sku, at, ..)``.

    Adds ``present``, ``name``, ``description`` and ``last_delivery_id`` (NULL if no
    delivery had written the key by then).  A delivery counts from its
    ``delivered_at`` on.  Writes and moments of a key are put in one order of time,
    in which each moment sees the last write before it; no pairs are formed.
    """
    asked = [c for c in moments.columns if c not in ("sku", "at")]
    write = F.struct("delivery_id", "name", "description").alias("_write")
    events = writes.select("sku", F.col("delivered_at").alias("at"), F.lit(0).alias("_kind"), F.col("delivery_id").alias("_id"), write)
    lookups = moments.select("sku", "at", F.lit(1).alias("_kind"), F.struct(*asked).alias("_asked"))
    before = Window.partitionBy("sku").orderBy("at", "_kind", "_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.unionByName(lookups, allowMissingColumns=True).withColumn("_write", F.last("_write", ignorenulls=True).over(before))
    given = products.select("sku", F.struct("name", "description").alias("_given"))
    found = seen.where("_kind = 1").join(given, "sku", "left")
    held = lambda c: F.when(F.col("_write").isNotNull(), F.col(f"_write.{c}")).otherwise(F.col(f"_given.{c}")).alias(c)
    present = (F.col("_write").isNotNull() | F.col("_given").isNotNull()).alias("present")
    return found.select("sku", "at", "_asked.*", present, held("name"), held("description"), F.col("_write.delivery_id").alias("last_delivery_id"))
