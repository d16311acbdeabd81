"""The per-buyer summary: counting, refreshing and auditing it.

The summary is ``(name, no_of_products)``.  It is refreshed by a full
recount of products: stored rows whose name matches a fresh one give way to
it (NULL matching NULL), fresh names are added, and stale names keep their
count unless ``drop_stale`` is asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumend.functions.columns import asc_last
from skumend.operators.ranking import materialise


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row: the number of rows of ``df`` (a partial and a final aggregate, no data moved)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(out))


def count_by(df: DataFrame, group: str = "name", out: str = "no_of_products") -> DataFrame:
    """Rows per group value as a 32-bit integer; NULL forms one group.

    Runs as a partial plus final hash aggregate, reading only ``group``.
    The cast fails loudly (ANSI mode) if a count exceeds the integer range.
    """
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias(out))


def _matches(summary: DataFrame, fresh: DataFrame, group: str, how: str) -> DataFrame:
    return summary.join(fresh.select(group), summary[group].eqNullSafe(fresh[group]), how).select(
        *[summary[c] for c in summary.columns]
    )


def summary_update(summary: DataFrame, fresh: DataFrame, group: str = "name") -> DataFrame:
    """Each stored row, its count replaced by the fresh count of the same name.

    No row is added or removed; repeated stored NULL rows all take the fresh
    NULL count.
    """
    f = fresh.select(F.col(group).alias("_g"), F.col("no_of_products").alias("_fresh"))
    joined = summary.join(f, summary[group].eqNullSafe(f["_g"]), "left")
    return joined.select(
        summary[group],
        F.coalesce(F.col("_fresh"), summary["no_of_products"]).cast("int").alias("no_of_products"),
    )


def summary_new_groups(summary: DataFrame, fresh: DataFrame, group: str = "name") -> DataFrame:
    """Fresh rows whose name the stored summary lacks (NULL matching NULL)."""
    return fresh.join(summary.select(group), fresh[group].eqNullSafe(summary[group]), "left_anti").select(
        *[fresh[c] for c in fresh.columns]
    )


def refresh_summary(
    summary: DataFrame, fresh: DataFrame, group: str = "name", drop_stale: bool = False
) -> DataFrame:
    """Upsert fresh counts into the stored summary.

    Stored rows matching a fresh name are replaced, the rest kept (stale
    names keep their count); with ``drop_stale`` the result is just the
    fresh counts, which add up to the products row count.
    """
    fresh = fresh.select(group, F.col("no_of_products").cast("int").alias("no_of_products"))
    if drop_stale:
        return fresh
    kept = _matches(summary, fresh, group, "left_anti").select(
        group, F.col("no_of_products").cast("int").alias("no_of_products")
    )
    return kept.unionByName(fresh)


def stale_names(summary: DataFrame, table: DataFrame, group: str = "name") -> DataFrame:
    """Stored summary rows whose name no row of ``table`` holds (NULL matching NULL)."""
    live = table.select(group).distinct()
    return summary.join(live, summary[group].eqNullSafe(live[group]), "left_anti").select(
        *[summary[c] for c in summary.columns]
    )


def summary_drift(summary: DataFrame, table: DataFrame, group: str = "name") -> DataFrame:
    """Stored versus live count per name, with a status.

    ``missing`` (live but not stored), ``stale`` (stored but no live rows),
    ``ok`` (stored once with the live count) or ``wrong``.
    """
    live = table.groupBy(group).agg(F.count(F.lit(1)).alias("live_count"))
    stored = summary.groupBy(group).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum("no_of_products").cast("long").alias("stored_count")
    )
    both = stored.join(live, stored[group].eqNullSafe(live[group]), "full_outer").select(
        F.coalesce(stored[group], live[group]).alias(group),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.col("stored_count"),
        F.coalesce(F.col("live_count"), F.lit(0)).cast("long").alias("live_count"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("live_count") == 0, "stale")
        .when((F.col("stored_rows") == 1) & (F.col("stored_count") == F.col("live_count")), "ok")
        .otherwise("wrong")
    )
    return both.withColumn("status", status)


def count_histogram(table: DataFrame, group: str = "name") -> DataFrame:
    """For each per-name count k (non-NULL names), how many names hold exactly k rows."""
    per = table.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("no_of_products"))
    return per.groupBy("no_of_products").agg(F.count(F.lit(1)).alias("buyers"))


def top_groups(table: DataFrame, n: int = 20, group: str = "name") -> DataFrame:
    """The ``n`` non-NULL names with the most rows, ties by name; ``rank`` 1..n.

    The top-n is taken with ``orderBy().limit()``, which Spark runs as a
    per-partition top-n merged on the driver (TakeOrderedAndProject), so no
    global sort or single-partition window is needed.
    """
    counts = table.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("no_of_products")
    )
    top = counts.orderBy(F.col("no_of_products").desc(), F.col(group).asc()).limit(n)
    # The window below sees at most n rows.
    w = Window.orderBy(F.col("no_of_products").desc(), F.col(group).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows; not a random sample."""
    return df.limit(n)


def count_by_preview(table: DataFrame, n: int = 20, group: str = "name") -> DataFrame:
    """Any ``n`` groups of a live count, each with its full count."""
    return count_by(table, group).limit(n)


def _by_name(group: str, collation: str | None) -> list[Column]:
    """Order by name, NULL last; names a collation holds equal follow by code point."""
    return [*([F.collate(F.col(group), collation).asc_nulls_last()] if collation else []), *asc_last([group, "no_of_products"])]


def summary_top_k(summary: DataFrame, n: int = 20, group: str = "name", collation: str | None = None) -> DataFrame:
    """First ``n`` summary rows by name ascending, NULLs last.

    The order is by code point, or that of a Spark ``collation`` such as
    ``UNICODE`` (a dictionary) or ``UTF8_LCASE`` (case ignored).
    """
    return summary.orderBy(*_by_name(group, collation)).limit(n)


def listings(products: DataFrame, summary: DataFrame, n: int = 20, collation: str = "UNICODE") -> DataFrame:
    """A look at both tables: ``n`` products, ``n`` live counts per name, and the first ``n`` summary rows.

    Each listing has positions from 1; columns that it lacks are NULL.
    """
    shown = {
        "products": (preview(products, n).select("name", "sku", "description"), asc_last(["sku"])),
        "counts": (count_by_preview(products, n), asc_last(["name"])),
        "summary": (summary_top_k(summary, n, collation=collation), _by_name("name", collation)),
    }
    parts = []
    for listing, (rows, order) in shown.items():
        # The window sees at most n rows.
        position = F.row_number().over(Window.orderBy(*order)).alias("position")
        parts.append(rows.select(F.lit(listing).alias("listing"), position, "*"))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("listing", "position", "name", "sku", "description", "no_of_products")


def in_name_order(summary: DataFrame, group: str = "name") -> DataFrame:
    """All summary rows in dictionary order of the name, with their ``position`` from 1.

    The order is that of the Unicode collation without a language: accents
    and case only decide between otherwise equal names.  Names it holds equal
    follow by code point; NULL comes last.

    The rows are sorted over many tasks and stored; a row's position is its
    place in its task's range plus the rows of all ranges before.
    """
    ranged = materialise(summary.orderBy(*_by_name(group, "UNICODE")).select(group, "no_of_products", F.monotonically_increasing_id().alias("_id")))
    # The upper bits of the id number the range, the lower 33 the rows within it.
    ranged = ranged.select(group, "no_of_products", F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_range").select(
        (F.col("_before") + F.col("_place") + 1).alias("position"), group, "no_of_products"
    )
