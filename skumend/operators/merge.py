"""Keyed merges of a repaired batch into the products table.

The upsert replaces a matched row wholly (even by NULLs), adds new keys and
deletes nothing.  Because a match replaces every non-key column, the merge is
one anti join plus a union: it never needs a full outer join, and the batch
side can be broadcast by adaptive execution when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(target: DataFrame, source: DataFrame, key: str = "sku") -> DataFrame:
    """Rows of ``source`` whose key ``target`` does not hold."""
    return source.join(target.select(key), key, "left_anti").select(*source.columns)


def update_matched(target: DataFrame, source: DataFrame, key: str = "sku") -> DataFrame:
    """``target`` with rows whose key ``source`` holds overwritten by ``source``.

    No row is added or removed.  ``source`` must hold each key once.
    """
    payload = [c for c in target.columns if c != key]
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in payload]).withColumn("_hit", F.lit(True))
    joined = target.join(src, key, "left")
    return joined.select(
        *[
            F.col(c) if c == key else F.when(F.col("_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def upsert(target: DataFrame, source: DataFrame, key: str = "sku") -> DataFrame:
    """Replace matched rows wholly, add the others, delete nothing.

    ``source`` must hold each key once (see ``keys.distinct_on``).
    """
    kept = target.join(source.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def change_classes(
    target: DataFrame, source: DataFrame, key: str = "sku", compare: Sequence[str] | None = None
) -> DataFrame:
    """``(key, change)`` for every key of either side.

    ``inserted`` (source only), ``untouched`` (target only), ``unchanged``
    (both, equal values with NULL equal to NULL) or ``changed``.
    """
    compare = list(compare) if compare is not None else [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in compare]).withColumn("_in_t", F.lit(True))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in compare]).withColumn("_in_s", F.lit(True))
    both = t.join(s, key, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    change = (
        F.when(F.col("_in_t").isNull(), "inserted")
        .when(F.col("_in_s").isNull(), "untouched")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return both.select(key, change.alias("change"))


def change_counts(classes: DataFrame) -> DataFrame:
    """One row tallying ``change_classes``."""
    return classes.agg(
        *[
            F.count(F.when(F.col("change") == c, 1)).cast("long").alias(c)
            for c in ("inserted", "changed", "unchanged", "untouched")
        ]
    )


def group_changes(before: DataFrame, after: DataFrame, group: str = "name", key: str = "sku") -> DataFrame:
    """Per group whose set of keys changed: its rows before and after, and the keys gained and lost.

    NULL is a group of its own.  Both tables are added up together, so nothing is joined.
    """
    sides = before.select(group, key, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(group, key, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    held = sides.groupBy(group, key).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    changes = held.groupBy(group).agg(
        F.sum("_b").alias("products_before"),
        F.sum("_a").alias("products_after"),
        F.count_if(F.col("_b") == 0).alias("gained"),
        F.count_if(F.col("_a") == 0).alias("lost"),
    )
    return changes.where("gained + lost > 0")
