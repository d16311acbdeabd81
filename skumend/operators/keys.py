"""Key repair: numbering, renaming and checking repeated product keys.

A staged batch may hold the same SKU many times.  Instead of dropping the
repeats, the first record of a key (in a fixed order) keeps it and the n-th
gets ``key-dup-<n-1>``.  The order is by the other columns ascending with
NULLs last, so the same batch always yields the same keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumend.functions.columns import DUP_MARKER, null_last_struct, suffixed_key
from skumend.operators.ranking import materialise, occurrence_number

#: Up to this many keys are sent to all tasks, so that the tables they are looked up in aren't shuffled for it.
MAX_SENT_KEYS = 1_000_000


def _order(df: DataFrame, key: str, order_by: Sequence[str] | None, partition_by: Sequence[str]) -> list[str]:
    if order_by is not None:
        return list(order_by)
    return [c for c in df.columns if c != key and c not in partition_by]


def number_occurrences(
    df: DataFrame,
    key: str = "sku",
    order_by: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add ``rn``, the position 1..n of each row within its key (and partition)."""
    return occurrence_number(df, [*partition_by, key], _order(df, key, order_by, partition_by), distinct=distinct)


def duplicate_rows(
    df: DataFrame, key: str = "sku", order_by: Sequence[str] | None = None
) -> DataFrame:
    """Every row after the first of its key, with its ``rn`` (2..n)."""
    return number_occurrences(df, key, order_by).where(F.col("rn") > 1)


def rekey_duplicates(
    df: DataFrame,
    key: str = "sku",
    order_by: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    marker: str = DUP_MARKER,
    distinct: bool = False,
) -> DataFrame:
    """Keep every row; the n-th row of a key (n >= 2) gets ``key + marker + (n-1)``.

    With ``partition_by`` the numbering restarts in each partition (for
    example per delivered file).  Generated keys may collide with keys the
    input already held; such repeats are kept, not resolved.  With ``distinct``,
    copies of a row count once.
    """
    numbered = number_occurrences(df, key, order_by, partition_by, distinct)
    return numbered.select(
        *[suffixed_key(F.col(c), F.col("rn"), marker).alias(c) if c == key else F.col(c) for c in df.columns]
    )


def free_keys(
    batch: DataFrame, taken: DataFrame, key: str = "sku", order_by: Sequence[str] | None = None, marker: str = DUP_MARKER
) -> DataFrame:
    """Keep every row of ``batch`` under a key that neither ``taken`` nor another row holds.

    The first row of a key keeps it if ``taken`` lacks it.  The others get
    ``key + marker + number``, counting on from the largest number (of up to
    eighteen digits) that either table already has behind that key.  What is
    known of each key is added up before the shuffle, so a hot key costs no more than others.
    """
    parts = f"(?s)^(.*){re.escape(marker)}([0-9]{{1,18}})\\z"
    held = taken.select(key, F.lit(True).alias("_held"), F.lit(0).cast("long").alias("_last"))
    numbers = taken.select(key).unionByName(batch.select(key)).where(F.col(key).rlike(parts)).select(
        F.regexp_extract(key, parts, 1).alias(key),
        F.lit(False).alias("_held"),
        F.regexp_extract(key, parts, 2).cast("long").alias("_last"),
    )
    known = held.unionByName(numbers).groupBy(key).agg(F.max("_held").alias("_held"), F.max("_last").alias("_last"))
    rows = number_occurrences(batch, key, order_by).join(known, key, "left").na.fill({"_held": False, "_last": 0})
    occurrence = F.when((F.col("rn") == 1) & ~F.col("_held"), 1).otherwise(F.col("_last") + F.col("rn") + F.col("_held").cast("int"))
    return rows.select(*[suffixed_key(F.col(c), occurrence, marker).alias(c) if c == key else F.col(c) for c in batch.columns])


def distinct_on(
    df: DataFrame,
    key: str = "sku",
    order_by: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """One row per key (and partition): the first in ``order_by`` (NULLs last).

    Runs as a ``min`` over an ordered struct, so the rows of a hot key are
    combined before the shuffle instead of being sorted in one task.
    """
    order = _order(df, key, order_by, partition_by)
    rest = [c for c in df.columns if c != key and c not in partition_by and c not in order]
    first = df.groupBy(*partition_by, key).agg(F.min(null_last_struct(order + rest)).alias("_first"))
    return first.select(
        *[F.col(c) if c == key or c in partition_by else F.col(f"_first.{c}").alias(c) for c in df.columns]
    )


def first_per_new_key(
    rekeyed: DataFrame, key: str = "sku", order_by: Sequence[str] | None = None, marker: str = DUP_MARKER
) -> DataFrame:
    """``distinct_on`` for a stored result of ``rekey_duplicates``.

    A key without ``marker`` is there once, since all further rows of it were
    renamed.  Of the others few clash: only their rows are shuffled.
    """
    marked = F.coalesce(F.contains(F.col(key), F.lit(marker)), F.lit(True))
    clashes = materialise(key_counts(rekeyed.where(marked), key).where("n > 1").select(F.col(key).alias("_clash")))
    if clashes.count() > MAX_SENT_KEYS:
        return rekeyed.where(~marked).unionByName(distinct_on(rekeyed.where(marked), key, order_by))
    same = F.col(key).eqNullSafe(F.col("_clash"))
    single, repeated = (rekeyed.join(F.broadcast(clashes), same, how) for how in ("left_anti", "left_semi"))
    return single.unionByName(distinct_on(repeated, key, order_by))


def key_counts(df: DataFrame, key: str = "sku") -> DataFrame:
    """``(key, n)``: rows per key value, NULL as one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def key_violations(df: DataFrame, key: str = "sku") -> DataFrame:
    """Key values that break a primary-key rule: NULL, or held by more than one row."""
    return key_counts(df, key).where(F.col(key).isNull() | (F.col("n") > 1))


def duplicate_count(df: DataFrame, key: str = "sku") -> DataFrame:
    """One row ``duplicates``: rows minus distinct key values (NULL as one value).

    Three rows of one key give 2; an empty input gives 0.
    """
    per_key = key_counts(df, key)
    return per_key.agg(
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicates")
    )


def suffix_collisions(rekeyed: DataFrame, key: str = "sku") -> DataFrame:
    """Keys still held by more than one row after one renaming pass."""
    return key_counts(rekeyed, key).where(F.col("n") > 1)


def rekey_until_unique(
    df: DataFrame,
    key: str = "sku",
    order_by: Sequence[str] | None = None,
    marker: str = DUP_MARKER,
) -> DataFrame:
    """Repeat renaming passes until no non-NULL key is held twice.

    The first pass renames the whole input.  Later ones change only rows whose
    key still repeats, the few collision groups: these are stored anew, and all
    others stay where the first pass stored them.  The folder for both is the
    session's ``spark.checkpoint.dir``.  NULL keys are left as they are.  Every
    pass gives at least one more row of each repeated key its final suffix, so
    the passes come to an end.
    """
    order = _order(df, key, order_by, ())
    current = materialise(rekey_duplicates(df, key, order, (), marker))
    while True:
        repeated = materialise(key_counts(current.where(F.col(key).isNotNull()), key).where(F.col("n") > 1).select(key))
        if repeated.isEmpty():
            return current
        clashing = current.join(repeated, key, "left_semi").select(*df.columns)
        renamed = materialise(rekey_duplicates(clashing, key, order, (), marker))
        current = current.join(repeated, key, "left_anti").select(*df.columns).unionByName(renamed)
