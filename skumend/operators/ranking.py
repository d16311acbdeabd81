"""Skew-safe positions and running totals within groups.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, and adaptive execution does not split window partitions.  That is right
for ordinary keys, but a product feed has hot ones (a gift card SKU can hold a
large share of all records) that would make one task do a large part of the job.

``occurrence_number`` therefore counts the rows of each group first.  Groups
larger than an average task are numbered apart from the rest:

1. Identical rows are collapsed into one row with a count (map-side combine).
2. Rows are range-partitioned on ``(group, order)``, so a hot group is split
   over many contiguous ranges, each in its own task.
3. The range-partitioned rows are checkpointed, fixing each row's range.
4. A running total is taken inside each (range, group) slice, and the totals
   of the slices of the same group in earlier ranges are added as an offset.
   There are at most ``numPartitions`` slices per group, so the offset step is
   small and balanced too.
5. Collapsed rows are expanded again in pieces of bounded length, dealt over
   all tasks, so one record repeated without end is no burden for any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skumend.functions.columns import asc_last, null_last_struct
from skumend.sources.tables import ensure_checkpoint_dir

_PID = "_range_part"
#: A group of at most this many rows is always numbered in one task.
HOT_ROWS = 500_000
#: Copies of one record that are expanded by one task.
PIECE = 100_000


def materialise(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group up to and
    including this row, rows ordered by ``order`` ascending with NULLs last.

    Rows with equal ``order`` values are taken in an arbitrary but consistent
    order.  NULL group values form one group.  The result has the columns of
    ``df`` plus ``out``.
    """
    group = list(group)
    n = _partitions(df, num_partitions)
    # The range id depends on sampled bounds, so it is computed once and
    # materialised: every branch below (and any task retried after an
    # executor loss) then sees the same ids.
    ranged = materialise(
        df.repartitionByRange(n, *asc_last(group + list(order))).withColumn(_PID, F.spark_partition_id())
    )
    slice_w = (
        Window.partitionBy(_PID, *group)
        .orderBy(*asc_last(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_local", F.sum(weight).over(slice_w))

    # Only a group that is first or last in its range can continue in another
    # range, so at most 2 * n groups need an offset.  Their per-range totals
    # are at most 3 * n rows: small enough to broadcast whatever the data size.
    ends = ranged.groupBy(_PID).agg(
        F.min(null_last_struct(group)).alias("_lo"), F.max(null_last_struct(group)).alias("_hi")
    )
    boundary = (
        ends.select(F.explode(F.array("_lo", "_hi")).alias("_g"))
        .select(*[F.col(f"_g.{g}").alias(g) for g in group])
        .distinct()
    )
    touching = ranged.join(
        F.broadcast(boundary), [ranged[g].eqNullSafe(boundary[g]) for g in group], "left_semi"
    )
    totals = touching.groupBy(_PID, *group).agg(F.sum(weight).alias("_slice_total"))
    before_w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_slice_total").over(before_w)).where(
        F.col("_offset").isNotNull()
    )
    offsets = offsets.select(
        F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group], "_offset"
    )

    cond = [local[_PID] == offsets["_o_pid"]] + [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group]
    joined = local.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(offsets["_offset"], F.lit(0))).cast("long").alias(out),
    )


def hot_groups(df: DataFrame, group: Sequence[str], num_partitions: int, hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """Values of ``group`` with more than ``hot_rows`` rows and more than an average task has; None if there are none.

    There are fewer of them than partitions, so they can always be broadcast.
    ``df`` is read once: the few groups above ``hot_rows`` are kept beside the totals.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    large = F.collect_list(F.when(F.col("_rows") > hot_rows, F.struct(*group, "_rows"))).alias("large")
    found = materialise(sizes.agg(F.sum("_rows").alias("total"), F.max("_rows").alias("largest"), large))
    total, largest = found.select("total", "largest").first()
    least = max(hot_rows, (total or 0) // num_partitions)
    if (largest or 0) <= least:
        return None
    return found.select(F.explode("large").alias("g")).where(F.col("g._rows") > least).select(*[F.col("g")[c].alias(c) for c in group])


def _spread_numbers(df: DataFrame, group: list[str], order: list[str], out: str, num_partitions: int) -> DataFrame:
    """Positions within groups that are too large for one task."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(counted, group, order, "_n", "_end", num_partitions)
    # The collapsed row covers positions _end - _n + 1 .. _end.
    first = F.explode(F.sequence(F.col("_end") - F.col("_n") + 1, F.col("_end"), F.lit(PIECE).cast("long")))
    pieces = ranked.select("*", first.alias("_first")).repartition(num_partitions, *group, "_first")
    last = F.least(F.col("_first") + PIECE - 1, F.col("_end"))
    return pieces.select(*df.columns, F.explode(F.sequence("_first", last)).alias(out))


def occurrence_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str] | None = None,
    out: str = "rn",
    num_partitions: int | None = None,
    hot_rows: int = HOT_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each group 1..n in ``order`` (ascending, NULLs last).

    ``order`` defaults to every other column in schema order, so only fully
    identical rows tie, and those are interchangeable: the result does not
    depend on partitioning.  NULL group values form one group.  Returns the
    columns of ``df`` plus ``out`` (bigint), one row per input row.

    With ``distinct``, copies of a row count once. They are dropped where the
    rows of a group have come together anyway, which saves a shuffle.
    """
    group = list(group)
    if order is None:
        order = [c for c in df.columns if c not in group]
    order = [*order, *(c for c in df.columns if c not in group and c not in order)]
    n = _partitions(df, num_partitions)
    hot = hot_groups(df, group, n, hot_rows)
    ordered = Window.partitionBy(*group).orderBy(*(asc_last(order) or [F.lit(1)]))
    number = F.row_number().over(ordered).cast("long").alias(out)

    def once(rows: DataFrame) -> DataFrame:
        return rows.repartition(*group).distinct() if distinct else rows

    if hot is None:
        return once(df).select("*", number)
    hot = F.broadcast(hot.select(*[F.col(g).alias(f"_hot_{g}") for g in group]))
    same = [df[g].eqNullSafe(hot[f"_hot_{g}"]) for g in group]
    ordinary, large = once(df.join(hot, same, "left_anti")), df.join(hot, same, "left_semi")
    large = large.distinct() if distinct else large
    return ordinary.select("*", number).unionByName(_spread_numbers(large, group, order, out, n))
