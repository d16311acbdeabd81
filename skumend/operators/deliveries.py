"""Delivered files: audits of the manifest and replay of deliveries in arrival order.

Replaying staged deliveries one run at a time is sequential by nature, but
its result is not: a run replaces every row whose key it writes, so the final
table holds, for each key, the row from the last delivery that wrote it.
``replay_winners`` computes exactly that with set operations, so the replay
costs a few shuffles no matter how many deliveries there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumend.functions.columns import asc_last
from skumend.operators.keys import distinct_on, number_occurrences, rekey_duplicates
from skumend.operators.merge import upsert
from skumend.operators.ranking import materialise, running_total
from skumend.operators.summary import count_by
from skumend.schemas import PRODUCT_COLUMNS, RECORD_ORDER

_ORDER = ["delivered_at", "delivery_id"]


def reconcile(deliveries: DataFrame, records: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Declared versus received records per delivery, with a verdict.

    ``records`` are staged records (``delivery_id, line_no``); ``raw_records``
    the raw text of pending files (``delivery_id, record_no``; 0 is the header).
    """
    staged = records.select("delivery_id", "line_no").distinct().groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_staged")
    )
    pending = (
        raw_records.where(F.col("record_no") >= 1)
        .select("delivery_id", "record_no")
        .distinct()
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("_pending"))
    )
    out = deliveries.join(staged, "delivery_id", "left").join(pending, "delivery_id", "left")
    received = F.coalesce(
        F.when(F.col("status") == "staged", F.col("_staged")).otherwise(F.col("_pending")), F.lit(0)
    ).cast("long")
    verdict = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("received"), "ok")
        .when(F.col("received") < F.col("declared_rows"), "short")
        .otherwise("long")
    )
    return (
        out.select("delivery_id", "status", "declared_rows", received.alias("received"))
        .withColumn("verdict", verdict)
    )


def resent(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Staged deliveries whose content equals an earlier-arrived delivery's.

    A delivery's content is the set of its ``(line_no, name, sku,
    description)`` records.  Contents are compared by a 128-bit fingerprint:
    an order-independent sum of two independent 64-bit row hashes plus the
    record count, computed with a hash aggregate per delivery; candidate
    copies are then confirmed record by record.  Deliveries without records
    have equal content.
    """
    rows = records.select("delivery_id", "line_no", "name", "sku", "description").distinct()
    cols = [F.col(c) for c in ("line_no", "name", "sku", "description")]
    marked = [F.coalesce(c.cast("string"), F.lit("\u0000null")) for c in cols]
    h1 = F.xxhash64(*cols, *[c.isNull() for c in cols])
    h2 = F.xxhash64(F.lit("salt"), *marked)
    fp = rows.withColumn("_h1", h1).withColumn("_h2", h2).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
    )
    staged = deliveries.where(F.col("status") == "staged").select("delivery_id", "delivered_at")
    dated = staged.join(fp, "delivery_id", "left").na.fill(0, ["_n"])
    dated = dated.withColumns({s: F.coalesce(s, F.lit(0).cast("decimal(38,0)")) for s in ("_s1", "_s2")})
    firsts = dated.groupBy("_n", "_s1", "_s2").agg(
        F.min(F.struct("delivered_at", "delivery_id")).alias("_orig")
    )
    joined = dated.join(firsts, ["_n", "_s1", "_s2"])
    candidates = joined.where(F.col("delivery_id") != F.col("_orig.delivery_id")).select(
        "delivery_id", F.col("_orig.delivery_id").alias("original_id"), "delivered_at", "_n"
    )
    # Equal fingerprints are confirmed record by record, so a hash collision
    # can never report a copy.  Only candidate copies and their originals
    # are read again.
    copy = rows.join(candidates.select("delivery_id", "original_id"), "delivery_id")
    orig = rows.join(candidates.select(F.col("original_id").alias("delivery_id")), "delivery_id", "left_semi").select(
        F.col("delivery_id").alias("_o_id"),
        F.col("line_no").alias("_o_line"),
        *[F.col(c).alias(f"_o_{c}") for c in ("name", "sku", "description")],
    )
    same = copy.join(
        orig,
        (copy["original_id"] == orig["_o_id"])
        & (copy["line_no"] == orig["_o_line"])
        & copy["name"].eqNullSafe(orig["_o_name"])
        & copy["sku"].eqNullSafe(orig["_o_sku"])
        & copy["description"].eqNullSafe(orig["_o_description"]),
    )
    matched = same.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_matched"))
    confirmed = candidates.join(matched, "delivery_id", "left").where(F.coalesce("_matched", F.lit(0)) == F.col("_n"))
    return confirmed.select("delivery_id", "original_id", "delivered_at")


def overtaken(deliveries: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Deliveries that landed after a later-exported file of the same source.

    For each delivery D, counts E of the same source with E.exported_at >
    D.exported_at and E.delivered_at < D.delivered_at.  Such an E was
    exported inside D's export-to-delivery window, so D is matched only
    against files exported in the time buckets that window covers: an
    equi-join on ``(source, bucket)`` that spreads a busy source over many
    tasks instead of comparing all its files pairwise.  The result is exact
    for any data; only its cost depends on how late files are.
    """
    d = deliveries.where(F.col("source").isNotNull()).select(
        "delivery_id", "source", "exported_at", "delivered_at"
    )
    exp_s = F.unix_micros(F.col("exported_at")) / F.lit(1_000_000)
    del_s = F.unix_micros(F.col("delivered_at")) / F.lit(1_000_000)
    normal = F.col("delivered_at") >= F.col("exported_at")
    windows = d.where(normal).withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(exp_s / bucket_seconds), F.floor(del_s / bucket_seconds))),
    )
    e_all = d.select(
        F.col("source").alias("_src"),
        F.floor(exp_s / bucket_seconds).alias("_e_bucket"),
        F.col("exported_at").alias("_e_exp"),
        F.col("delivered_at").alias("_e_del"),
    )
    e = e_all.where(F.col("_e_del") >= F.col("_e_exp"))
    bucketed = windows.join(
        e,
        (windows["source"] == e["_src"])
        & (windows["_bucket"] == e["_e_bucket"])
        & (e["_e_exp"] > windows["exported_at"])
        & (e["_e_del"] < windows["delivered_at"]),
        "inner",
    ).select("delivery_id", "source", "exported_at", "delivered_at")
    # A file recorded as landing before its own export time has no window;
    # such records are compared with every file of their source.
    odd = e_all.where(F.col("_e_del") < F.col("_e_exp"))
    direct = d.join(
        odd,
        (d["source"] == odd["_src"]) & (odd["_e_exp"] > d["exported_at"]) & (odd["_e_del"] < d["delivered_at"]),
        "inner",
    ).select("delivery_id", "source", "exported_at", "delivered_at")
    pairs = bucketed.unionByName(direct)
    counted = pairs.groupBy("delivery_id", "source", "exported_at", "delivered_at").agg(
        F.count(F.lit(1)).alias("overtaken_by")
    )
    lag = F.floor(
        (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("exported_at"))) / F.lit(1_000_000)
    ).cast("long")
    return counted.select("delivery_id", "source", F.col("overtaken_by").cast("long"), lag.alias("lag_seconds"))


def silences(deliveries: DataFrame, hours: int = 24) -> DataFrame:
    """Periods of more than ``hours`` in which a source delivered no file.

    Columns: ``source``, ``silent_from``, ``silent_until`` (NULL if still going on)
    and ``silent_seconds``, up to the latest delivery of any source in that case.
    Files that follow each other closely make up one session, so a source has few
    rows by the time they are put in order.
    """
    sessions = deliveries.where("source is not null").groupBy("source", F.session_window("delivered_at", f"{hours} hours"))
    sessions = sessions.agg(F.min("delivered_at").alias("_first"), F.max("delivered_at").alias("silent_from"))
    until = F.lead("_first").over(Window.partitionBy("source").orderBy("_first"))
    latest = deliveries.agg(F.max("delivered_at").alias("_latest"))
    gaps = sessions.select("source", "silent_from", until.alias("silent_until")).crossJoin(latest)  # one row
    length = F.unix_micros(F.coalesce("silent_until", "_latest")) - F.unix_micros("silent_from")
    gaps = gaps.where(length > hours * 3_600_000_000)
    return gaps.select("source", "silent_from", "silent_until", F.floor(length / 1_000_000).cast("long").alias("silent_seconds"))


def last_writes(writes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per key the write that comes last in ``order``, in the columns of ``writes``."""
    rest = [c for c in writes.columns if c != "sku" and c not in order]
    last = writes.groupBy("sku").agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return last.select(*[F.col(c) if c == "sku" else F.col(f"_w.{c}").alias(c) for c in writes.columns])


def replay_winners(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per generated key, the row of the last staged delivery that wrote it.

    Columns: ``name, sku, description, delivery_id, delivered_at``.
    """
    columns = [*PRODUCT_COLUMNS, "delivery_id", "delivered_at"]
    return last_writes(all_writes(records, deliveries).select(*columns), _ORDER)


def replay_in_order(products: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``products`` after every staged delivery was applied as one run, in arrival order."""
    winners = replay_winners(records, deliveries)
    return upsert(products.select(*PRODUCT_COLUMNS), winners.select(*PRODUCT_COLUMNS))


def replay_lineage(products: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per key of the replayed table: the last delivery that wrote it, or NULL."""
    winners = replay_winners(records, deliveries)
    final = upsert(products.select(*PRODUCT_COLUMNS), winners.select(*PRODUCT_COLUMNS))
    return final.select("sku").join(
        winners.select("sku", F.col("delivery_id").alias("last_delivery_id"), F.col("delivered_at").alias("last_delivered_at")),
        "sku",
        "left",
    )


def replay_summary(
    products: DataFrame, summary: DataFrame, records: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """The summary after refreshing it (stale names kept) after every replayed run.

    A name's row comes from the last run whose products contained it.  The
    per-run counts are derived from name changes: every write of a key adds
    one to its new name and takes one from the name the key held before (the
    previous writer's, or the stored row's).  Running totals of those deltas
    per name, taken with the skew-safe ``running_total``, give each name's
    count after each run where it changed.
    """
    runs = deliveries.where(F.col("status") == "staged").select("delivery_id", "delivered_at")
    linked = with_held_row(all_writes(records, deliveries), products)
    plus = linked.select("name", "delivered_at", "delivery_id", F.lit(1).alias("_d"))
    minus = linked.where(F.col("held").isNotNull()).select(
        F.col("held.name").alias("name"), "delivered_at", "delivery_id", F.lit(-1).alias("_d")
    )
    deltas = (
        plus.unionByName(minus)
        .groupBy("name", "delivered_at", "delivery_id")
        .agg(F.sum("_d").alias("_d"))
        .where(F.col("_d") != 0)
    )
    base = count_by(products).select("name", F.col("no_of_products").cast("long").alias("_base"))
    ran = running_total(deltas, ["name"], ["delivered_at", "delivery_id"], "_d", "_cum")
    ev = ran.join(base, ran["name"].eqNullSafe(base["name"]), "left").select(
        ran["name"], "delivered_at", "delivery_id",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_cum")).alias("_after"),
        F.coalesce(F.col("_base"), F.lit(0)).alias("_base"),
    )
    first_run = runs.agg(F.min(F.struct("delivered_at", "delivery_id")).alias("_first_run"))
    per_name = ev.groupBy("name").agg(
        F.max(F.when(F.col("_after") > 0, F.struct("delivered_at", "delivery_id", "_after"))).alias("_last_pos"),
        F.min(F.struct("delivered_at", "delivery_id")).alias("_first_ev"),
        F.first("_base").alias("_base"),
    ).crossJoin(first_run)
    from_events = per_name.select(
        "name",
        F.coalesce(
            F.col("_last_pos._after"),
            F.when((F.col("_base") > 0) & (F.col("_first_ev") > F.col("_first_run")), F.col("_base")),
        ).alias("no_of_products"),
    ).where(F.col("no_of_products").isNotNull())
    # Names no run changed keep their stored count in every run, if any run happened.
    quiet = (
        base.join(per_name.select("name"), base["name"].eqNullSafe(per_name["name"]), "left_anti")
        .crossJoin(first_run)
        .where(F.col("_first_run").isNotNull())
        .select("name", F.col("_base").alias("no_of_products"))
    )
    fresh = from_events.unionByName(quiet).select("name", F.col("no_of_products").cast("int").alias("no_of_products"))
    kept = summary.join(fresh.select("name"), summary["name"].eqNullSafe(fresh["name"]), "left_anti").select(
        summary["name"], summary["no_of_products"].cast("int").alias("no_of_products")
    )
    return kept.unionByName(fresh)


def with_held_row(writes: DataFrame, products: DataFrame) -> DataFrame:
    """``writes`` with ``held``: the name and description its key had just before, NULL if the key was new.

    That is the row of the write before it, or else the row in ``products``.
    A run writes a key once, so a key has no more writes than there are
    deliveries, however many records it has: a plain window takes them in order.
    """
    values = F.struct("name", "description")
    columns = ["sku", *_ORDER, "name", "description"]
    in_order = Window.partitionBy("sku").orderBy(*asc_last(columns[1:]))
    before = F.when(F.col("sku").isNotNull(), F.lag(values).over(in_order))
    numbered = writes.select(*columns, before.alias("_written"), F.row_number().over(in_order).alias("rn"))
    linked = numbered.join(products.select("sku", values.alias("_stored")), "sku", "left")
    return linked.select(*columns, F.when(F.col("rn") == 1, F.col("_stored")).otherwise(F.col("_written")).alias("held"))


def _same_values(a: str, b: str) -> Column:
    """Whether two structs hold the same name and description, NULL equal to NULL."""
    return F.col(f"{a}.name").eqNullSafe(F.col(f"{b}.name")) & F.col(f"{a}.description").eqNullSafe(F.col(f"{b}.description"))


def resent_impact(products: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per re-sent delivery, how many rows its run writes, and how many of them change nothing."""
    copies = resent(records, deliveries).select("delivery_id", "original_id")
    writes = with_held_row(all_writes(records, deliveries), products)
    writes = writes.select("delivery_id", F.struct("name", "description").alias("new"), "held")
    equal = F.when(_same_values("new", "held"), 1).otherwise(0)
    counts = writes.groupBy("delivery_id").agg(F.count("*").alias("_n"), F.sum(equal).alias("_equal"))
    written, same = (F.coalesce(c, F.lit(0)).cast("long") for c in ("_n", "_equal"))
    return copies.join(counts, "delivery_id", "left").select(
        "delivery_id", "original_id", written.alias("rows_written"), same.alias("rows_equal"), (written - same).alias("rows_changed")
    )


def kept_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per staged delivery, what became of its records after all deliveries were applied.

    ``collided`` records lost their key to another record of the same file,
    ``replaced`` ones to a later file with other values; the rest is ``kept``.
    """
    writes = all_writes(records, deliveries).select("sku", *_ORDER, F.struct("name", "description").alias("new"))
    final = last_writes(writes, _ORDER).select("sku", F.col("new").alias("final"))
    kept = F.when(_same_values("new", "final"), 1).otherwise(0)
    upserted = writes.join(final, "sku").groupBy("delivery_id").agg(F.count("*").alias("_upserted"), F.sum(kept).alias("_kept"))
    received = records.groupBy("delivery_id").agg(F.count("*").alias("_received"))
    runs = deliveries.where(F.col("status") == "staged").select("delivery_id")
    counted = runs.join(received, "delivery_id", "left").join(upserted, "delivery_id", "left").na.fill(0)
    columns = {
        "records": F.col("_received"),
        "collided": F.col("_received") - F.col("_upserted"),
        "kept": F.col("_kept"),
        "replaced": F.col("_upserted") - F.col("_kept"),
    }
    return counted.select("delivery_id", *[c.cast("long").alias(name) for name, c in columns.items()])


def late_repairs(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keys that late files set back to older values, with the values of the newest export.

    Applying files as they arrive and applying them as they were exported
    write the same keys; listed are those that end with different values.
    """
    exported = deliveries.select("delivery_id", "exported_at")
    writes = all_writes(records, deliveries).join(exported, "delivery_id")
    ends = writes.groupBy("sku").agg(
        F.max(F.struct(*_ORDER, "name", "description")).alias("last"),
        F.max(F.struct("exported_at", *_ORDER, "name", "description")).alias("newest"),
    )
    return ends.where(~_same_values("last", "newest")).select(
        "sku",
        "last.name",
        "last.description",
        F.col("last.delivery_id").alias("last_delivery_id"),
        *[F.col(f"newest.{c}").alias(f"newest_{c}") for c in ("name", "description", "delivery_id")],
    )


def all_writes(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every upserted row of every staged delivery's run."""
    runs = deliveries.where(F.col("status") == "staged").select("delivery_id", "delivered_at")
    return run_writes(records, runs)


def run_writes(records: DataFrame, runs: DataFrame, record_id: Sequence[str] = ()) -> DataFrame:
    """The rows each delivery's run upserts: ``name, sku, description, delivery_id, delivered_at``.

    ``runs`` is ``(delivery_id, delivered_at)``; records of other deliveries
    are ignored.  A run renames its own records (the n-th of a SKU gets
    ``-dup-<n-1>``) and keeps the first record per resulting SKU.  With
    ``record_id``, the columns that tell the records of a delivery apart,
    ``records`` may hold copies, which count once.
    """
    columns = ["delivery_id", *PRODUCT_COLUMNS]
    batches = records.join(runs.select("delivery_id"), "delivery_id", "left_semi").select(*columns, *record_id)
    rekeyed = rekey_duplicates(batches, "sku", RECORD_ORDER, partition_by=["delivery_id"], distinct=bool(record_id)).select(*columns)
    written = distinct_on(rekeyed, "sku", RECORD_ORDER, partition_by=["delivery_id"])
    return written.join(runs.select("delivery_id", "delivered_at"), "delivery_id")


def run_reports(products: DataFrame, summary: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per staged delivery, in the order of the runs, what its run did and how large both tables were after it.

    Table sizes are running totals: products grow by the inserted rows.  The
    summary changes when a name is first among the products after a run: its
    stored rows (several for NULL) then give way to one.  For a name of the
    stored products that is the first run, unless that run took all of them.
    """
    runs = deliveries.where(F.col("status") == "staged").select(*_ORDER)
    numbered = number_occurrences(runs.withColumn("_all", F.lit(0)), "_all", _ORDER).select(*_ORDER, F.col("rn").alias("run"))
    numbered = materialise(numbered)
    writes = with_held_row(all_writes(records, deliveries), products).join(numbered.select("delivery_id", "run"), "delivery_id")
    writes = materialise(writes.select("run", "sku", "name", "held", F.struct("name", "description").alias("new")))

    taken = writes.where("run = 1 and held is not null").select(F.col("held.name").alias("name"), F.lit(-1).alias("n"))
    left = products.select("name", F.lit(1).alias("n")).unionByName(taken).groupBy("name").agg(F.sum("n").alias("n")).where("n > 0")
    seen = left.select("name", F.lit(1).cast("long").alias("run")).unionByName(writes.select("name", "run"))
    seen = seen.groupBy("name").agg(F.min("run").alias("run"))
    stored = summary.groupBy(F.col("name").alias("_name")).agg(F.count("*").alias("_rows"))
    gained = seen.join(stored, F.col("name").eqNullSafe(F.col("_name")), "left").groupBy("run").agg(
        F.sum(1 - F.coalesce("_rows", F.lit(0))).alias("_names")
    )

    received = records.groupBy("delivery_id").agg(F.count("*").alias("_received"), F.count_distinct("sku").alias("_skus"))
    new, equal = F.col("held").isNull(), _same_values("new", "held")
    effects = writes.groupBy("run").agg(
        F.count("*").alias("_written"), F.count_if(new).alias("inserted"), F.count_if(~new & equal).alias("unchanged")
    )
    report = numbered.join(received, "delivery_id", "left").join(effects, "run", "left").join(gained, "run", "left").na.fill(0)
    report = report.select(
        "run",
        "delivery_id",
        (F.col("_received") - F.col("_skus")).alias("duplicates_before"),
        (F.col("_received") - F.col("_written")).alias("duplicates_after"),
        "inserted",
        (F.col("_written") - F.col("inserted") - F.col("unchanged")).alias("changed"),
        "unchanged",
        "_names",
        F.lit(0).alias("_all"),
    )
    report = running_total(report, ["_all"], ["run"], "inserted", "_added")
    report = running_total(report, ["_all"], ["run"], "_names", "_added_names")
    sizes = products.agg(F.count("*").alias("_products")).crossJoin(summary.agg(F.count("*").alias("_summary")))  # one row
    return report.crossJoin(F.broadcast(sizes)).select(
        F.col("run").cast("int").alias("run"),
        *["delivery_id", "duplicates_before", "duplicates_after", "inserted", "changed", "unchanged"],
        (F.col("_products") + F.col("_added")).alias("product_rows"),
        (F.col("_summary") + F.col("_added_names")).alias("summary_rows"),
    )
