"""The whole batch job: stage, rekey, upsert, refresh the summary, report.

``ingest`` reads a previous version (or explicit tables), never modifies it,
and writes a new version folder holding four tables:

- ``staging``: the rekeyed batch,
- ``products``: the previous products with the batch upserted,
- ``summary``: the stored summary refreshed from a full recount,
- ``report``: one row of audit counts.

Running it again with the same batch on its own output changes nothing: the
same batch yields the same generated keys, and each matched row is replaced
by equal values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.operators.keys import distinct_on, duplicate_count, first_per_new_key, rekey_duplicates
from skumend.operators.merge import group_changes, upsert
from skumend.operators.summary import count_by, listings, refresh_summary, row_count
from skumend.schemas import PRODUCT, PRODUCT_COLUMNS, RECORD_ORDER, SUMMARY, SUMMARY_COLUMNS
from skumend.sources.feed import RECORD_ID, products_table, read_table, summary_table
from skumend.sources.tables import Version, VersionWriter, committed, ensure_table, scratch_dir, stage_like


class NullKeyError(ValueError):
    """The batch holds a record without a key; nothing was written."""


@dataclass(frozen=True)
class IngestResult:
    version: Version
    products: DataFrame
    summary: DataFrame
    report: DataFrame


def empty_products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PRODUCT)


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY)


def read_version(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(products, summary)`` of the committed version at ``path``."""
    version = committed(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} holds no committed version")
    return version.read(spark, "products"), version.read(spark, "summary")


def stage_batch(batch: DataFrame, key: str = "sku") -> DataFrame:
    """Store ``batch`` shaped like products and return it read back.

    A NULL key fails the write itself, which Spark then discards, so nothing
    of the batch stays behind; ``NullKeyError`` tells why.
    """
    refused = f"the batch holds a record with a NULL {key}"
    checked = batch.withColumn(key, F.coalesce(key, F.raise_error(F.lit(refused)).cast("string")))
    try:
        return stage_like(checked, PRODUCT, scratch_dir(batch.sparkSession, "batch"))
    except Exception as error:
        if refused in str(error):
            raise NullKeyError(refused) from error
        raise


def rekeyed_batch(batch: DataFrame, record_id: Sequence[str] = (), key: str = "sku") -> tuple[DataFrame, DataFrame]:
    """``(batch, rekeyed)``: the batch in stored form, and its records with repeated keys renamed.

    A batch with a ``record_id`` is a stored table: it is read where it lies, and rows
    equal in all columns are copies of one record.  Any other batch is stored
    first, since it is used several times and its source may be CSV text.
    """
    if not record_id:
        batch = stage_batch(batch, key)
    elif not batch.where(F.col(key).isNull()).isEmpty():
        raise NullKeyError(f"the batch holds a record with a NULL {key}")
    records = batch.select(*record_id, *PRODUCT_COLUMNS)
    return batch, rekey_duplicates(records, key, RECORD_ORDER, distinct=bool(record_id)).select(*PRODUCT_COLUMNS)


def repaired_batch(batch: DataFrame, key: str = "sku") -> tuple[DataFrame, DataFrame]:
    """``(rekeyed, first_per_key)`` for one batch."""
    rekeyed = rekey_duplicates(batch.select(*PRODUCT_COLUMNS), key, RECORD_ORDER)
    return rekeyed, distinct_on(rekeyed, key, RECORD_ORDER)


def ingest_report(batch: DataFrame, staged: DataFrame, products: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: surplus keys before and after renaming and the written table sizes.

    ``staged`` has one row for each record, while ``batch`` may hold copies.
    """
    keys = row_count(batch.select("sku").distinct(), "_keys")
    before = row_count(staged, "_records").crossJoin(keys).select((F.col("_records") - F.col("_keys")).alias("duplicates_before"))
    after = duplicate_count(staged).select(F.col("duplicates").alias("duplicates_after"))
    rows = row_count(products, "product_rows")
    srows = row_count(summary, "summary_rows")
    # One-row aggregates side by side.
    return before.crossJoin(after).crossJoin(rows).crossJoin(srows)


def ingest(
    spark: SparkSession,
    batch: DataFrame,
    out_dir: str,
    prev_dir: str | None = None,
    prev_products: DataFrame | None = None,
    prev_summary: DataFrame | None = None,
    drop_stale: bool = False,
    on_step: Callable[[str], None] | None = None,
    before_commit: Callable[[VersionWriter], None] | None = None,
    record_id: Sequence[str] = (),
) -> IngestResult:
    """Run the whole job for one batch and commit a new version at ``out_dir``.

    The previous state comes from the committed version at ``prev_dir``, or
    from ``prev_products``/``prev_summary``, or is empty.  It fails before
    any write there when a key is NULL, refuses an ``out_dir`` that holds a
    committed version or equals ``prev_dir``, and ignores the leftovers of a
    stopped attempt at ``out_dir``.  ``on_step`` is called with each table
    name after that table is written; ``before_commit`` may write further
    tables of the version before it is committed.  ``record_id`` names the
    columns that tell the records of a stored table apart (see ``rekeyed_batch``).
    """
    if prev_dir is not None and prev_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the previous version")
    if prev_dir is not None:
        prev_products, prev_summary = read_version(spark, prev_dir)
    if prev_products is None:
        prev_products = empty_products(spark)
    if prev_summary is None:
        prev_summary = empty_summary(spark)
    writer = VersionWriter(spark, out_dir)
    step = on_step or (lambda name: None)
    batch, rekeyed = rekeyed_batch(batch, record_id)
    staged = writer.write("staging", rekeyed)
    step("staging")
    first = first_per_new_key(staged, "sku", RECORD_ORDER)
    products = writer.write("products", upsert(prev_products.select(*PRODUCT_COLUMNS), first))
    step("products")
    fresh = count_by(products)
    summary = writer.write(
        "summary", refresh_summary(prev_summary.select(*SUMMARY_COLUMNS), fresh, drop_stale=drop_stale)
    )
    step("summary")
    report = writer.write("report", ingest_report(batch, staged, products, summary))
    step("report")
    if before_commit is not None:
        before_commit(writer)
    version = writer.commit()
    step("commit")
    return IngestResult(version, products, summary, report)


class IngestStopped(RuntimeError):
    """Raised by a restart drill to stop a run part-way."""


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two DataFrames hold the same multiset of rows; each is read once."""
    sides = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").isEmpty()


def _feed_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, **kwargs) -> IngestResult:
    """One run of the whole job: the staged feed into the stored tables of ``data_dir``."""
    return ingest(
        spark,
        read_table(spark, data_dir, "feed_rows"),
        out_dir or scratch_dir(spark, "version"),
        record_id=RECORD_ID,
        prev_products=products_table(spark, data_dir),
        prev_summary=summary_table(spark, data_dir),
        **kwargs,
    )


def run_twice_report(spark: SparkSession, read_batch: Callable[[], DataFrame], products: DataFrame, summary: DataFrame) -> DataFrame:
    """Run the job twice on the same input and put both audit reports side by side.

    The second run starts from what the first one stored.  ``read_batch``
    opens the input anew for each run.  Raises if the second run changed a
    table; the counts come from the stored tables.
    """
    first = ingest(spark, read_batch(), scratch_dir(spark, "version"), prev_products=products, prev_summary=summary)
    second = ingest(spark, read_batch(), scratch_dir(spark, "version"), prev_dir=first.version.path)
    if not same_rows(first.products, second.products) or not same_rows(first.summary, second.summary):
        raise AssertionError("the second run changed a table")
    reports = []
    for number, run in enumerate((first, second), start=1):
        held = duplicate_count(run.version.read(spark, "products")).select(F.col("duplicates").alias("duplicate_keys"))
        report = run.report.crossJoin(held)  # two one-row tables
        reports.append(
            report.select(
                F.lit(number).alias("run"), "duplicates_before", "duplicates_after", "product_rows", "duplicate_keys", "summary_rows"
            )
        )
    return reports[0].unionByName(reports[1])


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the staged feed; returns the new products version."""
    return _feed_run(spark, data_dir).products


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary the whole job writes next to the new products."""
    return _feed_run(spark, data_dir).summary


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row audit report the whole job writes."""
    return _feed_run(spark, data_dir).report


def version_listings(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """A look at the tables a run stored at ``path``: ``n`` rows each of products, live counts and summary."""
    return listings(*read_version(spark, path), n)


def ingest_run_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, then 20 rows each of the products, the live counts and the summary it stored."""
    return version_listings(spark, _feed_run(spark, data_dir).version.path)


def buyer_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products every buyer gains and loses by one run of the whole job."""
    return group_changes(products_table(spark, data_dir), ingest_run(spark, data_dir), "name", "sku")


def ingest_rerun_same_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job twice on the same feed; the second run must change nothing.

    The second run reads the first run's committed version and writes its
    own.  Raises if the summaries or reports of the two runs differ; returns
    the second run's products.
    """
    first = _feed_run(spark, data_dir)
    batch = read_table(spark, data_dir, "feed_rows")
    second = ingest(spark, batch, scratch_dir(spark, "version"), prev_dir=first.version.path, record_id=RECORD_ID)
    if not same_rows(first.summary, second.summary):
        raise AssertionError("the second run changed the summary")
    if not same_rows(first.report, second.report):
        raise AssertionError("the second run changed the report")
    return second.products


def ingest_restart_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "products") -> DataFrame:
    """Restart drill: stop a run after one of its tables is written, then run it again.

    The restarted run uses the same inputs and output folder; the stopped
    attempt's tables stay uncommitted and are never read.  Returns the
    restarted run's products.
    """
    out_dir = scratch_dir(spark, "version")

    def stop(step: str) -> None:
        if step == stop_after:
            raise IngestStopped(f"stopped after writing {step}")

    try:
        _feed_run(spark, data_dir, out_dir, on_step=stop)
    except IngestStopped:
        pass
    else:
        raise AssertionError(f"the drill never reached step {stop_after!r}")
    return _feed_run(spark, data_dir, out_dir).products


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make sure ``products`` and ``product_counts`` exist under ``data_dir``.

    A missing table is created empty with its fixed schema; an existing one
    is left exactly as it is.  Returns the products table.
    """
    base = data_dir.rstrip("/")
    products = ensure_table(spark, f"{base}/products.parquet", PRODUCT)
    ensure_table(spark, f"{base}/product_counts.parquet", SUMMARY)
    return products


def apply_batch(target: DataFrame, batch: DataFrame, key: str = "sku") -> DataFrame:
    """``target`` after one batch is renamed, reduced to one record per key and upserted."""
    _, first = repaired_batch(batch, key)
    return upsert(target.select(*PRODUCT_COLUMNS), first, key)


def load_batches(spark: SparkSession, batches: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Load batches one after another into an empty table, refreshing the summary after each.

    Returns ``(products, summary)``; names whose products all moved keep the
    count of the last load that still held them.
    """
    products = empty_products(spark)
    summary = empty_summary(spark)
    for batch in batches:
        products = apply_batch(products, batch)
        summary = refresh_summary(summary, count_by(products))
    return products, summary
