"""A keyed table in buckets by key hash, whose versions share the buckets they have in common.

Rewriting a whole table for a small batch costs as much as the table.  Here an
upsert reads and writes only the buckets that hold keys of its batch:

    rows     the buckets this version wrote, one folder each
    layout   one row for each bucket: where its rows lie, how many, and their digest

Both are tables of a version folder (see ``tables``).  Buckets that a batch doesn't
touch stay in the folder of the version that wrote them, so versions that later
ones build on must be kept.  Comparing two versions reads only buckets whose
digests differ.

Choose the number of buckets when the table is created, so that one bucket is
handled well by one task; it stays the same afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skumend.operators.keys import MAX_SENT_KEYS
from skumend.sources.tables import VersionWriter, committed

BUCKETS = 64

_BUCKET = "bucket_no"
_LAYOUT = "bucket int, folder string, n_rows long, digest string"


@dataclass(frozen=True)
class Bucket:
    """Where the rows of a bucket lie (None if it has none), their number and their digest."""

    folder: str | None
    n_rows: int
    digest: str


def _numbered(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def layout(spark: SparkSession, path: str) -> dict[int, Bucket]:
    """The buckets of the version at ``path``, one entry for each."""
    version = committed(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} holds no committed version")
    return {r["bucket"]: Bucket(r["folder"], r["n_rows"], r["digest"]) for r in version.read(spark, "layout").collect()}


def _read(spark: SparkSession, schema: StructType, found: Mapping[int, Bucket]) -> DataFrame:
    folders = [b.folder for b in found.values() if b.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the version at ``path``."""
    return _read(spark, schema, layout(spark, path))


def _placed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with the number of each row's bucket, the rows of a bucket in one task."""
    return _numbered(df, key, buckets).repartition(buckets, _BUCKET)


def _write(spark: SparkSession, path: str, placed: DataFrame, kept: Mapping[int, Bucket], buckets: int) -> None:
    """Store ``placed`` rows as new buckets of a version that takes all other buckets from ``kept``."""
    writer = VersionWriter(spark, path)
    written = writer.write("rows", placed, partition_by=[_BUCKET])
    # Sums don't depend on the order of rows; two independent ones make up the digest.
    columns = [c for c in placed.columns if c != _BUCKET]
    values = [F.xxhash64(F.lit(seed), F.to_json(F.struct(*columns))).cast("decimal(38,0)") for seed in (1, 2)]
    sums = written.groupBy(_BUCKET).agg(F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(values)])
    found = {i: kept.get(i, Bucket(None, 0, "")) for i in range(buckets)}
    for r in sums.collect():  # one row for each bucket
        found[r[_BUCKET]] = Bucket(f"{writer.table_path('rows')}/{_BUCKET}={r[_BUCKET]}", r["n"], f"{r['s0']}:{r['s1']}")
    records = [(i, b.folder, b.n_rows, b.digest) for i, b in found.items()]
    writer.write("layout", spark.createDataFrame(records, _LAYOUT).coalesce(1))
    writer.commit()


def create_buckets(df: DataFrame, path: str, key: str = "sku", buckets: int = BUCKETS) -> str:
    """Store ``df``, which holds each key once, as the first version of a table in buckets; returns ``path``."""
    _write(df.sparkSession, path, _placed(df, key, buckets), {}, buckets)
    return path


def upsert_buckets(spark: SparkSession, previous: str, path: str, batch: DataFrame, key: str = "sku") -> str:
    """Store at ``path`` the version ``previous`` with ``batch`` upserted; returns ``path``.

    ``batch`` holds each key once and all columns of the table; matched rows are
    replaced wholly, others added.  Buckets without keys of the batch are neither
    read nor written.
    """
    before = layout(spark, previous)
    sizes = _numbered(batch.select(key), key, len(before)).groupBy(_BUCKET).count().collect()  # one row for each bucket
    touched = {r[_BUCKET]: before[r[_BUCKET]] for r in sizes}
    old = _read(spark, batch.schema, touched)
    if sum(r["count"] for r in sizes) <= MAX_SENT_KEYS:
        kept = old.join(F.broadcast(batch.select(key)), key, "left_anti").select(*batch.columns)
        merged = _placed(kept.unionByName(batch), key, len(before))
    else:
        # Old and new rows of a key meet in their bucket, so they are moved once.
        both = old.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        newest = F.max("_new").over(Window.partitionBy(_BUCKET, key))
        merged = _placed(both, key, len(before)).withColumn("_newest", newest).where("_new = _newest").drop("_new", "_newest")
    _write(spark, path, merged, {i: b for i, b in before.items() if i not in touched}, len(before))
    return path


def differences(spark: SparkSession, old: str, new: str, schema: StructType, key: str = "sku") -> DataFrame:
    """Rows that differ between two versions of a table: ``key``, ``change`` and the values before and after.

    ``change`` is ``inserted``, ``changed`` or ``deleted``; values compare exactly,
    NULL equal to NULL.  Buckets with equal contents are not read.  A key is in the
    same bucket of both versions, so each bucket is compared by one task and no row is moved.
    """
    before, after = layout(spark, old), layout(spark, new)
    if len(before) != len(after):
        raise ValueError("the versions have different numbers of buckets")
    differ = [i for i in after if before[i] != after[i] and (before[i].n_rows, before[i].digest) != (after[i].n_rows, after[i].digest)]
    values = [f.name for f in schema if f.name != key]

    def rows(side: Mapping[int, Bucket], chosen: list[int], name: str) -> DataFrame:
        return _read(spark, schema, {i: side[i] for i in chosen}).select(key, F.struct(*values).alias(name)).coalesce(1)

    pairs = [rows(before, one, "_old").join(rows(after, one, "_new"), key, "full_outer") for one in [[i] for i in differ] or [[]]]
    both = reduce(DataFrame.unionByName, pairs)
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("changed")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        key, change.alias("change"), *[F.col(f"_old.{v}").alias(f"old_{v}") for v in values], *[F.col(f"_new.{v}").alias(v) for v in values]
    )
