"""Intermediate tables in the shared folder, and a few helpers every text operator needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumend.sources.tables import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared storage and read it back.

    Unlike a cache this survives lost executors, and unlike ``checkpoint`` the
    rows are computed once only.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_parts(df: DataFrame, label: str, part: str) -> DataFrame:
    """Like ``stored``, with one folder for each value of ``part``: readers that pick some values skip the others."""
    path = scratch_dir(df.sparkSession, label)
    df.write.partitionBy(part).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``stored``, laid out by ``key``: joins on it read the rows where they lie instead of shuffling them."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name)


def fold(doc_id: Column) -> Column:
    """Which of five folds a document is in: CRC-32 of its id as text, modulo 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


#: Largest number of short rows that is sent to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows; beyond that Spark shuffles the join.

    For stored tables of short rows: the rows are counted first.
    """
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df
