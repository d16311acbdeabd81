"""From raw documents to training sequences, in five stages.

Each stage takes the documents the one before kept and returns those it keeps,
in the columns of the ``documents`` table; the last returns packed pieces.

1. Drop text the quality classifier rejects.
2. Keep one document of each group of near duplicates.
3. Drop documents that hold a benchmark item.
4. Mask secrets in the text.
5. Tokenise and pack into sequences of 2048 tokens.

``data_dir`` is the folder with the tables ``documents``, ``labels`` and
``benchmark``.  ``run`` stores the result of every stage in the shared folder,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.llm import packing, quality, secrets
from skumend.llm.decontamination import SHINGLE, benchmark_leaks
from skumend.llm.near_duplicates import near_duplicates
from skumend.llm.storage import small, stored
from skumend.sources.feed import read_table

#: Documents with a lower probability of being good text are dropped.
MIN_QUALITY = 0.3


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled good ones among them."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    scored = quality.with_quality(docs, quality.train(docs.select("doc_id", "text"), trusted))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select(*docs.columns)


#: Numbers from here on stand for rows that their id doesn't tell apart.
_BY_TEXT = 1 << 62


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 % or more.

    Rows without an id, and those that share one, count as the same document
    only if their texts are equal too; of such rows the first in order of their
    columns stays.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = small(stored(ids.withColumnRenamed("doc_id", "repeated_id"), "repeated-ids"))
    told_apart = docs["doc_id"].isNotNull() & repeated["repeated_id"].isNull()
    by_text = F.xxhash64(docs["doc_id"], docs["text"]).bitwiseAND(_BY_TEXT - 1) + F.lit(_BY_TEXT)
    key = F.when(told_apart, docs["doc_id"].cast("long")).otherwise(by_text)
    keyed = docs.join(repeated, docs["doc_id"] == repeated["repeated_id"], "left").select(key.alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    dropped = stored(groups.where("not kept").select(F.col("doc_id").alias("key")).distinct(), "dropped")
    kept = keyed.join(small(dropped), "key", "left_anti")
    first = kept.where(F.col("key") >= _BY_TEXT).groupBy("key").agg(F.min("row").alias("row"))
    return kept.where(F.col("key") < _BY_TEXT).unionByName(first).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy or near copy of a benchmark item.

    Items of fewer than five words don't count: ordinary text holds them by chance.
    """
    # Known by their text, documents need no id.
    text = F.xxhash64(docs["text"])
    found = benchmark_leaks(docs.select(text.alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = small(stored(found.where(F.col("n_words") >= SHINGLE).select(F.col("doc_id").alias("leak")).distinct(), "leaks"))
    return docs.join(leaks, text == leaks["leak"], "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked and ``n_chars`` set to the new length."""
    masked = secrets.redacted(secrets.with_secrets(docs, secrets.calibrate(docs)))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all tokenised documents, placed in sequences of at most 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
