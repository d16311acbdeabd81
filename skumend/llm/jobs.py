"""Jobs over a folder of tables, each ``f(spark, data_dir) -> DataFrame``, with production parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skumend.llm import packing, personal_data, quality, secrets, toxicity
from skumend.llm.decontamination import benchmark_leaks
from skumend.llm.language_model import score_texts
from skumend.llm.near_duplicates import near_duplicates
from skumend.llm.neighbours import nearest_vectors
from skumend.llm.phrases import collocations
from skumend.llm.storage import fold
from skumend.llm.urls import Rule, judge_urls
from skumend.sources.feed import read_table

#: Which parts of the web are fetched and which are not; the longest rule that fits decides.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text; good labels of fold 0 are kept out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 0))
    scored = quality.with_quality(docs, quality.train(docs, trusted.select("doc_id")))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; the labels of fold 0 are kept out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id")) != 0).select("doc_id", "toxic")
    scored = toxicity.toxicity(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy or near copy of a benchmark item, with the item and the place."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _counts(found: Column, kinds: Sequence[str]) -> list[Column]:
    """How often each kind occurs in ``found``, an array of places in ``kinds``."""

    def count(place: int) -> Column:
        # A default argument would not do: Spark passes the element's index to a function's second parameter.
        return F.size(F.filter(found, lambda kind: kind == place)).cast("long")

    return [count(place).alias(f"n_{kind}") for place, kind in enumerate(kinds)]


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by known form, and the places of all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.calibrate(docs)).select("doc_id", "secrets")

    def places(spans: Column) -> Column:
        kind = lambda s: F.element_at(F.array(*[F.lit(k) for k in secrets.KINDS]), s["rank"] + 1)
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])))

    known = F.filter("secrets", lambda s: s["rank"] < 3)
    counts = _counts(F.col("secrets.rank"), secrets.KINDS[:3])
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all tokenised documents in sequences of at most 2048 tokens, with a checksum of their tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is worth fetching, by rule or by the look of its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model of all documents but those of fold 1."""
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by known form, and the places of all."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))

    def places(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in personal_data.KINDS])
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    known = F.filter("spans", lambda s: s["kind"] < personal_data.LEARNED)
    counts = _counts(F.col("spans.kind"), personal_data.KINDS[: personal_data.LEARNED])
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
