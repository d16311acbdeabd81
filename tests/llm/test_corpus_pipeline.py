"""All stages from documents to sequences, on a small table with planted cases."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from skumend.llm.storage import stored
from skumend.sources.feed import read_table


def test_planted_documents_go_or_stay_with_and_without_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    item = read_table(spark, folder, "benchmark").where("text is not null").orderBy("item_id").first()["text"]
    good = docs.join(labels.where("quality = 1 and toxic = 0").select("doc_id"), "doc_id").where("lang = 'en' and n_chars > 300")
    texts = [r["text"] for r in good.orderBy("doc_id").limit(8).collect()]
    new = [" ".join(reversed(t.split())) for t in texts]  # the same words, no shared shingle
    planted = [
        (None, f"{new[0]} {item}"),
        (None, new[1]),
        (None, new[1]),
        (900_001, new[2]),
        (900_001, new[3]),
        (None, new[4]),
        (900_002, new[4]),
        (900_003, new[5] + " password = madeup4test99"),  # made up for the test
    ]
    rows = spark.createDataFrame(planted, "doc_id long, text string")
    table = docs.unionByName(rows, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stored(stage(spark, table, folder), name.replace(" ", "-"))
        assert table.columns == docs.columns
    left = [(r["doc_id"], r["text"]) for r in table.where("doc_id is null or doc_id > 900000").collect()]
    assert sorted(left, key=str) == sorted(
        [(None, new[1]), (900_001, new[2]), (900_001, new[3]), (900_002, new[4]), (900_003, new[5] + " [SECRET]")], key=str
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, table, folder)
    whole = pieces.where(F.col("start") == 0).count()
    assert whole == table.count()
