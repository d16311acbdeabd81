"""The ingest that keeps every purchase: free keys, files sent again, later runs and refused batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skumend.operators.keys import free_keys
from skumend.plans.ingest import NullKeyError
from skumend.plans.purchases import keep_all_purchases
from skumend.schemas import PRODUCT

ROWS = "delivery_id long, line_no int, name string, sku string, description string"
FILES = "delivery_id long, delivered_at timestamp, status string"


def files(spark, *ids):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, i), "staged") for i in ids], FILES)


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_keys_count_on_from_the_largest_number_in_use(spark):
    taken = spark.createDataFrame([(None, k, None) for k in ("a", "a-dup-7", "b-dup-x", "c\n", "d-dup-" + "9" * 19)], PRODUCT)
    sent = ["a", "a", "b", "b", "b-dup-02", "c\n", "c", "", "", "d", "d"]
    batch = spark.createDataFrame([(f"{i:02}", k, None) for i, k in enumerate(sent)], PRODUCT)
    found = [r["sku"] for r in free_keys(batch, taken, order_by=["name"]).orderBy("name").collect()]
    assert found == ["a-dup-8", "a-dup-9", "b", "b-dup-3", "b-dup-02", "c\n-dup-1", "c", "", "-dup-1", "d", "d-dup-1"]


def test_later_runs_add_only_new_files(spark, scratch):
    rows = [(1, 1, "Ann", "k", None), (1, 2, "Bo", "k", "x"), (1, 2, "Bo", "k", "x"), (2, 1, "Cy", "k", ""), (9, 1, "no file", "k", "")]
    copy = [(3, line, *rest) for file, line, *rest in rows if file == 1]
    first = spark.createDataFrame(rows, ROWS)
    keep_all_purchases(first, files(spark, 1, 2, 5), f"{scratch}/1")
    both = spark.createDataFrame([*rows, *copy, (4, 1, "Di", "k", "new")], ROWS)
    again = keep_all_purchases(first, files(spark, 1, 2, 5), f"{scratch}/2", f"{scratch}/1").read(spark, "products")
    expected = [("Ann", "k", None), ("Bo", "k-dup-1", "x"), ("Cy", "k-dup-2", "")]
    assert values(again) == expected
    third = keep_all_purchases(both, files(spark, 1, 2, 3, 4, 5), f"{scratch}/3", f"{scratch}/2")
    assert values(third.read(spark, "products")) == [*expected, ("Di", "k-dup-3", "new")]
    assert values(third.read(spark, "summary")) == [("Ann", 1), ("Bo", 1), ("Cy", 1), ("Di", 1)]
    assert values(third.read(spark, "applied").select("delivery_id", "original_id")) == [(1, None), (2, None), (3, 1), (4, None), (5, None)]


def test_a_missing_key_leaves_nothing_behind(spark, scratch):
    rows = spark.createDataFrame([(1, 1, "Ann", "k", ""), (1, 2, "Bo", None, "")], ROWS)
    with pytest.raises(NullKeyError):
        keep_all_purchases(rows, files(spark, 1), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
