"""Similar names and files against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from skumend.operators.deliveries import resent
from skumend.operators.similar import one_edit_apart
from skumend.plans import feed_audit


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("limit", [0, 4, 200])
def test_names_one_edit_apart_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr("skumend.operators.similar.MAX_DELETIONS", limit)
    rng = random.Random(4)
    names = {"".join(rng.choices("aAé \U0001f600", k=rng.randrange(7))) for _ in range(300)}
    names |= {"x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149, "ab", "ba"}
    df = spark.createDataFrame([(n,) for n in [*names, "", None, "ab"]], "name string")
    names |= {""}
    found = {tuple(r) for r in one_edit_apart(df).collect()}
    assert found == {(a, b) for a in names for b in names if a.encode() < b.encode() and one_edit(a, b)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_partly_resent_files_equal_all_pairs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    staged = {d["delivery_id"]: d["delivered_at"] for d in pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist() if d["status"] == "staged"}
    held = {}
    for r in pq.read_table(f"{data_dir}/feed_rows.parquet").to_pylist():
        if r["delivery_id"] in staged:
            held.setdefault(r["delivery_id"], set()).add((r["name"], r["sku"], r["description"]))
    expected = set()
    for later, values in held.items():
        for earlier, old in held.items():
            shared = len(values & old)
            if (staged[earlier], earlier) < (staged[later], later) and 2 * shared > len(old):
                expected.add((later, earlier, len(old), len(values), shared))
    assert {tuple(r) for r in feed_audit.partly_resent_deliveries(spark, data_dir).collect()} == expected


def test_distinct_skus_of_date_ranges_are_within_five_per_cent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    days = {d["delivery_id"]: d["exported_at"].date() for d in pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist() if d["status"] == "staged"}
    skus = {}
    for r in pq.read_table(f"{data_dir}/feed_rows.parquet", columns=["delivery_id", "sku"]).to_pylist():
        if r["delivery_id"] in days:
            skus.setdefault(days[r["delivery_id"]], set()).add(r["sku"])
    found = {(r[0], r[1]): r[2] for r in feed_audit.distinct_skus_between_dates(spark, data_dir).collect()}
    assert set(found) == {(a, b) for a in skus for b in skus if a <= b}
    for a, b in found:
        exact = len(set().union(*(s for day, s in skus.items() if a <= day <= b)))
        assert abs(found[a, b] - exact) <= 0.05 * exact


def test_deliveries_without_records_count_as_resent(spark):
    rows = spark.createDataFrame([(1, 1, "a", "k", None)], "delivery_id long, line_no int, name string, sku string, description string")
    entries = [(1, 5, "staged"), (2, 3, "staged"), (3, 4, "staged"), (4, 9, "staged"), (5, 9, "pending")]
    deliveries = spark.createDataFrame(entries, "delivery_id long, delivered_at int, status string")
    assert {tuple(r) for r in resent(rows, deliveries).collect()} == {(3, 2, 4), (4, 2, 9)}
