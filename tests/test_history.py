"""Periods, lookups in time and files taken back, against a replay of one run after another."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skumend.plans import history
from skumend.schemas import PRODUCT
from skumend.sources.buckets import create_buckets, differences, layout, read_buckets, upsert_buckets
from tests.test_replay_brute_force import python_replay

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])


def replayed_runs(data_dir):
    """``(delivered_at, delivery_id, written rows)`` in order, the deliveries and the given products."""
    runs = []
    python_replay(data_dir, history=runs)
    deliveries = {d["delivery_id"]: d for d in pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist()}
    given = {r["sku"]: (r["name"], r["description"]) for r in pq.read_table(f"{data_dir}/products.parquet").to_pylist()}
    written = [(deliveries[d]["delivered_at"], d, {sku: (r[0], r[2]) for sku, r in rows.items()}) for d, _, rows, _ in runs]
    return written, deliveries, given


def plain_time(value):
    return value and value.replace(tzinfo=None)


@FOLDERS
def test_periods_match_a_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs, _, given = replayed_runs(data_dir)
    states = {sku: [(None, None, row)] for sku, row in given.items()}
    for i, (at, d, rows) in enumerate(runs):
        for sku, row in rows.items():
            held = states.setdefault(sku, [])
            if held and held[-1][0] == at:
                held.pop()
            held.append((at, d, row))
    expected = set()
    for sku, held in states.items():
        kept = [s for i, s in enumerate(held) if i == 0 or held[i - 1][2] != s[2]]
        ends = [plain_time(s[0]) for s in kept[1:]] + [None]
        expected |= {(sku, i + 1, *row, plain_time(at), ends[i], d) for i, (at, d, row) in enumerate(kept)}
    assert {tuple(r) for r in history.product_history(spark, data_dir).collect()} == expected


@FOLDERS
def test_lookups_in_time_match_a_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs, deliveries, given = replayed_runs(data_dir)
    sent = {}
    for r in pq.read_table(f"{data_dir}/feed_rows.parquet", columns=["delivery_id", "sku"]).to_pylist():
        sent.setdefault(r["delivery_id"], set()).add(r["sku"])
    expected = set()
    for d, skus in sent.items():
        if deliveries.get(d, {}).get("status") != "staged":
            continue
        held = {sku: (row, None) for sku, row in given.items()}
        for at, run, rows in runs:
            if at <= deliveries[d]["exported_at"]:
                held |= {sku: (row, run) for sku, row in rows.items()}
        for sku in skus:
            row, run = held.get(sku, ((None, None), None))
            expected.add((d, sku, sku in held, *row, run))
    assert {tuple(r) for r in history.product_values_at(spark, data_dir).collect()} == expected


@FOLDERS
def test_a_file_taken_back_leaves_what_a_replay_without_it_gives(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = {}
    for r in pq.read_table(f"{data_dir}/feed_rows.parquet", columns=["delivery_id", "line_no"]).to_pylist():
        lines.setdefault(r["delivery_id"], set()).add(r["line_no"])
    staged = [d for d in pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist() if d["status"] == "staged"]
    largest = min(staged, key=lambda d: (-len(lines.get(d["delivery_id"], ())), d["delivery_id"]))
    expected, _ = python_replay(data_dir, skipped_file=largest["file_name"])
    assert Counter(map(tuple, history.products_without_delivery(spark, data_dir).collect())) == expected


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    rows = [(f"n{i}", f"k{i}", None if i % 3 else "") for i in range(200)]
    first = create_buckets(spark.createDataFrame(rows, PRODUCT), f"{scratch}/1", buckets=16)
    batch = [("new", "k7", None), ("n8", "k8", rows[8][2]), ("x", "added", "y")]
    second = upsert_buckets(spark, first, f"{scratch}/2", spark.createDataFrame(batch, PRODUCT))
    before, after = layout(spark, first), layout(spark, second)
    assert 1 <= sum(before[i].folder != after[i].folder for i in range(16)) <= 3
    held = {r[1]: r for r in rows} | {r[1]: r for r in batch}
    assert {tuple(r) for r in read_buckets(spark, second, PRODUCT).collect()} == set(held.values())
    assert {tuple(r) for r in read_buckets(spark, first, PRODUCT).collect()} == set(rows)
    changed = {tuple(r) for r in differences(spark, first, second, PRODUCT).collect()}
    assert changed == {("k7", "changed", "n7", None, "new", None), ("added", "inserted", None, None, "x", "y")}
    back = {tuple(r)[:2] for r in differences(spark, second, first, PRODUCT).collect()}
    assert back == {("k7", "changed"), ("added", "deleted")}
    third = upsert_buckets(spark, second, f"{scratch}/3", spark.createDataFrame([], PRODUCT))
    assert differences(spark, second, third, PRODUCT).count() == 0


def test_silences_of_sources(spark):
    from skumend.operators.deliveries import silences

    start, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    times = {"a": [0, 5, 29, 53, 53, 77.5], "b": [0, 100], "c": [99], "late": [10, 40], None: [130]}
    rows = [(source, start + t * hour) for source, hours in times.items() for t in hours]
    found = {tuple(r) for r in silences(spark.createDataFrame(rows, "source string, delivered_at timestamp")).collect()}
    at = lambda t: start + t * hour
    assert found == {
        ("a", at(53), at(77.5), 88_200), ("a", at(77.5), None, 189_000), ("b", at(0), at(100), 360_000), ("b", at(100), None, 108_000),
        ("c", at(99), None, 111_600), ("late", at(10), at(40), 108_000), ("late", at(40), None, 324_000),
    }


def test_versions_in_buckets_are_compared_where_they_lie(spark, scratch, monkeypatch):
    monkeypatch.setattr("skumend.sources.buckets.MAX_SENT_KEYS", 2)
    rows = [(f"n{i}", f"k{i}", None) for i in range(50)]
    first = create_buckets(spark.createDataFrame(rows, PRODUCT), f"{scratch}/1", buckets=4)
    batch = [("new", f"k{i}", "") for i in range(45, 55)]
    second = upsert_buckets(spark, first, f"{scratch}/2", spark.createDataFrame(batch, PRODUCT))
    assert {tuple(r) for r in read_buckets(spark, second, PRODUCT).collect()} == {*rows[:45], *batch}
    changes = differences(spark, first, second, PRODUCT)
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    kinds = Counter((r["change"], r["old_name"] is None, r["name"]) for r in changes.collect())
    assert kinds == {("changed", False, "new"): 5, ("inserted", True, "new"): 5}
