"""Runs that stop anywhere can be started again; nothing is lost to caps or late manifests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skumend.operators.keys import rekey_until_unique
from skumend.plans.ingest import IngestStopped, ingest, same_rows
from skumend.schemas import PRODUCT
from skumend.sources.tables import VersionWriter, committed
from skumend.streaming.landing import run_landing_stream
from skumend.streaming.stream_ingest import run_feed_stream
from skumend.streaming.versions import committed_versions, read_latest
from skumend.streaming.volume import run_volume_stream

ROWS = [("Ann", "k", "x"), ("Bo", "k", "y"), (None, "q", "z")]


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("stop", ["staging", "products", "summary", "report", "commit"])
def test_a_run_stopped_at_any_table_restarts(spark, scratch, stop, monkeypatch):
    batch = spark.createDataFrame(ROWS, PRODUCT)
    expected = values(ingest(spark, batch, f"{scratch}/whole").products)

    def on_step(step):
        if step == stop:
            raise IngestStopped(step)

    if stop == "commit":  # stop after the commit folder exists but before it holds a record
        def half(self):
            os.makedirs(f"{self.path}/_commit/{self.attempt}/_temporary/0")
            raise IngestStopped(stop)

        with monkeypatch.context() as patch, pytest.raises(IngestStopped):
            patch.setattr(VersionWriter, "commit", half)
            ingest(spark, batch, f"{scratch}/out")
    else:
        with pytest.raises(IngestStopped):
            ingest(spark, batch, f"{scratch}/out", on_step=on_step)
    assert committed(spark, f"{scratch}/out") is None
    assert values(ingest(spark, batch, f"{scratch}/out").products) == expected


def test_a_folder_of_another_table_is_refused(spark, scratch):
    batch = spark.createDataFrame(ROWS, PRODUCT)
    batch.write.parquet(f"{scratch}/other")
    with pytest.raises(FileExistsError):
        ingest(spark, batch, f"{scratch}/other")


def test_long_chains_of_colliding_suffixes_end_unique(spark):
    chain = ["k", "k"] + ["k" + "-dup-1" * n for n in range(1, 6)]
    df = spark.createDataFrame([(str(i), k, "") for i, k in enumerate(chain)], PRODUCT)
    keys = [r["sku"] for r in rekey_until_unique(df).collect()]
    assert len(keys) == len(set(keys)) == len(chain)


def test_records_wait_for_their_manifest_row(spark, scratch):
    def manifest(*ids):
        rows = [(i, dt.datetime(2026, 3, i), "staged") for i in ids]
        return spark.createDataFrame(rows, "delivery_id bigint, delivered_at timestamp, status string")

    schema = "delivery_id bigint, line_no int, name string, sku string, description string"
    spark.createDataFrame([(1, 1, "Ann", "a", "x"), (2, 1, "Bo", "b", "y")], schema).write.parquet(f"{scratch}/feed")
    base = spark.createDataFrame([], PRODUCT)
    state = run_feed_stream(spark, f"{scratch}/feed", manifest(1), base, f"{scratch}/work")
    assert values(read_latest(spark, state, "products")) == [("Ann", "a", "x")]
    state = run_feed_stream(spark, f"{scratch}/feed", manifest(1, 2), base, f"{scratch}/work")
    assert values(read_latest(spark, state, "products")) == [("Ann", "a", "x"), ("Bo", "b", "y")]


FEED = "delivery_id bigint, line_no int, name string, sku string, description string"


def manifest(spark, *days):
    """One delivery for each day of a month, exported and delivered on it."""
    rows = [(d, f"{d}.csv", "pos", dt.datetime(2026, 3, d), dt.datetime(2026, 3, d), "staged") for d in days]
    schema = "delivery_id bigint, file_name string, source string, exported_at timestamp, delivered_at timestamp, status string"
    return spark.createDataFrame(rows, schema)


def test_landed_files_wait_for_their_manifest_row(spark, scratch):
    for day, record in ((1, "Ann,a,x"), (2, "Bo,b,y"), (3, "Cy,,no key")):
        os.makedirs(f"{scratch}/land/delivery_id={day}")
        with open(f"{scratch}/land/delivery_id={day}/f.csv", "w") as out:
            out.write(f"name,sku,description\n{record}\n")
    base = spark.createDataFrame([], PRODUCT)
    for days, products, rejected in (((1,), 1, 0), ((1, 2), 2, 0), ((1, 2, 3), 2, 1), ((1, 2, 3), 2, 1)):
        state = run_landing_stream(spark, f"{scratch}/land", manifest(spark, *days), base, f"{scratch}/work")
        assert read_latest(spark, state, "products").count() == products
        assert read_latest(spark, state, "quarantine").count() == rejected
    assert committed_versions(spark, state).count() == 3  # the last call had nothing to publish


def test_a_delivery_spread_over_micro_batches_is_published_whole(spark, scratch):
    for line in (1, 2, 3):
        spark.createDataFrame([(1, line, f"n{line}", "k", "")], FEED).coalesce(1).write.parquet(f"{scratch}/feed/chunk={line}")
    base = spark.createDataFrame([], PRODUCT)
    state = run_feed_stream(spark, f"{scratch}/feed", manifest(spark, 1), base, f"{scratch}/work", max_files_per_trigger=1)
    assert committed_versions(spark, state).count() == 1
    assert values(read_latest(spark, state, "products").select("sku")) == [("k",), ("k-dup-1",), ("k-dup-2",)]


def test_late_records_are_counted_and_reported(spark, scratch):
    # The newest export arrives first; a line of the old file comes twice.
    chunks = [[(20, 1)], [(2, 1), (2, 2), (18, 1)], [(2, 2), (2, 40_000), (20, 1)]]
    for i, keys in enumerate(chunks):
        rows = [(*key, None, "k", None) for key in keys]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{scratch}/feed/chunk={i}")
        found = run_volume_stream(spark, f"{scratch}/feed", manifest(spark, 2, 18, 20), f"{scratch}/work")
    counts = {r["export_hour"].day: (r["records"], r["late_records"]) for r in found.collect()}
    assert counts == {2: (3, 3), 18: (1, 0), 20: (1, 0)}


def test_each_version_comes_with_its_summary(spark, scratch):
    base = spark.createDataFrame([("Ann", "k", ""), (None, "q", "")], PRODUCT)
    # "Gone" has no products; NULL was stored twice and gives way to one row.
    summary = spark.createDataFrame([("Gone", 4), ("Ann", 9), (None, 1), (None, 2)], "name string, no_of_products int")
    expected = [[("Bo", 1), ("Gone", 4), ("Ann", 9), (None, 1)], [("Bo", 1), ("Cy", 2), ("Gone", 4), ("Ann", 9), (None, 1)]]
    for day, rows in ((1, [(1, 1, "Bo", "k", "")]), (2, [(2, 1, "Cy", "x", ""), (2, 2, "Cy", "y", "")])):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{scratch}/feed/chunk={day}")
        for _ in range(2):  # the second call finds nothing new
            state = run_feed_stream(spark, f"{scratch}/feed", manifest(spark, 1, 2), base, f"{scratch}/work", summary=summary)
            assert values(read_latest(spark, state, "summary")) == sorted(expected[day - 1], key=str)


def test_two_tables_are_compared_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(parts):
        for part in parts:
            read.add(len(part))
            yield part

    table = lambda rows: spark.createDataFrame(rows, "name string, n int").mapInPandas(seen, "name string, n int")
    rows = [("Ann", 1), ("Ann", 1), (None, None)]
    assert same_rows(table(rows), table(rows[::-1]))
    assert read.value == 2 * len(rows)
    assert not same_rows(table(rows), table([rows[0], rows[2], rows[2]]))
    assert not same_rows(table(rows), table(rows[1:])) and not same_rows(table(rows[1:]), table(rows))
