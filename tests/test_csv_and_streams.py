"""CSV dialect, raw-record checks and the streaming jobs on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from skumend.operators.deliveries import replay_in_order
from skumend.schemas import PRODUCT
from skumend.sources.feed import staged_records
from skumend.sources import csv_feed
from skumend.sources.csv_feed import csv_scan
from skumend.streaming.landing import run_landing_stream
from skumend.streaming.stream_ingest import StopDrill, current_table, run_feed_stream
from skumend.streaming.versions import read_latest
from tests import plain_csv


def write_file(path: str, text: str, packed: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if packed:
        with gzip.open(path, "wb") as out:
            out.write(data)
    else:
        with open(path, "wb") as out:
            out.write(data)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_csv_dialect(spark, scratch):
    text = (
        "x,y,z\n"
        'Ann,k1,"two\nlines"\n'
        'Bo,k2,"say ""hi"", ok"\n'
        ',k3,""\n'
        '" Cy ",k4, c:\\d \n'
    )
    write_file(f"{scratch}/plain/a.csv", text)
    write_file(f"{scratch}/packed/a.csv.gz", text, packed=True)
    expected = [
        (" Cy ", "k4", " c:\\d "),
        ("Ann", "k1", "two\nlines"),
        ("Bo", "k2", 'say "hi", ok'),
        (None, "k3", ""),
    ]
    for folder in ("plain", "packed"):
        assert sorted_rows(csv_scan(spark, f"{scratch}/{folder}")) == sorted(
            expected, key=lambda t: [(v is None, str(v)) for v in t]
        )


def test_csv_wrong_field_count_fails(spark, scratch):
    write_file(f"{scratch}/bad/a.csv", "a,b,c\nA,k\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        csv_scan(spark, f"{scratch}/bad").collect()


def test_csv_missing_path_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        csv_scan(spark, f"{scratch}/nothing-here").collect()


def made_up_texts(signs: str, n: int) -> list[str]:
    """Random texts of CSV signs: most are broken in some way."""
    rng = random.Random(8)
    return ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(n)]


def test_record_problems_equal_a_plain_reading(spark):
    records = ["Ann,k,x", 'Ann,k,"a, ""b"""', '"",k,', "", None, "Ann,k", "Ann,k,x,y", "Ann,,x", 'Ann,"",x', 'Ann,k,"open', "a,b,c\n", "\na,b,"]
    records += made_up_texts('a",,\n', 3000) + ['x,k,"' + '""' * 50_000 + '"', 'x,k,"' + 'a""' * 50_000]
    df = spark.createDataFrame(list(enumerate(records)), "i int, record string")
    found = {r["i"]: r["problem"] for r in df.select("i", csv_feed.record_problem(F.col("record")).alias("problem")).collect()}
    assert found == {i: plain_csv.record_problem(r) for i, r in enumerate(records)}


def test_records_of_a_file_equal_a_plain_reading(spark):
    texts = ['h1,h2,h3\nA,k,"x\ny"\nB,j,z\n', 'h\nA,k,"open\nB,j,z\n', "", "\n", "\n\n", "a\n\nb"] + made_up_texts('a",\n\n', 3000)
    texts.append("h,h,h\n" + 'A,"k","x\ny ""z"""\n' * 20_000)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"]: r["records"] for r in df.select("i", csv_feed.split_records(F.col("text")).alias("records")).collect()}
    assert found == {i: plain_csv.split_records(t) for i, t in enumerate(texts)}


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def manifest(spark, entries):
    return spark.createDataFrame(
        [(d, f"f{d}.csv", "pos", T0, T0 + dt.timedelta(minutes=m), None, False, status) for d, m, status in entries],
        "delivery_id bigint, file_name string, source string, exported_at timestamp, delivered_at timestamp, "
        "declared_rows int, compressed boolean, status string",
    )


def test_stream_ingest_in_chunks_equals_replay(spark, scratch):
    # Delivery 2 lands before delivery 1 but its records arrive first and last.
    deliveries = manifest(spark, [(1, 30, "staged"), (2, 10, "staged"), (3, 20, "staged")])
    records = [
        (2, 1, "Zed", "k", "old"),
        (1, 1, "Bo", "k", "new"),
        (1, 2, "Ann", "k", "newer"),
        (3, 1, None, "j", None),
        (3, 1, None, "j", None),
        (2, 2, "Ann", "k", "two"),
        (1, 3, "Cy", "m", ""),
    ]
    chunks = [[records[0], records[3]], [records[1], records[4]], [records[2], records[5], records[6]]]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, "delivery_id bigint, line_no int, name string, sku string, description string").coalesce(
            1
        ).write.parquet(f"{scratch}/feed/chunk={i}")
    base = spark.createDataFrame([("Old", "k", "kept?"), ("Keep", "z", "z")], PRODUCT)
    feed = staged_records(spark.read.parquet(f"{scratch}/feed"))
    expected = sorted_rows(replay_in_order(base, feed, deliveries))
    state = run_feed_stream(spark, f"{scratch}/feed", deliveries, base, f"{scratch}/work", max_files_per_trigger=1)
    assert sorted_rows(current_table(spark, state, "products", base).select("name", "sku", "description")) == expected
    counts = sorted_rows(read_latest(spark, state, "counts"))
    live = sorted_rows(
        spark.createDataFrame(expected, PRODUCT).groupBy("name").agg(F.count(F.lit(1)).cast("int"))
    )
    assert counts == live


def test_stream_restart_resumes_without_loss(spark, scratch):
    deliveries = manifest(spark, [(1, 10, "staged"), (2, 20, "staged")])
    schema = "delivery_id bigint, line_no int, name string, sku string, description string"
    for i in range(4):
        spark.createDataFrame(
            [(1 + i % 2, i * 10 + j, f"n{j}", f"k{j % 3}", f"d{i}") for j in range(5)], schema
        ).coalesce(1).write.parquet(f"{scratch}/feed/chunk={i}")
    base = spark.createDataFrame([], PRODUCT)
    work = f"{scratch}/work"

    def stop(batch_id):
        if batch_id == 1:
            raise StopDrill("stop")

    with pytest.raises(Exception):
        run_feed_stream(spark, f"{scratch}/feed", deliveries, base, work, max_files_per_trigger=1, after_commit=stop)
    state = run_feed_stream(spark, f"{scratch}/feed", deliveries, base, work, max_files_per_trigger=1)
    feed = staged_records(spark.read.parquet(f"{scratch}/feed"))
    assert sorted_rows(read_latest(spark, state, "products")) == sorted_rows(replay_in_order(base, feed, deliveries))


def test_landing_stream_quarantines_bad_files(spark, scratch):
    deliveries = manifest(spark, [(7, 10, "pending"), (8, 20, "pending"), (9, 30, "pending")])
    write_file(f"{scratch}/land/delivery_id=7/a.csv", 'Name,SKU,Description\nAnn,k,"x\ny"\nBo,k,y\n')
    write_file(f"{scratch}/land/delivery_id=8/b.csv.gz", "buyer,sku,description\nCy,k,z\nDi,,w\n", packed=True)
    write_file(f"{scratch}/land/delivery_id=9/c.csv.gz", "buyer,sku,description\nEd,k,late\n", packed=True)
    base = spark.createDataFrame([("Old", "q", "q")], PRODUCT)
    state = run_landing_stream(spark, f"{scratch}/land", deliveries, base, f"{scratch}/work")
    assert sorted_rows(read_latest(spark, state, "products")) == sorted_rows(
        spark.createDataFrame(
            [("Ed", "k", "late"), ("Bo", "k-dup-1", "y"), ("Old", "q", "q")], PRODUCT
        )
    )
    quarantined = read_latest(spark, state, "quarantine").collect()
    assert [(r["delivery_id"], r["first_bad_record"], r["bad_records"]) for r in quarantined] == [(8, 2, 1)]
    # Files already processed are not processed again.
    again = run_landing_stream(spark, f"{scratch}/land", deliveries, base, f"{scratch}/work")
    assert read_latest(spark, again, "quarantine").count() == 1


def test_tables_are_compared_without_moving_their_texts(spark, scratch):
    from skumend.sources.csv_feed import changed_rows

    schema = "name string, sku string, description string"
    rows = [("a", "k", "long text"), ("a", "k", "long text"), (None, "j", ""), ("ab", "c", "d")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/source")
    source = spark.read.parquet(f"{scratch}/source")
    same = changed_rows({"plain": source, "gzip": source.repartition(3)}, source)
    assert same.isEmpty()
    moved = [line for line in same._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert moved and not any("description" in line for line in moved)
    for other in (rows[1:], [*rows, rows[0]], [*rows[:2], ("", "j", ""), rows[3]], [*rows[:3], ("a", "bc", "d")]):
        found = changed_rows({"plain": source, "gzip": spark.createDataFrame(other, schema)}, source).collect()
        assert found and all(r["plain"] == 0 and r["gzip"] != 0 for r in found)


def test_a_run_drops_copies_of_staged_records(spark):
    from skumend.operators.deliveries import run_writes

    records = [(1, 1, "Ann", "k", "x"), (1, 2, "Ann", "k", "x"), (2, 1, "Ann", "k", "x")] * 2
    feed = spark.createDataFrame(records, "delivery_id long, line_no int, name string, sku string, description string")
    runs = spark.sql("select id delivery_id, timestamp'2026-01-01' delivered_at from range(1, 3)")
    written = run_writes(feed, runs, record_id=["line_no"])
    assert sorted((r["delivery_id"], r["sku"]) for r in written.collect()) == [(1, "k"), (1, "k-dup-1"), (2, "k")]
