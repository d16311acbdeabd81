"""Sketch-based queries against exact counts, and the volume stream against its batch form."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from skumend.plans import feed_audit, summaries
from skumend.streaming import volume


def exact(sql, data_dir):
    con = duckdb.connect()
    for t in ["feed_rows", "products"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    names = exact("SELECT COUNT(DISTINCT name) FROM feed_rows", data_dir)[0][0]
    skus = exact("SELECT COUNT(DISTINCT sku) FROM feed_rows", data_dir)[0][0]
    assert abs(feed_audit.approx_distinct_names(spark, data_dir).first()[0] - names) <= 0.05 * names
    assert abs(feed_audit.approx_distinct_skus(spark, data_dir).first()[0] - skus) <= 0.05 * skus
    per = dict(exact("SELECT delivery_id, COUNT(DISTINCT sku) FROM feed_rows GROUP BY delivery_id", data_dir))
    got = {r[0]: r[1] for r in feed_audit.approx_distinct_skus_per_delivery(spark, data_dir).collect()}
    assert set(got) == set(per)
    assert all(abs(got[d] - per[d]) <= 0.05 * per[d] for d in per)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_cover_every_key_above_one_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = exact(
        "SELECT sku, COUNT(*) FROM (SELECT DISTINCT delivery_id, line_no, sku FROM feed_rows) GROUP BY sku", data_dir
    )
    total = sum(n for _, n in counts)
    got = {r[0]: r[1] for r in feed_audit.approx_top_repeated_skus(spark, data_dir).collect()}
    exact_counts = dict(counts)
    for sku, n in counts:
        if n >= 0.01 * total:
            assert sku in got
    for sku, n in got.items():
        assert exact_counts[sku] >= 0.005 * total
        assert abs(n - exact_counts[sku]) <= 0.05 * exact_counts[sku]


def test_quantiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = sorted(
        n for (n,) in exact("SELECT COUNT(*) FROM products WHERE name IS NOT NULL GROUP BY name", data_dir)
    )
    m = len(counts)
    got = {r[0]: r[1] for r in summaries.approx_products_per_name_quantiles(spark, data_dir).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        lo = counts[max(0, int((q - 0.01) * m) - 1)]
        hi = counts[min(m - 1, int((q + 0.01) * m))]
        assert lo <= got[q] <= hi


def test_volume_stream_equals_batch_count(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = volume.stream_hourly_feed_volume(spark, data_dir).collect()
    assert not any(r["late_records"] for r in rows)  # one micro-batch has nothing before it to be late for
    streamed = Counter(tuple(r)[:3] for r in rows)
    batch = Counter(tuple(r) for r in feed_audit.feed_volume_by_hour(spark, data_dir).collect())
    assert streamed == batch
