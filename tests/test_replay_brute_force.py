"""The delivery replay and its summary against a plain Python replay, one run at a time."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from skumend.plans import merging


def _order_key(record):
    name, description = record[0], record[2]
    return (name is None, name or "", description is None, description or "")


def python_replay(data_dir, order=("delivered_at", "delivery_id"), history=None, skipped_file=None, reports=None):
    """Products and summary after all runs; ``history`` gets (delivery, records, written rows, rows they replaced).

    Deliveries of ``skipped_file`` are left out.  ``reports`` gets one log line for each run.
    """
    rows = pq.read_table(f"{data_dir}/feed_rows.parquet").to_pylist()
    deliveries = pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist()
    products = {r["sku"]: (r["name"], r["sku"], r["description"]) for r in pq.read_table(f"{data_dir}/products.parquet").to_pylist()}
    summary = [(r["name"], r["no_of_products"]) for r in pq.read_table(f"{data_dir}/product_counts.parquet").to_pylist()]
    records: dict[int, dict[int, tuple]] = {}
    for r in rows:
        records.setdefault(r["delivery_id"], {})[r["line_no"]] = (r["name"], r["sku"], r["description"])
    runs = sorted(
        (d for d in deliveries if d["status"] == "staged" and d["file_name"] != skipped_file), key=lambda d: tuple(d[c] for c in order)
    )
    for run in runs:
        batch = list(records.get(run["delivery_id"], {}).values())
        by_sku: dict[str, list[tuple]] = {}
        for rec in batch:
            by_sku.setdefault(rec[1], []).append(rec)
        rekeyed = []
        for sku, group in by_sku.items():
            for n, rec in enumerate(sorted(group, key=_order_key), 1):
                rekeyed.append((rec[0], sku if n == 1 else f"{sku}-dup-{n - 1}", rec[2]))
        first: dict[str, tuple] = {}
        for rec in sorted(rekeyed, key=_order_key):
            first.setdefault(rec[1], rec)
        if history is not None:
            history.append((run["delivery_id"], len(batch), first, {k: products.get(k) for k in first}))
        inserted, equal = sum(k not in products for k in first), sum(products.get(k) == row for k, row in first.items())
        products.update(first)
        fresh = Counter(p[0] for p in products.values())
        summary = [s for s in summary if s[0] not in fresh] + list(fresh.items())
        if reports is not None:
            counts = (len(batch) - len(by_sku), len(batch) - len(first), inserted, len(first) - inserted - equal, equal)
            reports.append((len(reports) + 1, run["delivery_id"], *counts, len(products), len(summary)))
    return Counter(products.values()), Counter(summary)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_and_summary_match_a_run_by_run_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected_products, expected_summary = python_replay(data_dir)
    products = Counter(tuple(r) for r in merging.ingest_deliveries_in_order(spark, data_dir).collect())
    summary = Counter(tuple(r) for r in merging.ingest_deliveries_in_order_summary(spark, data_dir).collect())
    assert products == expected_products
    assert summary == expected_summary


def python_resent(data_dir):
    rows = pq.read_table(f"{data_dir}/feed_rows.parquet").to_pylist()
    deliveries = {d["delivery_id"]: d for d in pq.read_table(f"{data_dir}/feed_deliveries.parquet").to_pylist()}
    content: dict[int, set] = {}
    for r in rows:
        if deliveries.get(r["delivery_id"], {}).get("status") == "staged":
            content.setdefault(r["delivery_id"], set()).add((r["line_no"], r["name"], r["sku"], r["description"]))
    groups: dict[frozenset, list[int]] = {}
    for d, recs in content.items():
        groups.setdefault(frozenset(recs), []).append(d)
    out = set()
    for members in groups.values():
        ordered = sorted(members, key=lambda d: (deliveries[d]["delivered_at"], d))
        for d in ordered[1:]:
            out.add((d, ordered[0], deliveries[d]["delivered_at"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resent_deliveries_match_a_set_comparison(spark, data_root, folder):
    from skumend.plans import feed_audit

    data_dir = f"{data_root}/{folder}"
    got = {(r[0], r[1], r[2]) for r in feed_audit.resent_deliveries(spark, data_dir).collect()}
    expected = {(d, o, t.replace(tzinfo=None)) for d, o, t in python_resent(data_dir)}
    assert got == expected
    assert expected or folder == "odd"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_of_single_deliveries_match_a_run_by_run_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs, newest_runs = [], []
    python_replay(data_dir, history=runs)
    python_replay(data_dir, order=("exported_at", "delivered_at", "delivery_id"), history=newest_runs)
    last = {sku: (row, d) for d, _, written, _ in runs for sku, row in written.items()}
    newest = {sku: (row, d) for d, _, written, _ in newest_runs for sku, row in written.items()}

    kept = {}
    for d, n, written, _ in runs:
        same = sum(last[sku][0] == row for sku, row in written.items())
        kept[d] = (n, n - len(written), same, len(written) - same)
    assert {r[0]: tuple(r[1:]) for r in merging.records_kept_per_delivery(spark, data_dir).collect()} == kept

    repairs = {
        (sku, row[0], row[2], d, newest[sku][0][0], newest[sku][0][2], newest[sku][1])
        for sku, (row, d) in last.items()
        if row != newest[sku][0]
    }
    assert {tuple(r) for r in merging.late_file_repairs(spark, data_dir).collect()} == repairs

    impact, by_id = set(), {run[0]: run for run in runs}
    for copy, original, _ in python_resent(data_dir):
        written, before = by_id[copy][2:]
        equal = sum(before[sku] == row for sku, row in written.items())
        impact.add((copy, original, len(written), equal, len(written) - equal))
    assert {tuple(r) for r in merging.resent_delivery_impact(spark, data_dir).collect()} == impact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_reports_match_a_run_by_run_replay(spark, data_root, folder):
    reports = []
    python_replay(f"{data_root}/{folder}", reports=reports)
    assert sorted(tuple(r) for r in merging.delivery_run_reports(spark, f"{data_root}/{folder}").collect()) == reports
