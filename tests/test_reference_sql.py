"""Each query against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from skumend.plans import feed_audit, ingest, key_repair, merging, purchases, summaries
from skumend.plans.reference_sql import reference_sql
from skumend.streaming import stream_ingest
from tests.helpers import assert_same

QUERIES = {
    "occurrence_number": key_repair.occurrence_number,
    "duplicate_rows": key_repair.duplicate_rows,
    "rekey_duplicates": key_repair.rekey_duplicates,
    "distinct_on": key_repair.distinct_on,
    "duplicate_count": key_repair.duplicate_count,
    "key_violations": key_repair.key_violations,
    "suffix_collisions": key_repair.suffix_collisions,
    "rekey_per_delivery": key_repair.rekey_per_delivery,
    "stage_feed_batch": key_repair.stage_feed_batch,
    "update_matched": merging.update_matched,
    "new_rows": merging.new_rows,
    "upsert_change_classes": merging.upsert_change_classes,
    "upsert_change_counts": merging.upsert_change_counts,
    "upsert_first_per_key": merging.upsert_first_per_key,
    "ingest_deliveries_in_order": merging.ingest_deliveries_in_order,
    "products_by_delivery_lineage": merging.products_by_delivery_lineage,
    "ingest_run": ingest.ingest_run,
    "ingest_keep_all_purchases": purchases.ingest_keep_all_purchases,
    "ingest_run_summary": ingest.ingest_run_summary,
    "ingest_run_report": ingest.ingest_run_report,
    "count_by": summaries.count_by,
    "summary_update": summaries.summary_update,
    "summary_new_groups": summaries.summary_new_groups,
    "refresh_summary": summaries.refresh_summary,
    "refresh_summary_drop_stale": summaries.refresh_summary_drop_stale,
    "stale_summary_names": summaries.stale_summary_names,
    "summary_drift": summaries.summary_drift,
    "inspect_counts": summaries.inspect_counts,
    "products_per_name_histogram": summaries.products_per_name_histogram,
    "top_buyers": summaries.top_buyers,
    "summary_top_k": summaries.summary_top_k,
    "duplicate_families": summaries.duplicate_families,
    "top_repeated_skus": feed_audit.top_repeated_skus,
    "duplicate_sku_profile": feed_audit.duplicate_sku_profile,
    "duplicates_per_delivery": feed_audit.duplicates_per_delivery,
    "delivery_reconciliation": feed_audit.delivery_reconciliation,
    "buyer_activity_span": feed_audit.buyer_activity_span,
    "stream_products_per_name": stream_ingest.stream_products_per_name,
    "stream_new_sku_first_seen": stream_ingest.stream_new_sku_first_seen,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ingest_equals_delivery_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    streamed = stream_ingest.stream_ingest_deliveries(spark, data_dir)
    assert_same(streamed, reference_sql("ingest_deliveries_in_order"), data_dir)


@pytest.mark.parametrize("job", [ingest.ingest_rerun_same_batch, ingest.ingest_restart_after_stop])
def test_rerun_and_restart_end_with_one_runs_products(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    assert_same(job(spark, data_dir), reference_sql("ingest_run"), data_dir)


def test_ensure_tables_creates_missing_and_keeps_existing(spark, scratch):
    from skumend.schemas import PRODUCT, SUMMARY

    folder = f"{scratch}/tables"
    created = ingest.ensure_tables(spark, folder)
    assert created.count() == 0 and created.schema == PRODUCT
    spark.createDataFrame([("Ann", "k", "x")], PRODUCT).write.mode("append").parquet(f"{folder}/products.parquet")
    again = ingest.ensure_tables(spark, folder)
    assert [tuple(r) for r in again.collect()] == [("Ann", "k", "x")]
    assert spark.read.parquet(f"{folder}/product_counts.parquet").schema == SUMMARY
