"""Plan checks: pruned scans, no Python in the core operators, bounded broadcasts."""

from __future__ import annotations

import pytest

from skumend.operators.deliveries import with_held_row
from skumend.operators.ranking import hot_groups
from skumend.operators.similar import one_edit_apart
from skumend.plans import key_repair, merging, summaries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        key_repair.distinct_on,
        key_repair.duplicate_count,
        key_repair.key_violations,
        merging.update_matched,
        merging.new_rows,
        merging.upsert_first_per_key,
        summaries.count_by,
        summaries.refresh_summary,
        summaries.summary_drift,
    ],
)
def test_core_jobs_run_without_python(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_count_by_reads_only_the_name_column(spark, data_root):
    df = summaries.count_by(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<name:string>" in plan or "struct<name:string>" in plan


def test_key_check_is_pushed_to_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from skumend.sources.feed import feed_batch, read_table

    batch = feed_batch(read_table(spark, f"{data_root}/sf0.001", "feed_rows"))
    plan = plan_text(batch.where(F.col("sku").isNull()))
    assert "IsNull(sku)" in plan


def test_names_are_dealt_out_before_their_keys_are_made(spark):
    plan = plan_text(one_edit_apart(spark.createDataFrame([("Ann",), ("Anne",)], "name string")))
    # Only partitions asked for by number stay apart however small the names are.
    assert "REPARTITION_BY_NUM" in plan and "SortMergeJoin" in plan


def test_held_rows_are_found_in_one_pass_over_the_writes(spark, scratch):
    row = ("Ann", "k", "x", 1)
    writes = spark.createDataFrame([row], "name string, sku string, description string, delivery_id long")
    writes.selectExpr("*", "timestamp'2026-01-01' as delivered_at").write.parquet(f"{scratch}/writes")
    products = spark.createDataFrame([row[:3]], "name string, sku string, description string")
    held = with_held_row(spark.read.parquet(f"{scratch}/writes"), products)
    assert plan_text(held).count("FileScan parquet") == 1
    assert held.first()["held"].asDict() == {"name": "Ann", "description": "x"}


def test_large_groups_are_known_after_one_pass(spark, scratch):
    spark.createDataFrame([("k",)] * 9 + [("j",)] * 4 + [(None,)] * 8, "sku string").write.parquet(f"{scratch}/rows")
    hot = hot_groups(spark.read.parquet(f"{scratch}/rows"), ["sku"], 3, hot_rows=2)
    assert {r["sku"] for r in hot.collect()} == {"k", None}
    assert "FileScan" not in plan_text(hot)
