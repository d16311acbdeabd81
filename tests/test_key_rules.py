"""Key repair, merge and summary rules on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skumend.operators import keys, merge, summary
from skumend.operators.ranking import materialise, occurrence_number
from skumend.plans.ingest import NullKeyError, apply_batch, ingest
from skumend.schemas import PRODUCT, SUMMARY


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def _order(row):
    return [(v is None, str(v)) for v in row]


def products(spark, data):
    return spark.createDataFrame(data, PRODUCT)


def run(spark, scratch, batch, existing=(), drop_stale=False):
    prev = products(spark, list(existing))
    return ingest(
        spark,
        products(spark, batch),
        f"{scratch}/out",
        prev_products=prev,
        prev_summary=summary.count_by(prev),
        drop_stale=drop_stale,
    )


def test_first_record_by_name_keeps_the_key(spark, scratch):
    result = run(spark, scratch, [("Cy", "k", "z"), ("Ann", "k", "x"), ("Bo", "k", "y")])
    assert rows(result.products) == [("Ann", "k", "x"), ("Bo", "k-dup-1", "y"), ("Cy", "k-dup-2", "z")]


def test_identical_rows_are_both_kept(spark, scratch):
    result = run(spark, scratch, [("Ann", "k", "x"), ("Ann", "k", "x")])
    assert rows(result.products) == [("Ann", "k", "x"), ("Ann", "k-dup-1", "x")]


def test_null_payload_is_renamed_like_any_other(spark, scratch):
    result = run(spark, scratch, [("Ann", "k", "x"), (None, "k", "y")])
    assert rows(result.products, ["sku", "name", "description"]) == [("k", "Ann", "x"), ("k-dup-1", None, "y")]


def test_collision_with_an_existing_suffix_is_reported(spark, scratch):
    result = run(spark, scratch, [("Ann", "k", "x"), ("Bo", "k", "y"), ("Cy", "k-dup-1", "z")])
    assert rows(result.products) == [("Ann", "k", "x"), ("Bo", "k-dup-1", "y")]
    assert result.report.first()["duplicates_after"] == 1


def test_suffixes_follow_the_batch(spark, scratch):
    result = run(
        spark, scratch, [("Ann", "k", "x"), ("Bo", "k", "y"), ("Cy", "k", "z")], [("Bo", "k", "y"), ("Cy", "k-dup-1", "z")]
    )
    assert rows(result.products) == [("Ann", "k", "x"), ("Bo", "k-dup-1", "y"), ("Cy", "k-dup-2", "z")]


def test_smaller_batch_leaves_old_suffixes(spark, scratch):
    result = run(spark, scratch, [("Cy", "k", "z")], [("Bo", "k", "y"), ("Cy", "k-dup-1", "z")])
    assert rows(result.products) == [("Cy", "k", "z"), ("Cy", "k-dup-1", "z")]


def test_null_overwrites_and_stale_names_stay(spark, scratch):
    result = run(spark, scratch, [("Bo", "k", None)], [("Ann", "k", "x")])
    assert rows(result.products) == [("Bo", "k", None)]
    assert rows(result.summary) == [("Ann", 1), ("Bo", 1)]


def test_drop_stale_keeps_only_live_names(spark, scratch):
    result = run(spark, scratch, [("Bo", "k", None)], [("Ann", "k", "x")], drop_stale=True)
    assert rows(result.summary) == [("Bo", 1)]


def test_null_name_is_one_summary_row(spark, scratch):
    result = run(spark, scratch, [(None, "k", "x")], [(None, "k", "x")])
    assert rows(result.summary) == [(None, 1)]


def test_null_key_fails_before_any_write(spark, scratch):
    with pytest.raises(NullKeyError):
        run(spark, scratch, [("Ann", None, "x")])
    from skumend.sources.tables import path_exists

    assert not path_exists(spark, f"{scratch}/out")


def test_output_must_differ_from_previous_version(spark, scratch):
    first = run(spark, scratch, [("Ann", "k", "x")])
    with pytest.raises(ValueError):
        ingest(spark, products(spark, [("Bo", "k", "y")]), first.version.path, prev_dir=first.version.path)
    with pytest.raises(FileExistsError):
        ingest(spark, products(spark, [("Bo", "k", "y")]), first.version.path)
    assert rows(first.version.read(spark, "products")) == [("Ann", "k", "x")]


def test_empty_batch_changes_nothing(spark, scratch):
    result = run(spark, scratch, [], [("Ann", "k", "x")])
    assert rows(result.products) == [("Ann", "k", "x")]
    report = result.report.first()
    assert report["duplicates_before"] == 0 and report["duplicates_after"] == 0


def test_rerun_on_own_output_changes_nothing(spark, scratch):
    batch = [("Cy", "k", "z"), ("Ann", "k", "x"), (None, "j", None), ("", "j", "")]
    first = run(spark, scratch, batch)
    second = ingest(spark, products(spark, batch), f"{scratch}/second", prev_dir=first.version.path)
    assert rows(second.products) == rows(first.products)
    assert rows(second.summary) == rows(first.summary)


@pytest.mark.parametrize("hot_rows", [10, 100, 10**6])
def test_numbering_survives_repartitioning_and_hot_keys(spark, hot_rows):
    # One hot key holds most rows; the numbering must still be 1..n in order.
    data = [(f"n{i % 97:03d}", "HOT", f"d{i}") for i in range(3000)] + [(f"n{i}", f"k{i % 50}", None) for i in range(500)]
    df = products(spark, data).repartition(7)
    numbered = occurrence_number(df, ["sku"], ["name", "description"], num_partitions=5, hot_rows=hot_rows)
    got = {(r["name"], r["sku"], r["description"]): r["rn"] for r in numbered.collect()}
    expected = {}
    for sku in {d[1] for d in data}:
        group = sorted(
            (d for d in data if d[1] == sku),
            key=lambda d: (d[0] is None, d[0] or "", d[2] is None, d[2] or ""),
        )
        for i, d in enumerate(group, 1):
            expected[d] = i
    assert got == expected


def test_distinct_on_takes_the_first_with_nulls_last(spark):
    df = products(spark, [(None, "k", "a"), ("B", "k", None), ("B", "k", "c"), ("a", "k", "a")])
    assert rows(keys.distinct_on(df, "sku", ["name", "description"])) == [("B", "k", "c")]


def test_rekey_until_unique_resolves_collisions(spark):
    df = products(spark, [("Ann", "k", "x"), ("Bo", "k", "y"), ("Cy", "k-dup-1", "z")])
    out = keys.rekey_until_unique(df, "sku", ["name", "description"])
    assert out.count() == 3 and out.select("sku").distinct().count() == 3
    assert rows(out.select("name", "description")) == [("Ann", "x"), ("Bo", "y"), ("Cy", "z")]


def test_later_renaming_passes_store_only_what_still_repeats(spark, monkeypatch):
    stored = []

    def counted(df):
        found = materialise(df)
        stored.append(found.count())
        return found

    monkeypatch.setattr(keys, "materialise", counted)
    others = [("Di", f"j{i}", "w") for i in range(100)]
    df = products(spark, [("Ann", "k", "x"), ("Bo", "k", "y"), ("Cy", "k-dup-1", "z"), *others])
    assert keys.rekey_until_unique(df, "sku", ["name", "description"]).select("sku").distinct().count() == 103
    assert stored[0] == 103 and max(stored[1:]) == 2


def test_duplicate_count_counts_surplus_rows(spark):
    df = products(spark, [("a", "k", "1"), ("b", "k", "2"), ("c", "k", "3"), ("d", None, "4"), ("e", None, "5")])
    assert keys.duplicate_count(df).first()["duplicates"] == 3
    assert keys.duplicate_count(products(spark, [])).first()["duplicates"] == 0


def test_update_plus_insert_equals_upsert(spark):
    target = products(spark, [("Ann", "k", "x"), ("Bo", "j", "y")])
    source = products(spark, [("Cy", "k", None), ("Di", "m", "w")])
    upserted = merge.upsert(target, source)
    halves = merge.update_matched(target, source).unionByName(merge.new_rows(target, source))
    assert rows(upserted) == rows(halves) == [("Bo", "j", "y"), ("Cy", "k", None), ("Di", "m", "w")]


def test_summary_update_and_new_groups(spark):
    stored = spark.createDataFrame([("Ann", 5), (None, 2), (None, 3), ("Old", 1)], SUMMARY)
    fresh = spark.createDataFrame([("Ann", 1), (None, 4), ("New", 2)], SUMMARY)
    assert rows(summary.summary_update(stored, fresh)) == sorted(
        [("Ann", 1), (None, 4), (None, 4), ("Old", 1)], key=_order
    )
    assert rows(summary.summary_new_groups(stored, fresh)) == [("New", 2)]
    assert rows(summary.refresh_summary(stored, fresh)) == sorted(
        [("Ann", 1), (None, 4), ("New", 2), ("Old", 1)], key=_order
    )


def test_apply_batch_on_empty_table(spark):
    out = apply_batch(products(spark, []), products(spark, [("b", "k", "1"), ("a", "k", "2")]))
    assert rows(out) == [("a", "k", "2"), ("b", "k-dup-1", "1")]
    assert out.where(F.col("sku").isNull()).count() == 0


def test_changes_of_groups_between_two_tables(spark):
    from skumend.operators.merge import group_changes

    before = spark.createDataFrame([("a", "1"), ("a", "2"), (None, "3"), ("", "4"), ("same", "5")], "name string, sku string")
    after = spark.createDataFrame([("a", "1"), ("b", "2"), ("a", "3"), (None, "4"), ("same", "5")], "name string, sku string")
    rows = {tuple(r) for r in group_changes(before, after).collect()}
    assert rows == {("a", 2, 2, 1, 1), ("b", 0, 1, 1, 0), (None, 1, 1, 1, 1), ("", 1, 0, 0, 1)}


def test_summary_in_dictionary_order(spark):
    from skumend.operators.summary import in_name_order

    names = ["", "a", "A", "b", "B", "e", "e\u0301", "\u00e9", "f", "f", None]
    rows = [(name, n) for n, name in enumerate(names)]
    listed = in_name_order(spark.createDataFrame(rows[::-1], "name string, no_of_products int").repartition(5)).orderBy("position").collect()
    assert [r["position"] for r in listed] == list(range(1, len(names) + 1))
    assert [(r["name"], r["no_of_products"]) for r in listed] == rows


def test_copies_of_one_record_are_numbered_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("skumend.operators.ranking.PIECE", 7)
    df = products(spark, [("Ann", None, "x")] * 50 + [("Bo", None, "y")] * 3 + [("Bo", "k", "y")] * 2)
    numbered = occurrence_number(df, ["sku"], num_partitions=4, hot_rows=5)
    expected = [("Ann", None, "x", i) for i in range(1, 51)] + [("Bo", None, "y", i) for i in (51, 52, 53)] + [("Bo", "k", "y", i) for i in (1, 2)]
    assert sorted(map(tuple, numbered.collect()), key=_order) == sorted(expected, key=_order)


def test_a_null_key_leaves_no_data_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skumend.plans.ingest.scratch_dir", lambda spark, label: f"{tmp_path}/{label}")
    with pytest.raises(NullKeyError):
        ingest(spark, products(spark, [("Ann", "k", "x"), ("Bo", None, "y")] * 50).repartition(8), f"{tmp_path}/out")
    assert not [p for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")]


def test_previews_show_rows_of_the_table_and_full_counts(spark):
    table = products(spark, [(f"n{i % 30}", f"k{i}", None) for i in range(90)] + [(None, "a", "b")])
    shown = rows(summary.preview(table, 20))
    assert len(set(shown)) == 20 and set(shown) <= set(rows(table))
    counted = rows(summary.count_by_preview(table, 20))
    assert len(counted) == 20 and set(counted) <= {(f"n{i}", 3) for i in range(30)} | {(None, 1)}
    assert len(rows(summary.preview(table, 200))) == 91


def test_first_summary_rows_by_collation(spark):
    stored = spark.createDataFrame([("b", 1), ("B", 2), ("a", 3), ("\u00c4", 4), (None, 5), ("C", 6)], SUMMARY)
    first = lambda collation: [r["name"] for r in summary.summary_top_k(stored, 4, collation=collation).collect()]
    assert first(None) == ["B", "C", "a", "b"]
    assert first("UNICODE") == ["a", "\u00c4", "b", "B"]


def test_listings_of_a_stored_version(spark, scratch):
    from skumend.plans.ingest import version_listings

    result = run(spark, scratch, [("b", "k", "x"), ("B", "m", "x"), ("a", "n", None)], [("a", "o", "z")])
    shown = [tuple(r) for r in version_listings(spark, result.version.path, 2).orderBy("listing", "position").collect()]
    assert [r[:2] for r in shown] == [(x, i) for x in ("counts", "products", "summary") for i in (1, 2)]
    assert [r[2:] for r in shown[4:]] == [("a", None, None, 2), ("b", None, None, 1)]
    assert {r[2:5] for r in shown[2:4]} <= set(rows(result.products))


@pytest.mark.parametrize("hot_rows", [3, 10**6])
def test_copies_of_a_record_are_dropped_while_it_is_numbered(spark, hot_rows):
    # Two records of k are alike but for their line; every record came twice.
    records = [(1, "Ann", "k", "x"), (2, "Ann", "k", "x"), (3, "Bo", "k", None), (1, "Cy", "j", "z")]
    df = spark.createDataFrame(records * 2, "line_no int, name string, sku string, description string")
    numbered = occurrence_number(df, ["sku"], ["name", "description"], num_partitions=3, hot_rows=hot_rows, distinct=True)
    if hot_rows > len(records):
        assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["sku"], r["name"], r["rn"]) for r in numbered.collect()) == [("j", "Cy", 1), ("k", "Ann", 1), ("k", "Ann", 2), ("k", "Bo", 3)]


@pytest.mark.parametrize("most", [0, 10**6])
def test_only_clashing_keys_are_reduced_after_renaming(spark, monkeypatch, most):
    monkeypatch.setattr(keys, "MAX_SENT_KEYS", most)
    reduced = []

    def counted(df, *args):
        reduced.append(df.count())
        return distinct_on(df, *args)

    distinct_on = keys.distinct_on
    monkeypatch.setattr(keys, "distinct_on", counted)
    batch = [("Ann", "k", "x"), ("Bo", "k", "y"), ("Cy", "k-dup-1", "z"), ("Di", "j", None), ("Ed", "j", None), ("Fay", None, "a"), ("Gus", None, "b")]
    rekeyed = keys.rekey_duplicates(products(spark, batch), "sku", ["name", "description"])
    first = keys.first_per_new_key(rekeyed, "sku", ["name", "description"])
    assert rows(first) == rows(distinct_on(rekeyed, "sku", ["name", "description"]))
    # Clashes are k-dup-1 and the NULL key; too many of them to send add j-dup-1.
    assert reduced == [4 if most else 5]


def test_a_stored_feed_is_not_stored_again(spark, scratch, monkeypatch):
    records = [(1, 1, "Ann", "k", "x"), (1, 2, "Ann", "k", "x"), (1, 2, "Ann", "k", "x")]
    feed = spark.createDataFrame(records, "delivery_id long, line_no int, name string, sku string, description string")
    monkeypatch.setattr("skumend.plans.ingest.stage_batch", None)
    result = ingest(spark, feed, f"{scratch}/out", record_id=["delivery_id", "line_no"])
    assert rows(result.products) == [("Ann", "k", "x"), ("Ann", "k-dup-1", "x")]
    assert result.report.first()["duplicates_before"] == 1
    with pytest.raises(NullKeyError):
        ingest(spark, feed.withColumn("sku", F.lit(None).cast("string")), f"{scratch}/none", record_id=["delivery_id", "line_no"])
