"""Tests for incremental, idempotent merges of the feed into stored tables."""

from __future__ import annotations

import pytest

from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.made_up import frame, make_feed_message, registration
from voltscope.plans import inputs
from voltscope.plans.upkeep import MERGED_REGISTRY_SQL, REFRESHED_RANGE_SUMMARY_SQL
from voltscope.registry.upkeep import RangeSummary, merge_feed, initialize_registry
from voltscope.sources import keyed
from voltscope.sources.keyed import KeyedTable
from voltscope.sources.stored import list_unused_folders
from voltscope.sources.versions import VersionedFolder


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that interrupts an update between writing a table's files and committing."""
    original_commit = VersionedFolder.commit

    def run_interrupted(update, table_name=""):
        def interrupt_commit(folder, write, first, last):
            def write_then_fail(path):
                write(path)
                raise InterruptedError

            is_target = folder.path.endswith(table_name)
            return original_commit(
                folder, write_then_fail if is_target else write, first, last
            )

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(VersionedFolder, "commit", interrupt_commit)
            update()

    return run_interrupted


def test_merge_applies_latest_message_and_is_idempotent(spark, tmp_path):
    registry = KeyedTable(spark, str(tmp_path))
    initialize_registry(
        registry, frame(spark, "registrations", map(registration, [1, 1, 2, 2, 3, 4]))
    )
    messages = [
        make_feed_message(10, "update", 2, day=5, city=None),
        make_feed_message(11, "update", 2, day=4, city="Older"),
        make_feed_message(12, "update", 3, day=1),
        make_feed_message(13, "remove", 3, day=1),
        make_feed_message(14, "remove", 4, day=1),
        make_feed_message(15, "new", 4, day=2, city="Back"),
        make_feed_message(16, "update", 5, city="Unannounced"),
        make_feed_message(17, "remove", 6),
    ]

    for _ in range(2):
        merged_df = merge_feed(registry, frame(spark, "registry_feed", messages * 2))
        assert_rows_equal(
            merged_df.select("vehicle_id", "city"),
            [(1, "Alder"), (1, "Alder"), (2, None), (4, "Back"), (5, "Unannounced")],
        )


def test_chunked_merge_handles_out_of_order_batches(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "KEYS_PER_STEP", 50)
    initialize_registry(
        KeyedTable(spark, str(tmp_path)), inputs.registrations(spark, odd_data)
    )

    for batch_filter in ("month(changed_at) > 2", "month(changed_at) <= 2"):
        registry = KeyedTable(spark, str(tmp_path), "merged_in_steps")
        merged_df = merge_feed(
            registry, inputs.feed(spark, odd_data).where(batch_filter)
        )

    for result in (merged_df, spark.table("merged_in_steps")):
        assert_matches_sql(result, connect_duckdb(odd_data), MERGED_REGISTRY_SQL)


def test_single_key_merge_is_atomic_and_rewrites_one_partition(
    spark, tmp_path, stopped
):
    registry = KeyedTable(spark, str(tmp_path))
    initialize_registry(
        registry, frame(spark, "registrations", map(registration, range(100)))
    )
    delete_df = frame(spark, "registry_feed", [make_feed_message(1, "remove", 7)])
    original_paths = set(registry.parts.paths())

    stopped(lambda: merge_feed(registry, delete_df))
    assert registry.read().count() == 100
    assert merge_feed(KeyedTable(spark, str(tmp_path)), delete_df).count() == 99

    (replaced_path,) = original_paths - set(registry.parts.paths())
    KeyedTable(spark, str(tmp_path)).parts.tidy()
    assert replaced_path in list_unused_folders(spark, str(tmp_path))
    registry.parts.tidy()
    assert (
        replaced_path not in list_unused_folders(spark, str(tmp_path))
        and registry.read().count() == 99
    )


def test_skewed_key_stays_distributed_across_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "1L AS vehicle_id", "id AS census_tract"
    )
    registry = KeyedTable(spark, str(tmp_path))
    initialize_registry(registry, skewed_df)

    inserts = [
        make_feed_message(vehicle_id, "new", vehicle_id) for vehicle_id in range(2, 60)
    ]
    merged_df = merge_feed(registry, frame(spark, "registry_feed", inserts))

    rows_per_file = (
        merged_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert rows_per_file.selectExpr("sum(count)", "max(count) <= 50000").first() == (
        200_058,
        True,
    )


def test_summary_matches_full_recompute_after_late_duplicates_and_failures(
    spark, odd_data, tmp_path, stopped
):
    messages = made_up.make_edge_case_tables()["registry_feed"]
    first_batch, second_batch, late_duplicates = (
        frame(spark, "registry_feed", batch_messages)
        for batch_messages in (messages[:200], messages[200:], messages[:9])
    )
    summary = RangeSummary(spark, str(tmp_path))
    summary.start(inputs.registrations(spark, odd_data))

    stopped(lambda: summary.add_messages(first_batch), "ledger")
    stopped(lambda: summary.add_messages(second_batch), "summary")
    for batch in (first_batch, second_batch, late_duplicates):
        result = RangeSummary(spark, str(tmp_path)).add_messages(batch)

    assert_matches_sql(result, connect_duckdb(odd_data), REFRESHED_RANGE_SUMMARY_SQL)


def test_summary_handles_out_of_order_and_replayed_months(spark, odd_data, tmp_path):
    RangeSummary(spark, str(tmp_path)).start(inputs.registrations(spark, odd_data))

    for month in (3, 1, 3, 4, 2, 1):
        summary = RangeSummary(spark, str(tmp_path))
        summary.add_messages(
            inputs.feed(spark, odd_data).where(f"month(sent_at) = {month}")
        )

    assert_matches_sql(
        summary.summary.read(), connect_duckdb(odd_data), REFRESHED_RANGE_SUMMARY_SQL
    )


def test_incremental_stddev_is_numerically_stable(spark, tmp_path):
    max_int = 2**31 - 1
    initial_rows = [registration(electric_range=max_int), registration(make="flat")]
    messages = [
        make_feed_message(1, "new", 1, electric_range=max_int - 2),
        make_feed_message(2, "new", 1, make="Flat"),
    ]
    summary = RangeSummary(spark, str(tmp_path))

    initial_df = summary.start(frame(spark, "registrations", initial_rows))
    assert_rows_equal(
        initial_df,
        [(2020, "ACME", 1, float(max_int), None), (2020, "FLAT", 1, 100.0, None)],
    )

    updated_df = summary.add_messages(frame(spark, "registry_feed", messages))
    assert_rows_equal(
        updated_df,
        [(2020, "ACME", 2, max_int - 1.0, 2**0.5), (2020, "FLAT", 2, 100.0, 0.0)],
    )
