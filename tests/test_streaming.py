"""Streaming jobs produce the expected result regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.made_up import make_feed_message
from voltscope.plans import inputs, streams
from voltscope.sources.versions import VersionedFolder
from voltscope.streaming.base import STATE_STORE_DEFAULTS
from voltscope.streaming.counts import (
    DailyMissingCounts,
    MonthlyRegistrations,
    TopCities,
)
from voltscope.streaming.feed import read_feed
from voltscope.streaming.records import CleanRecords, PriceScores
from voltscope.streaming.vehicles import CountyRanges, CurrentVehicles

SQL_BY_STREAM = {
    CleanRecords: streams.STREAMED_CLEAN_RECORDS_SQL,
    PriceScores: streams.STREAMED_PRICE_SCORES_SQL,
    CurrentVehicles: streams.STREAMED_CURRENT_VEHICLES_SQL,
    CountyRanges: streams.STREAMED_COUNTY_RANGES_SQL,
    MonthlyRegistrations: streams.STREAMED_MONTHLY_REGISTRATIONS_SQL,
    TopCities: streams.STREAMED_TOP_CITIES_SQL,
    DailyMissingCounts: streams.STREAMED_MISSING_COUNTS_SQL,
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a feed file per message list and streams one file per batch."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add_files(*files, modified_at=None):
        for messages in files:
            path = inbox / f"{len(os.listdir(inbox))}.parquet"
            made_up.write_rows(path, "registry_feed", messages)
            if modified_at:
                os.utime(path, (modified_at, modified_at))
        return read_feed(spark, str(inbox), batch_bytes=1)

    return add_files


@pytest.fixture(scope="module")
def odd_files():
    """Split the edge-case feed so that a vehicle's messages and duplicates span three files."""
    messages = made_up.make_edge_case_tables()["registry_feed"]
    return [messages[offset::3] for offset in range(3)]


@pytest.mark.parametrize("job_class", SQL_BY_STREAM)
def test_batch_replay_after_restart_is_idempotent(
    spark, odd_data, odd_files, deliver, tmp_path, job_class
):
    def create_job():
        job = job_class(spark, str(tmp_path / "job"))
        if job_class is PriceScores:
            job.ensure_model(inputs.registrations(spark, odd_data))
        return job

    create_job().catch_up(deliver(*odd_files[:2]))
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / commit_file).unlink()
    result = create_job().catch_up(deliver(odd_files[2] + odd_files[1][:40]))

    assert_matches_sql(result, connect_duckdb(odd_data), SQL_BY_STREAM[job_class])


@pytest.mark.parametrize("job_class", [CountyRanges, TopCities])
def test_recovers_from_failure_between_state_and_result_commits(
    spark, odd_data, odd_files, deliver, tmp_path, monkeypatch, job_class
):
    job_dir = str(tmp_path / "job")
    original_commit = VersionedFolder.commit

    def fail_result_commit(self, write, *args, **kwargs):
        if self.path.endswith("table"):
            write(str(tmp_path / "never-committed"))
            raise InterruptedError
        return original_commit(self, write, *args, **kwargs)

    job_class(spark, job_dir).catch_up(deliver(odd_files[0]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "commit", fail_result_commit)
        job_class(spark, job_dir).catch_up(deliver(odd_files[1]))
    result = job_class(spark, job_dir).catch_up(deliver(odd_files[2]))

    assert_matches_sql(result, connect_duckdb(odd_data), SQL_BY_STREAM[job_class])


def test_county_means_are_current_after_every_batch(spark, deliver, tmp_path):
    job = CountyRanges(spark, str(tmp_path / "job"))
    steps = [
        (
            [
                make_feed_message(1, "new", 1),
                make_feed_message(2, "new", 2, electric_range=300),
            ],
            [("Birch", 2, 200.0)],
        ),
        (
            [make_feed_message(3, "update", 1, day=1, county="Elm")],
            [("Birch", 1, 300.0), ("Elm", 1, 100.0)],
        ),
        ([make_feed_message(4, "remove", 2, day=5)], [("Elm", 1, 100.0)]),
        ([make_feed_message(5, "update", 2, day=4)], [("Elm", 1, 100.0)]),
        (
            [make_feed_message(6, "new", 2, day=6, county="Elm", electric_range=50)],
            [("Elm", 2, 75.0)],
        ),
    ]

    for messages, expected in steps:
        assert_rows_equal(job.catch_up(deliver(messages)), expected)


def test_small_batch_reads_state_only_for_affected_vehicles(spark, deliver, tmp_path):
    job = CountyRanges(spark, str(tmp_path / "job"))
    inserts = [
        make_feed_message(vehicle_id, "new", vehicle_id) for vehicle_id in range(10_240)
    ]
    updates = [
        [make_feed_message(-vehicle_id, "update", vehicle_id, day=1, county="Elm")]
        for vehicle_id in (1, 9000)
    ]

    job.catch_up(deliver(inserts))
    query = job.start(deliver(*updates))
    query.awaitTermination()

    states = [progress["stateOperators"][0] for progress in query.recentProgress]
    assert [(state["numRowsTotal"], state["numRowsUpdated"]) for state in states] == [
        (40, 1)
    ] * 2
    assert all(state["customMetrics"]["rocksdbGetCount"] <= 3 for state in states)
    assert_rows_equal(job.result(), [("Birch", 10_238, 100.0), ("Elm", 2, 100.0)])


def test_only_three_columns_are_shuffled_to_python(spark, deliver, tmp_path, capsys):
    query = CountyRanges(spark, str(tmp_path / "job")).start(
        deliver([make_feed_message(1, "new", 1)])
    )
    query.awaitTermination()

    query.explain()

    shuffled_columns = re.search(
        r"Exchange .*\n.*Project \[(.*)\]", capsys.readouterr().out
    )[1]
    assert re.fullmatch(
        r"array\(.*\) AS numbers#\d+, county#\d+, shiftright.*", shuffled_columns
    )


def test_batch_emits_one_net_change_per_vehicle(spark, deliver, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    deltas = []

    class CountyRangesSpy(CountyRanges):
        def _apply(self, batch_df, batch_id):
            deltas.append(sorted(map(tuple, batch_df.collect())))
            return True

    updates = [
        make_feed_message(day, "update", 1, day=day, county=f"County {day}")
        for day in range(1, 6)
    ]
    job = CountyRangesSpy(spark, str(tmp_path / "job"))
    for messages in ([make_feed_message(0, "new", 1)], updates, updates):
        job.start(deliver(messages)).awaitTermination()

    assert deltas == [
        [("Birch", 1, 100)],
        [("Birch", -1, -100), ("County 5", 1, 100)],
        [],
    ]


def test_county_means_handle_nulls_duplicates_and_extreme_ids(spark, deliver, tmp_path):
    job = CountyRanges(spark, str(tmp_path / "job"))
    max_id = 2**63 - 1
    extremes = [make_feed_message(max_id - 1, "new", max_id)] * 2 + [
        make_feed_message(1, "new", max_id - 1, electric_range=300)
    ]
    with_nulls = [
        make_feed_message(2, "new", -max_id, county=None),
        make_feed_message(3, "new", 0, electric_range=None),
        make_feed_message(4, "new", 1),
        make_feed_message(5, "new", None, county=""),
        make_feed_message(6, "new", 1000, county="Oak") | {"changed_at": None},
        make_feed_message(None, "new", 2000, county="Oak"),
    ]
    updates = [make_feed_message(max_id, "update", max_id, county="Elm")]
    updates += [
        make_feed_message(7 + i, "update", v, day=1, county="Elm")
        for i, v in enumerate([1, -max_id])
    ]
    unchanged = [("", 1, 100.0), ("Oak", 2, 100.0)]

    assert_rows_equal(
        job.catch_up(deliver([], extremes, with_nulls), 1),
        [("Birch", 3, 500 / 3), *unchanged],
    )
    assert_rows_equal(
        job.catch_up(deliver(updates)),
        [("Birch", 1, 300.0), ("Elm", 3, 100.0), *unchanged],
    )


def test_changed_at_ordering_ignores_dst_and_keeps_microseconds(
    spark, deliver, tmp_path
):
    # Daylight saving time skips from 2:00 to 3:00 on this date in the session time zone.
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 10)]
    timestamps += [datetime(9999, 1, 1), datetime(9999, 1, 1, microsecond=1)]
    messages = [
        make_feed_message(-i, "update", i // 2, county="Late" if i % 2 else "Early")
        | {"changed_at": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]

    result = CountyRanges(spark, str(tmp_path / "job")).catch_up(deliver(messages))

    assert_rows_equal(result, [("Late", 2, 100.0)])


def test_messages_are_partially_deduplicated_before_shuffle(spark, deliver, tmp_path):
    job = MonthlyRegistrations(spark, str(tmp_path / "job"))

    query = job.start(
        deliver(
            [make_feed_message(1, "new", 1)] * 30_000 + [make_feed_message(2, "new", 1)]
        )
    )
    query.awaitTermination()

    state = query.lastProgress["stateOperators"][0]
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert_rows_equal(job.result().select("n"), [(2,)])


def test_file_with_old_modification_time_is_processed(spark, deliver, tmp_path):
    job = CurrentVehicles(spark, str(tmp_path / "job"))
    job.catch_up(deliver([make_feed_message(1, "new", 1)]))

    result = job.catch_up(deliver([make_feed_message(2, "new", 2)], modified_at=10**9))

    assert_rows_equal(result.select("vehicle_id"), [(1,), (2,)])


def test_restart_reuses_saved_model(spark, odd_data, deliver, tmp_path):
    registrations = inputs.registrations(spark, odd_data)

    for message_id, train_df in enumerate(
        [registrations, registrations.where("model_year > 2015")]
    ):
        job = PriceScores(spark, str(tmp_path / "job"))
        job.ensure_model(train_df)
        scores = job.catch_up(
            deliver([make_feed_message(message_id, "new", 1)])
        ).collect()

    assert len(scores) == 2 and scores[0].prediction == scores[1].prediction is not None


def test_running_job_processes_new_files_without_changing_session_config(
    spark, deliver, tmp_path
):
    job = MonthlyRegistrations(spark, str(tmp_path / "job"))
    query = job.start(
        deliver([make_feed_message(1, "new", 1)]),
        every="100 milliseconds",
        partitions=3,
    )
    try:
        assert not set(STATE_STORE_DEFAULTS) & set(spark.conf.getAll)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        query.processAllAvailable()
        (state,) = query.lastProgress["stateOperators"]
        assert (
            "rocksdbGetCount" in state["customMetrics"]
            and state["numShufflePartitions"] == 3
        )
        staged_path = tmp_path / "next.parquet"
        made_up.write_rows(
            staged_path,
            "registry_feed",
            [make_feed_message(1, "new", 1), make_feed_message(2, "new", 1)],
        )
        staged_path.rename(tmp_path / "inbox" / staged_path.name)
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows_equal(job.result().select("n"), [(2,)])
