"""Test that streaming results are consistent across micro-batches, restarts and crashes."""

import time

import pytest
from tastekin.settings import STATE_PARTITIONS
from tastekin.sources.tables import stream_table
from tastekin.streaming.current import CurrentRatings
from tastekin.streaming.items import DailyItemRatings
from tastekin.streaming.job import STATE_SETTINGS
from tests.folders import (
    timestamp_at,
    append_table_file,
    collect_sorted_rows,
    write_tables,
)


def make_event(event_id, event_type, rating, rated_at, received_at=None):
    return (event_id, 1, 2, event_type, rating, rated_at, received_at or rated_at)


def test_micro_batches_use_configured_state_partition_count(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 4, STATE_PARTITIONS.key: 11})
    spark.conf.unset("spark.sql.shuffle.partitions")
    partition_counts = []

    class CurrentRatingsSpy(CurrentRatings):
        def store(self, batch_df, batch_id):
            partition_counts.append(batch_df.rdd.getNumPartitions())

    data_dir = write_tables(
        tmp_path / "data", rating_events=[make_event(1, "rate", 4.0, timestamp_at())]
    )
    CurrentRatingsSpy(spark, f"{tmp_path}/job").catch_up(
        stream_table(spark, data_dir, "rating_events")
    )
    assert partition_counts == [11]


def test_late_events_are_quarantined_exactly_once(spark, tmp_path):
    events = [
        make_event(1, "rate", 4.0, timestamp_at(), timestamp_at(days=7)),
        make_event(2, "rate", 1.0, timestamp_at(), timestamp_at(hours=169)),
    ]
    data_dir = write_tables(tmp_path / "data", rating_events=events)
    append_table_file(data_dir, "rating_events", events)
    job = DailyItemRatings(spark, f"{tmp_path}/job")
    daily_df = job.catch_up(
        stream_table(spark, data_dir, "rating_events", bytes_per_batch=1)
    )
    assert job.days.batches() == [0, 1]
    assert collect_sorted_rows(daily_df) == [(2, timestamp_at().date(), 1, 4.0, 1)]
    assert collect_sorted_rows(job.late_events.read().select("event_id")) == [(2,)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_stateful_batch_is_stored_with_adaptive_execution(
    spark, awkward_data, tmp_path
):
    aqe_settings = []

    class CurrentRatingsSpy(CurrentRatings):
        def store(self, batch_df, batch_id):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    CurrentRatingsSpy(spark, str(tmp_path)).catch_up(
        stream_table(spark, awkward_data, "rating_events")
    )
    assert aqe_settings == ["true"]


def test_running_stream_keeps_retraction_when_older_rating_arrives_late(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", rating_events=[make_event(1, "rate", 4.0, timestamp_at())]
    )
    job = CurrentRatings(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, data_dir, "rating_events"), every="200 milliseconds"
    )

    def wait_for_ratings(n_batches):
        deadline = time.monotonic() + 120
        while len(job.table.batches()) < n_batches:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
        return [row.rating for row in job.result().collect()]

    try:
        assert wait_for_ratings(1) == [4.0]
        append_table_file(
            data_dir,
            "rating_events",
            [make_event(3, "retract", None, timestamp_at(days=2))],
        )
        assert wait_for_ratings(2) == []
        append_table_file(
            data_dir,
            "rating_events",
            [make_event(2, "rate", 5.0, timestamp_at(days=1), timestamp_at(days=50))],
        )
        assert wait_for_ratings(3) == []
    finally:
        query.stop()
