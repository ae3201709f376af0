"""Tests for streaming jobs with late, duplicate and replayed input, using synthetic messages."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cinderlake.schemas import to_ddl
from cinderlake.sources.tables import read_table
from cinderlake.streaming import dashboards, feed
from cinderlake.streaming.sinks import dedupe_stream
from tests.helpers import (
    assert_rows,
    list_data_files,
    simulate_crash_before_commit,
    create_df,
)

MIDNIGHT = datetime(2022, 7, 2, tzinfo=timezone.utc)
MESSAGE_SCHEMA = to_ddl(feed.ENVELOPE_SCHEMA | feed.RAW_CONTENT_SCHEMA)


def make_message(message_id, offset_minutes, event_type, payload="{}", incident=1):
    """Build a message row whose event time is `offset_minutes` after MIDNIGHT."""
    return (
        message_id,
        MIDNIGHT,
        MIDNIGHT + timedelta(minutes=offset_minutes),
        incident,
        "U1",
        event_type,
        payload,
    )


def minutes_since_midnight(column):
    return (F.unix_seconds(column) - int(MIDNIGHT.timestamp())) / 60


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a streaming DataFrame over it."""

    def append_and_read_stream(*rows, schema=MESSAGE_SCHEMA):
        if rows:
            create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "arrivals")
            )
        return spark.readStream.schema(schema).parquet(str(tmp_path / "arrivals"))

    return append_and_read_stream


def test_feed_deduplicates_across_runs_and_keeps_late_messages(spark, lake, arrive):
    undated = (2, MIDNIGHT, None, None, None, None, None)
    feed.store_deduplicated_feed(arrive(make_message(1, 0, "reported"), undated), lake)
    table = feed.store_deduplicated_feed(
        arrive(
            make_message(1, 0, "reported"),
            undated,
            make_message(3, -1440 * 365, "reported"),
        ),
        lake,
    )
    stored_df = spark.table(table.sql_name).select("message_id", "event_date")
    assert_rows(stored_df, [(1, date(2022, 7, 2)), (2, None), (3, date(2021, 7, 2))])


def test_dedupe_stream_transforms_each_batch_before_merging(spark, lake, arrive):
    table = lake.dated_table("mart", "firsts", {"day": "date", "id": "int"}, "day")
    for rows in ([("2022-01-01", 5), ("2022-1-1", 4)], [("2022-01-01", 1)]):
        stream = arrive(*rows, schema="text string, id int")
        dedupe_stream(
            stream,
            table,
            ["day"],
            ["id"],
            lambda batch: batch.withColumn("day", F.to_date("text")),
        )
    assert_rows(read_table(spark, table), [(date(2022, 1, 1), 4)])


def test_split_feed_is_idempotent_on_replay(spark, lake, arrive):
    duplicate = make_message(1, 0, " Reported", '{"acres":2}')
    feed.split_feed(
        arrive(
            duplicate,
            duplicate,
            make_message(2, 0, "contained", "{cut"),
            make_message(3, 0, "drill"),
        ),
        lake,
    )
    simulate_crash_before_commit(lake.table("feed", "events", {}).checkpoint)
    table_names = feed.split_feed(arrive(), lake)
    assert_rows(
        spark.table(table_names["reported"]).select("message_id", "acres", "latitude"),
        [(1, 2.0, None)] * 2,
    )
    quarantined_df = spark.table(table_names["quarantine"]).select(
        "event_type", "payload"
    )
    assert_rows(quarantined_df, [("contained", "{cut"), ("drill", "{}")])
    assert spark.table(table_names["contained"]).isEmpty()


def test_incident_state_handles_duplicate_out_of_order_and_replayed_messages(
    spark, lake, arrive
):
    latest_update = make_message(1, 60, "size_update", '{"acres":9}')
    feed.track_incidents(
        arrive(latest_update, make_message(5, 3000, "reported", incident=2)), lake
    )
    older_update = make_message(2, -60, "contained", '{"acres":1}')
    state_table = feed.track_incidents(
        arrive(latest_update, older_update, make_message(3, 90, None)), lake
    )
    simulate_crash_before_commit(state_table.checkpoint)
    feed.track_incidents(arrive(), lake)
    stored_df = spark.table(state_table.sql_name).select(
        "incident_id",
        "messages",
        minutes_since_midnight("first_event_at"),
        minutes_since_midnight("last_event_at"),
        "latest_size.acres",
        "contained",
    )
    assert_rows(
        stored_df, [(1, 3, -60, 90, 9.0, True), (2, 1, 3000, 3000, None, False)]
    )


def test_late_arriving_fire_rewrites_only_affected_partitions(spark, lake, arrive):
    schema = "fod_id string, discovery_date date, cont_date date"
    days = [date(2020, 1, n) for n in (1, 2, 3)]
    summary = dashboards.track_daily_fires(
        arrive(("a", days[0], days[2]), schema=schema), lake
    )
    untouched_files = list_data_files(f"{summary.folder}/fire_date={days[2]}")
    dashboards.track_daily_fires(
        arrive(("a", days[1], days[1]), ("b", days[0], days[1]), schema=schema), lake
    )
    simulate_crash_before_commit(summary.checkpoint)
    dashboards.track_daily_fires(arrive(schema=schema), lake)
    assert_rows(
        read_table(spark, summary), [(days[0], 2, 2), (days[1], 2, 1), (days[2], 1, 0)]
    )
    assert list_data_files(f"{summary.folder}/fire_date={days[2]}") == untouched_files


def test_late_message_merges_two_sessions_across_midnight(spark, lake, arrive):
    def ingest_and_get_sessions(*messages):
        bursts = read_table(
            spark, dashboards.track_unit_activity(arrive(*messages), lake)
        )
        return dashboards.sessionize_bursts(bursts).select(
            minutes_since_midnight("first_event_at"), "messages", "dispatches"
        )

    assert_rows(
        ingest_and_get_sessions(
            make_message(1, -70, "reported"), make_message(2, 50, "dispatched")
        ),
        [(-70, 1, 0), (50, 1, 1)],
    )
    assert_rows(
        ingest_and_get_sessions(
            make_message(3, -10, "heartbeat"), make_message(2, 50, "dispatched")
        ),
        [(-70, 3, 1)],
    )


def test_reports_and_dispatches_match_regardless_of_arrival_order(spark, lake, arrive):
    def ingest_and_get_waits(*messages):
        waits = read_table(
            spark, dashboards.track_dispatch_waits(arrive(*messages), lake)
        )
        return waits.select("report_id", "dispatch_id", "wait_seconds")

    assert_rows(
        ingest_and_get_waits(
            make_message(1, -30, "reported"), make_message(2, 91, "dispatched")
        ),
        [(1, None, None)],
    )
    updated_waits = ingest_and_get_waits(
        make_message(3, 90, "dispatched"),
        make_message(4, 91, "reported"),
        make_message(2, 91, "dispatched"),
    )
    assert_rows(updated_waits, [(1, 3, 7200), (4, 2, 0)])


def test_message_is_counted_once_in_each_of_six_sliding_windows(spark, lake, arrive):
    units = create_df(spark, "unit_id string, agency string", [("U1", "X")])
    for _ in range(2):
        summary = dashboards.track_agency_load(
            arrive(make_message(1, 0, "dispatched")), units, lake
        )
    windows = dashboards.compute_sliding_window_load(read_table(spark, summary))
    expected = [(-60 * hours, "X", 1, 1) for hours in range(6)]
    assert_rows(
        windows.select(
            minutes_since_midnight("window_start"), "agency", "messages", "dispatches"
        ),
        expected,
    )
