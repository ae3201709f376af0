"""Streaming aggregations that keep dashboard tables up to date, including for arbitrarily late data.

Each job stores its deduplicated input by event date and recomputes the partitions affected by a batch
(see ``maintain_stream_summary``). Windows and sessions can span dates, so they are stored as hourly
aggregates and combined at query time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import floor_div
from cinderlake.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    period_number,
    utc_date,
)
from cinderlake.functions.text import folded
from cinderlake.operators.columns import drop_null_or_empty
from cinderlake.operators.days import explode_days
from cinderlake.operators.joins import salted_join
from cinderlake.operators.semantic import (
    sum_by_key,
    aggregate,
    union_tables,
    split_by_type,
)
from cinderlake.plans.activity import filter_valid_intervals
from cinderlake.plans.messages import has_type, get_incident_events
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.replay import replay
from cinderlake.sources.tables import read_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.streaming.feed import replay_feed
from cinderlake.streaming.sinks import maintain_stream_summary

WINDOW_HOURS = 6
SESSION_GAP_MICROS = MICROS_PER_HOUR
# Must divide a day evenly, so that a time bucket of this length never spans two dates.
DISPATCH_WAIT_MICROS = 2 * MICROS_PER_HOUR

_LOAD_METRICS_SCHEMA = {"messages": "bigint", "dispatches": "bigint"}
DAILY_FIRES_SCHEMA = {
    "fire_date": "date",
    "active_fires": "bigint",
    "new_fires": "bigint",
}
AGENCY_HOURS_SCHEMA = {
    "event_date": "date",
    "hour": "bigint",
    "agency": "string",
    **_LOAD_METRICS_SCHEMA,
}
UNIT_BURSTS_SCHEMA = {
    "event_date": "date",
    "unit_id": "string",
    "first_event_at": "timestamp",
    "last_event_at": "timestamp",
    **_LOAD_METRICS_SCHEMA,
}
DISPATCH_WAITS_SCHEMA = {
    "report_id": "bigint",
    "dispatch_id": "bigint",
    "incident_id": "bigint",
    "wait_seconds": "bigint",
    "report_date": "date",
}


def track_daily_fires(silver_df: DataFrame, lake: Lakehouse) -> Table:
    """Aggregate pending silver rows into a table of active and new fire counts per day."""
    fire_days_df = explode_days(
        filter_valid_intervals(silver_df), "discovery_date", "cont_date", "fire_date"
    )
    facts_df = fire_days_df.selectExpr(
        "fod_id", "fire_date", "fire_date = discovery_date AS is_new"
    )

    def count_fires(df: DataFrame) -> DataFrame:
        measures = {
            "active_fires": F.count_distinct("fod_id"),
            "new_fires": F.count_if("is_new"),
        }
        return aggregate(df, ["fire_date"], measures)

    summary_table = lake.dated_table(
        "dashboards", "daily_fires", DAILY_FIRES_SCHEMA, "fire_date"
    )
    maintain_stream_summary(facts_df, facts_df.columns, summary_table, count_fires)
    return summary_table


def track_agency_load(
    feed_df: DataFrame, units_df: DataFrame, lake: Lakehouse
) -> Table:
    """Aggregate pending messages into a table of message and dispatch counts per agency and hour."""
    enriched_df = feed_df.filter("event_at IS NOT NULL").join(
        units_df.select("unit_id", "agency"), "unit_id", "left"
    )
    facts_df = enriched_df.select(
        "message_id",
        utc_date("event_at").alias("event_date"),
        period_number("event_at", MICROS_PER_HOUR).alias("hour"),
        "agency",
        has_type("dispatched").alias("is_dispatch"),
    )

    def count_messages(df: DataFrame) -> DataFrame:
        measures = {"messages": F.count("*"), "dispatches": F.count_if("is_dispatch")}
        return aggregate(df, ["event_date", "hour", "agency"], measures)

    summary_table = lake.dated_table(
        "dashboards", "agency_hours", AGENCY_HOURS_SCHEMA, "event_date"
    )
    maintain_stream_summary(facts_df, ["message_id"], summary_table, count_messages)
    return summary_table


def compute_sliding_window_load(
    agency_hours_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Sum each agency's load over windows of length ``hours`` that slide by one hour."""
    exploded_df = agency_hours_df.withColumn(
        "start", F.explode(F.sequence(F.col("hour") - (hours - 1), "hour"))
    )
    window_start = F.timestamp_micros(F.col("start") * MICROS_PER_HOUR).alias(
        "window_start"
    )
    return sum_by_key(
        ["window_start", "agency"],
        exploded_df.select(window_start, "agency", *_LOAD_METRICS_SCHEMA),
    )


def track_unit_activity(feed_df: DataFrame, lake: Lakehouse) -> Table:
    """Aggregate pending messages into bursts: one row per unit and tumbling window of the session gap's length.

    A session boundary cannot fall inside a burst, so bursts alone are enough for sessionization.
    """
    facts_df = drop_null_or_empty(
        feed_df.filter("event_at IS NOT NULL"), ["unit_id"]
    ).select(
        "message_id",
        utc_date("event_at").alias("event_date"),
        "unit_id",
        "event_at",
        has_type("dispatched").alias("is_dispatch"),
    )

    def aggregate_bursts(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["event_date", "unit_id", period_number("event_at", SESSION_GAP_MICROS)],
            {
                "first_event_at": F.min("event_at"),
                "last_event_at": F.max("event_at"),
                "messages": F.count("*"),
                "dispatches": F.count_if("is_dispatch"),
            },
        )

    summary_table = lake.dated_table(
        "dashboards", "unit_bursts", UNIT_BURSTS_SCHEMA, "event_date"
    )
    maintain_stream_summary(facts_df, ["message_id"], summary_table, aggregate_bursts)
    return summary_table


def sessionize_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge each unit's bursts into sessions. Even the busiest unit has at most one burst per hour to sort."""
    unit_window = Window.partitionBy("unit_id").orderBy("first_event_at")
    gap_micros = F.unix_micros("first_event_at") - F.unix_micros(
        F.lag("last_event_at").over(unit_window)
    )
    sessionized_df = bursts_df.withColumn("pause", gap_micros).withColumn(
        "session", F.count_if(F.col("pause") > SESSION_GAP_MICROS).over(unit_window)
    )
    measures = {
        "first_event_at": F.min("first_event_at"),
        "last_event_at": F.max("last_event_at"),
        **{name: F.sum(name) for name in _LOAD_METRICS_SCHEMA},
    }
    return aggregate(sessionized_df, ["unit_id", "session"], measures).drop("session")


def track_dispatch_waits(feed_df: DataFrame, lake: Lakehouse) -> Table:
    """Maintain a table of reports left-joined to their incident's dispatches in the next two hours.

    An unmatched report gets a row with a null dispatch, which is replaced if a dispatch arrives late.
    Events are grouped into two-hour buckets, and each dispatch is assigned to both its own bucket and
    the previous one. This turns the range join into an equi-join within the report's partition.
    """
    streams_by_type = split_by_type(
        get_incident_events(feed_df), folded("event_type"), ["REPORTED", "DISPATCHED"]
    )
    time_bucket = period_number("event_at", DISPATCH_WAIT_MICROS)
    bucketed_df = union_tables(
        streams_by_type["REPORTED"].withColumns(
            {"is_report": F.lit(True), "stretch": time_bucket}
        ),
        streams_by_type["DISPATCHED"].withColumns(
            {
                "is_report": F.lit(False),
                "stretch": F.explode(F.array(time_bucket - 1, time_bucket)),
            }
        ),
    )
    report_date = utc_date(
        F.timestamp_micros(F.col("stretch") * DISPATCH_WAIT_MICROS)
    ).alias("report_date")
    join_keys = ["incident_id", "stretch"]
    facts_df = bucketed_df.select(
        "message_id", *join_keys, "event_at", "is_report", report_date
    )

    def join_reports_to_dispatches(df: DataFrame) -> DataFrame:
        reports_df = df.filter("is_report").withColumnRenamed("message_id", "report_id")
        dispatches_df = df.filter("NOT is_report")
        dispatches_df = dispatches_df.selectExpr(
            *join_keys, "message_id AS dispatch_id", "event_at AS sent_at"
        )
        wait_micros = F.unix_micros("sent_at") - F.unix_micros("event_at")
        joined_df = salted_join(
            reports_df,
            dispatches_df,
            join_keys,
            "left",
            wait_micros.between(0, DISPATCH_WAIT_MICROS),
        )
        return joined_df.withColumn(
            "wait_seconds", floor_div(wait_micros, MICROS_PER_SECOND)
        )

    summary_table = lake.dated_table(
        "dashboards", "dispatch_waits", DISPATCH_WAITS_SCHEMA, "report_date"
    )
    maintain_stream_summary(
        facts_df, ["message_id", "stretch"], summary_table, join_reports_to_dispatches
    )
    return summary_table


def stream_active_fires(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Replay the fire archive in three runs and return the daily fire counts."""
    lake = create_scratch_lakehouse(spark, grain)
    history_df = load(spark, data_dir, "fire_archive").drop("latitude", "longitude")
    for silver_df in replay(history_df, F.col("cont_date"), count=3):
        summary_table = track_daily_fires(silver_df, lake)
    return read_table(spark, summary_table)


def stream_agency_load_windows(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Replay the feed in two runs and return each agency's load in six-hour sliding windows."""
    lake = create_scratch_lakehouse(spark, grain)
    units_df = load(spark, data_dir, "reporting_units")
    for feed_df in replay_feed(spark, data_dir, "payload"):
        summary_table = track_agency_load(feed_df, units_df, lake)
    return compute_sliding_window_load(read_table(spark, summary_table))


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Replay the feed in two runs and return each unit's activity sessions."""
    lake = create_scratch_lakehouse(spark, grain)
    for feed_df in replay_feed(spark, data_dir, "payload"):
        summary_table = track_unit_activity(feed_df, lake)
    return sessionize_bursts(read_table(spark, summary_table))


def stream_time_to_dispatch(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Replay the feed in two runs and return the wait time from each report to its dispatches."""
    lake = create_scratch_lakehouse(spark, grain)
    for feed_df in replay_feed(spark, data_dir, "payload"):
        summary_table = track_dispatch_waits(feed_df, lake)
    return read_table(spark, summary_table).drop("report_date")
