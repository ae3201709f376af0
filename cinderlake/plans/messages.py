"""Batch jobs on the incident feed. Delivery is at-least-once, and rows with the same message ID are identical."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import total
from cinderlake.functions.dates import MICROS_PER_MINUTE, utc_date
from cinderlake.functions.payloads import (
    parse_json_array,
    json_integer,
    parse_json_object,
    json_string,
    parse_nested_object,
)
from cinderlake.functions.text import folded
from cinderlake.operators.dedupe import latest
from cinderlake.operators.ordered import asof_join, with_preceding_aggregate
from cinderlake.operators.semantic import aggregate
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.tables import read_table
from cinderlake.storage.catalog import create_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import insert_new_keys
from cinderlake.storage.scratch import materialize

CUTOFF_MINUTES = (10, 60, 1440, 10080)


def has_type(event_type: str) -> Column:
    """Return whether a message has the given event type, ignoring case and padding. Never null."""
    return folded("event_type").eqNullSafe(event_type.upper())


def get_incident_events(messages: DataFrame) -> DataFrame:
    """Return the messages with a non-null incident ID and event time."""
    return messages.filter("incident_id IS NOT NULL AND event_at IS NOT NULL")


def join_snapshots_as_of(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each message to its incident record as of the event time."""
    events = (
        get_incident_events(messages)
        .select("message_id", "incident_id", "event_at")
        .distinct()
    )
    revisions = latest(
        snapshots, ["incident_id", "updated_at"], ["revision", "snapshot_date"]
    )
    snapshot_columns = ["revision", "updated_at", "acres", "percent_contained"]
    joined = asof_join(
        events,
        revisions.select("incident_id", *snapshot_columns),
        ["incident_id"],
        ["event_at", "message_id"],
        ["updated_at"],
    )
    return joined.select(*events.columns, *snapshot_columns)


def dispatched_resources(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each dispatch message into one row per resource, or one row with ``item_no`` 0 if it has none.

    ``passthrough_columns`` lists additional message columns to include in the output.
    """
    resources = F.col("body.resources")
    items = (
        messages.filter(has_type("dispatched"))
        .withColumn("body", parse_json_object("payload", ["resources"]))
        .select(
            "*",
            F.posexplode_outer(parse_json_array(resources)).alias(
                "position", "element"
            ),
        )
        .withColumn("item", parse_nested_object(F.col("element"), ["kind", "quantity"]))
    )
    return items.select(
        "message_id",
        F.expr("coalesce(position + 1, 0)").alias("item_no"),
        "incident_id",
        "event_at",
        json_string(F.col("item.kind")).alias("kind"),
        json_integer(F.col("item.quantity")).alias("quantity"),
        *passthrough_columns,
    )


def store_dispatched_resources(messages: DataFrame, lake: Lakehouse) -> Table:
    """Merge dispatched resources into their gold table, inserting only new keys so that redelivery is idempotent."""
    resources = materialize(dispatched_resources(messages)).withColumn(
        "event_date", utc_date("event_at")
    )
    table = lake.dated_table(
        "gold", "dispatched_resources", dict(resources.dtypes), "event_date"
    )
    insert_new_keys(resources, table, ["message_id", "item_no"])
    create_table(messages.sparkSession, table)
    return table


def count_watermark_drops(
    messages: DataFrame, cutoff_minutes: Sequence[int] = CUTOFF_MINUTES
) -> DataFrame:
    """Count the late messages that would be dropped at each watermark delay in ``cutoff_minutes``."""
    events = messages.filter("event_at IS NOT NULL").select(
        "received_at", "message_id", "incident_id", "event_at"
    )
    with_max_event_time = with_preceding_aggregate(
        materialize(events.distinct()),
        [],
        ["received_at", "message_id"],
        F.max,
        "event_at",
        "newest",
    )
    with_lateness = with_max_event_time.withColumn(
        "behind", F.unix_micros("newest") - F.unix_micros("event_at")
    )
    drop_counts = {
        f"lost_{cutoff}": F.count_if(F.col("behind") > cutoff * MICROS_PER_MINUTE)
        for cutoff in cutoff_minutes
    }
    counts_by_incident = aggregate(
        with_lateness, ["incident_id"], {"messages": F.count("*"), **drop_counts}
    )
    cutoff_metrics = (
        F.struct(
            F.lit(cutoff).alias("cutoff_minutes"),
            total("messages").alias("messages"),
            total(name).alias("lost_messages"),
            F.count(F.when(F.col(name) > 0, F.col("incident_id"))).alias(
                "incidents_affected"
            ),
        )
        for cutoff, name in zip(cutoff_minutes, drop_counts)
    )
    return counts_by_incident.agg(F.array(*cutoff_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def message_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed message with the incident register record in effect at its event time."""
    return join_snapshots_as_of(
        load(spark, data_dir, "incident_messages"),
        load(spark, data_dir, "incident_snapshots"),
    )


def dispatch_resources_explode(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Build the gold table of dispatched resources from the feed and return its rows."""
    lake = create_scratch_lakehouse(spark, grain)
    table = store_dispatched_resources(load(spark, data_dir, "incident_messages"), lake)
    return read_table(spark, table).drop("event_date")


def lateness_cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages that watermark delays of ten minutes, an hour, a day and a week would drop."""
    return count_watermark_drops(load(spark, data_dir, "incident_messages"))
