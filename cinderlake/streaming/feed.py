"""Streaming jobs for the incident feed: routing by event type, deduplication and incident state tracking."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import utc_date
from cinderlake.functions.payloads import json_number, parse_json_object
from cinderlake.operators.semantic import aggregate, union_tables
from cinderlake.plans.messages import has_type, get_incident_events
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.replay import replay
from cinderlake.sources.tables import read_partitions, read_table
from cinderlake.storage import catalog
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import apply_changes, insert_new_keys, read_rows_by_keys
from cinderlake.storage.scratch import materialize, persisted
from cinderlake.storage.writes import write_partitioned
from cinderlake.streaming.sinks import dedupe_stream, run_available_now, run_batches

ENVELOPE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "event_at": "timestamp",
    "incident_id": "bigint",
    "unit_id": "string",
}
RAW_CONTENT_SCHEMA = {"event_type": "string", "payload": "string"}
# Numeric payload fields for each event type.
EVENT_MEASURES = {
    "reported": ("acres", "latitude", "longitude"),
    "dispatched": (),
    "size_update": ("acres",),
    "contained": ("acres",),
    "heartbeat": (),
}
QUARANTINE = "quarantine"
INCIDENT_STATE_SCHEMA = {
    "incident_id": "bigint",
    "messages": "bigint",
    "first_event_at": "timestamp",
    "last_event_at": "timestamp",
    "latest_size": "struct<event_at: timestamp, message_id: bigint, acres: double>",
    "contained": "boolean",
    "batch_id": "bigint",
    "event_date": "date",
}


def replay_feed(
    spark: SparkSession, data_dir: str, *drop_cols: str
) -> Iterator[DataFrame]:
    """Replay a dataset's incident feed as a stream over multiple runs, excluding ``drop_cols``."""
    return replay(
        load(spark, data_dir, "incident_messages").drop(*drop_cols),
        utc_date("received_at"),
    )


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add the ``target`` and measure columns. Unknown event types and malformed payloads are quarantined."""
    measures = EVENT_MEASURES["reported"]
    known_type = F.coalesce(
        *(F.when(has_type(event_type), event_type) for event_type in EVENT_MEASURES)
    )
    target = F.coalesce(F.when(F.isnotnull("body"), known_type), F.lit(QUARANTINE))
    routed_df = messages_df.withColumn(
        "body", parse_json_object("payload", measures)
    ).withColumn("target", target)
    for measure in measures:
        types_with_measure = [
            event_type
            for event_type, fields in EVENT_MEASURES.items()
            if measure in fields
        ]
        routed_df = routed_df.withColumn(
            measure,
            F.when(
                F.col("target").isin(types_with_measure),
                json_number(F.col("body")[measure]),
            ),
        )
    return routed_df.drop("body")


def split_feed(feed_df: DataFrame, lake: Lakehouse) -> dict[str, str]:
    """Write pending messages to per-type tables and a quarantine table; return the table names by target.

    The tables are sibling directories, so one pass over a batch writes them all. Each is partitioned
    by batch ID, so a replayed batch overwrites its own partition.
    """
    spark = feed_df.sparkSession
    parent_table = lake.table("feed", "events", ENVELOPE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        write_partitioned(
            output_df, parent_table.folder, ["target", "batch_id"], replace=True
        )

    run_available_now(
        route_messages(feed_df).writeStream.foreachBatch(write_batch),
        parent_table.checkpoint,
    )

    content_schemas = {
        event_type: {**dict.fromkeys(fields, "double"), "payload": "string"}
        for event_type, fields in EVENT_MEASURES.items()
    }
    catalog.create_database(spark, parent_table)
    table_names = {}
    for target, content_schema in {
        **content_schemas,
        QUARANTINE: RAW_CONTENT_SCHEMA,
    }.items():
        table_names[target] = replace(parent_table, name=target).sql_name
        columns = {**ENVELOPE_SCHEMA, **content_schema, "batch_id": "bigint"}
        catalog.create_external_table(
            spark,
            table_names[target],
            f"{parent_table.folder}/target={target}",
            columns,
            ["batch_id"],
        )
        catalog.refresh_table(spark, table_names[target], partitioned=True)
    return table_names


def store_deduplicated_feed(feed_df: DataFrame, lake: Lakehouse) -> Table:
    """Write pending messages to a table, deduplicated by message ID.

    Duplicates share an event date, so each lookup only needs to read that date's partition.
    """
    table = lake.table(
        "feed",
        "messages",
        {**ENVELOPE_SCHEMA, **RAW_CONTENT_SCHEMA, "event_date": "date"},
        partition_by="event_date",
    )
    dedupe_stream(
        feed_df.withColumn("event_date", utc_date("event_at")), table, ["message_id"]
    )
    return table


def track_incidents(feed_df: DataFrame, lake: Lakehouse) -> Table:
    """Merge pending messages into a table with the current state of each incident.

    Each message becomes a partial state, and partial states can be merged in any order. A ledger
    table records the batch in which each message was first seen, and each state row records the last
    batch applied to it, so duplicate messages and replayed batches are never double-counted.
    """
    state_table = lake.dated_table(
        "feed", "incident_state", INCIDENT_STATE_SCHEMA, "event_date"
    )
    ledger_table = replace(
        state_table,
        name="incident_updates",
        columns={"message_id": "bigint", **INCIDENT_STATE_SCHEMA},
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(_to_state_updates(batch_df, batch_id)) as updates_df:
            ledger_df = read_partitions(
                batch_df.sparkSession,
                ledger_table,
                insert_new_keys(updates_df, ledger_table, ["message_id"]),
            )
        _merge_state_updates(
            ledger_df.filter(F.col("batch_id") == batch_id).drop("message_id"),
            state_table,
            batch_id,
        )

    run_batches(
        get_incident_events(feed_df).drop("received_at", "unit_id"),
        merge_batch,
        state_table,
        ledger_table,
    )
    return state_table


def _to_state_updates(messages_df: DataFrame, batch_id: int) -> DataFrame:
    """Convert each message to a partial state for its incident."""
    parsed_df = messages_df.withColumn("body", parse_json_object("payload", ["acres"]))
    return parsed_df.withColumn("acres", json_number(F.col("body.acres"))).select(
        "message_id",
        "incident_id",
        F.lit(1).cast("bigint").alias("messages"),
        F.col("event_at").alias("first_event_at"),
        F.col("event_at").alias("last_event_at"),
        F.when(F.isnotnull("acres"), F.struct("event_at", "message_id", "acres")).alias(
            "latest_size"
        ),
        has_type("contained").alias("contained"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        utc_date("event_at").alias("event_date"),
    )


def _merge_state_updates(
    updates_df: DataFrame, state_table: Table, batch_id: int
) -> None:
    """Merge a batch's updates into the state table, skipping incidents that already include the batch.

    A state row keeps its original partition date, so it is always updated in place.
    """
    existing_df = read_rows_by_keys(
        updates_df.select("incident_id").distinct(), state_table
    )
    merged_df = aggregate(
        union_tables(
            updates_df,
            existing_df.selectExpr(
                "*", "batch_id AS stored_batch", "event_date AS stored_date"
            ),
        ),
        ["incident_id"],
        {
            "messages": F.sum("messages"),
            "first_event_at": F.min("first_event_at"),
            **{
                name: F.max(name)
                for name in (
                    "last_event_at",
                    "latest_size",
                    "contained",
                    "batch_id",
                    "stored_batch",
                )
            },
            "event_date": F.coalesce(F.max("stored_date"), F.min("event_date")),
        },
    )
    changed_df = materialize(
        merged_df.filter(~F.col("stored_batch").eqNullSafe(batch_id))
    )
    apply_changes(
        state_table,
        changed_df.filter("stored_batch IS NOT NULL"),
        changed_df,
        ["incident_id"],
    )


def stream_split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in two runs and return the union of the per-type and quarantine tables."""
    lake = create_scratch_lakehouse(spark)
    for feed_df in replay_feed(spark, data_dir):
        table_names = split_feed(feed_df, lake)
    combined_df = union_tables(
        *(
            spark.table(name).withColumn("target", F.lit(target))
            for target, name in table_names.items()
        )
    )
    return combined_df.select(
        "target",
        "message_id",
        "incident_id",
        "event_at",
        "acres",
        "latitude",
        "longitude",
    )


def stream_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in two runs and return the deduplicated messages."""
    lake = create_scratch_lakehouse(spark)
    for feed_df in replay_feed(spark, data_dir):
        table = store_deduplicated_feed(feed_df, lake)
    return read_table(spark, table)


def stream_incident_state(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Replay the feed in two runs and return the final state of each incident."""
    lake = create_scratch_lakehouse(spark, grain)
    for feed_df in replay_feed(spark, data_dir, "unit_id"):
        state_table = track_incidents(feed_df, lake)
    return read_table(spark, state_table).select(
        "incident_id",
        "messages",
        "first_event_at",
        "last_event_at",
        "latest_size.acres",
        "contained",
    )
