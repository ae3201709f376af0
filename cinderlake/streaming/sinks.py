"""Sinks for scheduled streams: each processes all pending input, stops, and resumes on the next call.

None of them uses a watermark, because late data must never be dropped. State is kept in a
date-partitioned table instead of a state store, and each micro-batch reads only the partitions
that its rows belong to.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cinderlake.functions import ColumnOrName
from cinderlake.sources.tables import read_partitions
from cinderlake.storage.catalog import add_partitions, create_table
from cinderlake.storage.layout import Table
from cinderlake.storage.merges import insert_new_keys
from cinderlake.storage.scratch import persisted
from cinderlake.storage.writes import to_storage_layout, replace_partitions

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_stream(stream_df: DataFrame, table: Table) -> None:
    """Append the pending rows to a named table exactly once, creating it and its database if missing."""
    spark = stream_df.sparkSession
    create_table(spark, table)
    writer = (
        to_storage_layout(stream_df, table)
        .writeStream.format("parquet")
        .option("path", table.folder)
    )
    run_available_now(writer.partitionBy(*table.partition_by), table.checkpoint)
    spark.catalog.refreshTable(table.sql_name)


def run_batches(
    stream_df: DataFrame, batch_handler: BatchHandler, table: Table, *side_tables: Table
) -> None:
    """Process pending micro-batches with a ``foreachBatch`` handler that writes ``table`` and ``side_tables``.

    The last batch is replayed after a crash, so the handler must be idempotent. It must also
    register the partitions it writes in the catalog, as the merge functions do.
    """
    spark = stream_df.sparkSession
    output_tables = (table, *side_tables)
    for output_table in output_tables:
        create_table(spark, output_table)
    run_available_now(
        stream_df.writeStream.foreachBatch(batch_handler), table.checkpoint
    )
    for output_table in output_tables:
        spark.catalog.refreshTable(output_table.sql_name)


def dedupe_stream(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Deduplicate a stream into a table, keeping the first row per key no matter how late duplicates arrive."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with persisted(transform(batch_df) if transform else batch_df) as incoming_df:
            insert_new_keys(incoming_df, table, keys, order_by)

    run_batches(stream_df, merge_batch, table)


def maintain_stream_summary(
    stream_df: DataFrame,
    keys: Sequence[str],
    summary_table: Table,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally maintain a summary of a deduplicated stream, updating past dates when late data arrives.

    Each batch is merged into ``<summary_table>_facts``, which is partitioned like the summary, and the
    affected summary partitions are recomputed. ``summarize`` must keep rows in their partition,
    and adding facts must never leave a summary partition empty.
    """
    facts_table = replace(
        summary_table,
        name=f"{summary_table.name}_facts",
        columns=dict(stream_df.dtypes),
    )

    def update_summary(batch_df: DataFrame, _batch_id: int) -> None:
        with persisted(batch_df):
            affected_partitions = insert_new_keys(batch_df, facts_table, keys)
        replace_partitions(
            summarize(
                read_partitions(batch_df.sparkSession, facts_table, affected_partitions)
            ),
            summary_table,
        )
        add_partitions(batch_df.sparkSession, summary_table, affected_partitions)

    run_batches(stream_df, update_summary, summary_table, facts_table)
