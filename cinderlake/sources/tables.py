"""Batch and streaming readers for stored tables.

Readers always pass the declared schema. Schema inference would cost a pass over the files, fail on
an empty table, and turn a string partition value such as ``2022-01-01`` into a date.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from cinderlake.operators.pruning import prune_partitions, get_affected_partitions
from cinderlake.schemas import to_ddl, quoted
from cinderlake.storage import filesystem
from cinderlake.storage.layout import NULL_PARTITION, Table


def read_table(spark: SparkSession, table: Table | str) -> DataFrame:
    """Read a table by catalog name, or a ``Table`` from its directory (empty if it was never written)."""
    return (
        spark.table(table)
        if isinstance(table, str)
        else scan_table(spark, table).select(*table.columns)
    )


def read_partitions(
    spark: SparkSession, table: Table, partitions: Collection[str | None]
) -> DataFrame:
    """Read the given partitions without listing other partition directories."""
    path_glob = f"{table.folder}/{table.partitioning.name}={{{','.join(map(_folder_pattern, partitions))}}}"
    if not (partitions and filesystem.exists(spark, path_glob)):
        return create_empty_df(spark, table.columns)
    reader = spark.read.schema(to_ddl(table.stored_columns)).option(
        "basePath", table.folder
    )
    # Use the stream's commit log if present: only it excludes files from failed batches, and it avoids a listing.
    df = reader.parquet(
        table.folder if filesystem.exists(spark, table.commit_log) else path_glob
    )
    return prune_partitions(df, table.partitioning.name, partitions).select(
        *table.columns
    )


def read_touched_partitions(batch_df: DataFrame, table: Table) -> DataFrame:
    """Read the existing rows in the partitions affected by a batch.

    Finding those partitions requires a scan of the batch's dates, which is skipped on the initial load.
    """
    spark = batch_df.sparkSession
    partitions = (
        get_affected_partitions(batch_df, table.partitioning.value)
        if has_data(spark, table)
        else []
    )
    return read_partitions(spark, table, partitions)


def read_table_stream(
    spark: SparkSession, table: Table, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows appended to a table since the consumer's checkpoint."""
    filesystem.make_folder(spark, table.folder)
    reader = spark.readStream.schema(to_ddl(table.stored_columns)).options(
        **file_stream_options(max_files_per_batch)
    )
    return reader.parquet(table.folder).select(*table.columns)


def file_stream_options(max_files_per_batch: int | None = None) -> dict[str, str]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest."""
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    )
    return {"maxFileAge": "36500d", **rate_limit}


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def has_data(spark: SparkSession, table: Table) -> bool:
    """Return whether a table's directory contains anything other than metadata and hidden files."""
    return filesystem.exists(spark, f"{table.folder}/[^_.]*")


def scan_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read all stored columns of a table, including the partition column."""
    if not has_data(spark, table):
        return create_empty_df(spark, table.stored_columns)
    return spark.read.schema(to_ddl(table.stored_columns)).parquet(table.folder)


def _folder_pattern(value: str | None) -> str:
    """Build a directory glob for a partition value, with wildcards for characters Spark may have escaped."""
    return re.sub("[^A-Za-z0-9-]+", "*", value) if value else NULL_PARTITION
