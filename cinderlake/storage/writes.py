"""Batch writes to Parquet tables."""

import secrets
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cinderlake.schemas import quoted
from cinderlake.session import with_settings
from cinderlake.storage.catalog import create_table, to_sql_literal
from cinderlake.storage.layout import Table


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], replace: bool = False
) -> None:
    """Append to a partitioned directory, or use dynamic partition overwrite if ``replace`` is set.

    The rebalance hint writes one file per small partition and splits large partitions across tasks.
    """
    if replace and not partition_by:
        raise ValueError("Only partitions can be replaced, not a whole folder")
    writer = table_writer(
        df.hint("rebalance", *partition_by) if partition_by else df, partition_by
    )
    writer.option("partitionOverwriteMode", "dynamic").mode(
        "overwrite" if replace else "append"
    ).parquet(path)


def table_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer with a random attempt ID, so that it commits only its own files.

    Hadoop stages files under an attempt ID that Spark always leaves at 0. Files left there by a killed
    job would otherwise be committed with the next job's output and produce duplicate rows.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return df.write.partitionBy(*partition_by).option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def unsorted_writes(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers, so tasks writing up to ``partitions`` partitions skip the sort.

    By default Spark first sorts a task's uncompressed rows by partition, even if they all share one partition.
    """
    return with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(partitions + 1)}
    )


def append(df: DataFrame, table: Table) -> None:
    """Append the rows to a table."""
    write_partitioned(to_storage_layout(df, table), table.folder, table.partition_by)


def replace_partitions(df: DataFrame, table: Table) -> None:
    """Overwrite the table partitions that are present in ``df``.

    ``df`` may read from the same table, because old files are kept until all new ones are written.
    """
    write_partitioned(
        to_storage_layout(df, table), table.folder, table.partition_by, replace=True
    )


def write_empty_partitions(
    spark: SparkSession, table: Table, partitions: Collection[str | None]
) -> None:
    """Truncate the given partitions. ``replace_partitions`` cannot overwrite a partition with zero rows."""
    if partitions:
        create_table(spark, table)
    partition_col = table.partitioning.name
    nulls = ", ".join(
        "NULL" for column in table.stored_columns if column != partition_col
    )
    for partition in partitions:
        target = f"{table.sql_name} PARTITION ({quoted(partition_col)} = {to_sql_literal(partition)})"
        spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")


def to_storage_layout(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and add its partition column, if it has one."""
    selected_df = df.select(*table.columns)
    return (
        selected_df.withColumn(table.partitioning.name, table.partitioning.value)
        if table.partitioning
        else selected_df
    )
