"""Compaction and orphan file detection for append-only tables.

A file stream would treat rewritten files as new data, so tables are never compacted in place. Rows
are written to a copy instead, ``<table>_compacted``, along with their source file's modification time.
A watermark records the time up to which the copy is complete. ``read_current`` reads rows up to the
watermark from the copy and later rows from the source table, so it returns each row exactly once.

A run rewrites only the compacted partitions that have new rows, but has to list all source files.
If it is interrupted, the watermark does not advance and the next run repeats the work.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import utc_date
from cinderlake.operators.lineage import decode_path
from cinderlake.operators.listings import find_expired_files
from cinderlake.operators.pruning import prune_partitions, get_affected_partitions
from cinderlake.operators.semantic import aggregate
from cinderlake.sources.tables import has_data, create_empty_df, read_table, scan_table
from cinderlake.storage import catalog, filesystem
from cinderlake.storage.layout import GIB, NULL_PARTITION, Partitioning, Table
from cinderlake.storage.writes import (
    table_writer,
    unsorted_writes,
    write_empty_partitions,
)

TARGET_FILE_BYTES = GIB // 8
RETENTION = timedelta(hours=168)

# A task that writes several files has to sort their rows, which take many times their on-disk size in memory.
_SHARED_TASK_BYTES = 16 << 20
_FILE_LISTING_SCHEMA = {
    "file_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}
# Directories where Spark's writers stage uncommitted files.
_STAGING_FOLDERS = (
    "_temporary/*/task_*",
    "_temporary/*/_temporary/*",
    ".spark-staging-*/[^_.]*",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceReport:
    """The number of partitions compacted by a run, and the files eligible for deletion."""

    partitions_written: int
    expired_count: int
    expired: DataFrame


@dataclass(frozen=True)
class _CompactionPlan:
    """The validated watermark, the target file count and current size in bytes of each partition with
    newer rows, and the watermark to commit once those partitions are written.
    """

    complete_until: int
    wanted_files: Mapping[str | None, int]
    stored_bytes: Mapping[str | None, int]
    next_mark: str


def run_maintenance(
    spark: SparkSession,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
) -> MaintenanceReport:
    """Update a table's compacted copy, then find orphan files older than the retention period."""
    num_written = compact(spark, table, target_bytes)
    expired_df = find_orphan_files(spark, table, datetime.now(timezone.utc) - retention)
    report = MaintenanceReport(num_written, expired_df.count(), expired_df)
    logger.info(
        "%s: compacted %d partitions, %d files have expired",
        table.sql_name,
        num_written,
        report.expired_count,
    )
    return report


def compacted_table(table: Table) -> Table:
    """Define a table's compacted copy, partitioned by load date if the source is unpartitioned."""
    columns = {
        **table.columns,
        "loaded_at": "bigint",
        **({} if table.partitioning else {"load_date": "date"}),
    }
    partitioning = table.partitioning or Partitioning("load_date")
    return replace(
        table,
        name=f"{table.name}_compacted",
        columns=columns,
        partitioning=partitioning,
    )


def read_current(spark: SparkSession, table: Table) -> DataFrame:
    """Read all rows of a table from as few files as possible, skipping source files that were already compacted."""
    return _read_current_rows(
        spark, table, _plan_compaction(spark, table).complete_until
    ).select(*table.columns)


def read_compacted(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table as of its last compaction."""
    return read_table(spark, compacted_table(table)).select(*table.columns)


def compact(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Rewrite stale partitions of the compacted copy, and return how many were written."""
    compacted = compacted_table(table)
    plan = _plan_compaction(spark, table, target_bytes)
    catalog.create_table(spark, compacted)
    partition_col = compacted.partitioning.name
    stale_partitions = plan.wanted_files
    if not plan.complete_until and has_data(spark, compacted):
        source_partitions = get_affected_partitions(
            _read_current_rows(spark, table, 0), partition_col
        )
        write_empty_partitions(
            spark,
            compacted,
            get_affected_partitions(scan_table(spark, compacted), partition_col).keys()
            - source_partitions,
        )
    if stale_partitions:
        df = prune_partitions(
            _read_current_rows(spark, table, plan.complete_until),
            partition_col,
            stale_partitions,
        )
        writer = table_writer(
            _repartition_for_compaction(df, partition_col, plan), compacted.partition_by
        )
        with unsorted_writes(spark, partitions=1):
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(compacted.folder)
        catalog.add_partitions(spark, compacted, stale_partitions)
        filesystem.write_text(spark, _watermark_path(table), plan.next_mark)
    return len(stale_partitions)


def find_orphan_files(
    spark: SparkSession, table: Table, older_than: datetime
) -> DataFrame:
    """Find expired files left by failed writes and micro-batches in a table and its compacted copy."""
    table_dirs = (table.folder, compacted_table(table).folder)
    staging_globs = (
        f"{table_dir}/{pattern}"
        for table_dir in table_dirs
        for pattern in _STAGING_FOLDERS
    )
    orphans_df = _list_data_files(
        spark,
        *(pattern for pattern in staging_globs if filesystem.exists(spark, pattern)),
    )
    orphans_df = orphans_df.filter(F.col("modified_at") < older_than)
    if filesystem.exists(spark, table.commit_log) and has_data(spark, table):
        # Given several paths, Spark lists what is on disk instead of following the stream's commit log.
        on_disk_df = _list_data_files(spark, table.folder, table.folder)
        committed_df = _list_data_files(spark, table.folder)
        root = filesystem.qualify_path(spark, table.folder)
        orphans_df = orphans_df.unionByName(
            find_expired_files(on_disk_df, committed_df, older_than, root).distinct()
        )
    return orphans_df


def _plan_compaction(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> _CompactionPlan:
    """Compare source files with the watermark, which stores a timestamp and the file count up to that time.

    If the count has changed, files were replaced or moved, and the compacted copy is ignored until it is rebuilt.
    """
    if not has_data(spark, table):
        return _CompactionPlan(0, {}, {}, "")
    watermark, expected_count = map(
        int, filesystem.read_text(spark, _watermark_path(table)).split() or (0, 0)
    )
    files_df = _list_data_files(spark, table.folder)
    loaded_at = F.unix_millis("modified_at")
    measures = {
        "files": F.count("*"),
        "covered": F.count_if(loaded_at <= watermark),
        "bytes": F.sum("size_bytes"),
        "latest": F.max(loaded_at),
    }
    partition_stats = aggregate(
        files_df, [_file_partition_value(table).alias("value")], measures
    ).collect()
    if sum(stats.covered for stats in partition_stats) != expected_count:
        watermark = 0
    stale_partitions = [stats for stats in partition_stats if stats.latest > watermark]
    target_file_counts = {
        stats.value: min(stats.files, stats.bytes // target_bytes + 1)
        for stats in stale_partitions
    }
    sizes = {stats.value: stats.bytes for stats in stale_partitions}
    next_watermark = max((stats.latest for stats in partition_stats), default=0)
    return _CompactionPlan(
        watermark,
        target_file_counts,
        sizes,
        f"{next_watermark} {sum(stats.files for stats in partition_stats)}",
    )


def _read_current_rows(spark: SparkSession, table: Table, watermark: int) -> DataFrame:
    """Union compacted rows up to the watermark with newer source rows, using the compacted copy's schema."""
    compacted = compacted_table(table)
    modified_at = F.col("_metadata.file_modification_time")
    if not has_data(spark, table):
        return create_empty_df(spark, compacted.stored_columns)
    audit_columns = {
        "loaded_at": F.unix_millis(modified_at),
        "load_date": utc_date(modified_at),
    }
    uncompacted_df = scan_table(spark, table).filter(
        modified_at > F.timestamp_millis(F.lit(watermark))
    )
    df = uncompacted_df.withColumns(audit_columns).select(*compacted.stored_columns)
    return (
        df.unionByName(
            scan_table(spark, compacted).filter(F.col("loaded_at") <= watermark)
        )
        if watermark
        else df
    )


def _repartition_for_compaction(
    df: DataFrame, partition_col: str, plan: _CompactionPlan
) -> DataFrame:
    """Assign one task per output file, bin-packing small single-file partitions into size-limited shared tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_shared_bytes = min(
        _SHARED_TASK_BYTES, sum(plan.stored_bytes.values()) // parallelism
    )
    assignments, num_tasks, remaining_bytes = [], 0, 0
    for value, num_files in plan.wanted_files.items():
        size_bytes = plan.stored_bytes[value]
        if num_files > 1 or size_bytes >= remaining_bytes:
            num_tasks += num_files
            remaining_bytes = max_shared_bytes if num_files == 1 else 0
        remaining_bytes -= size_bytes
        assignments.append(
            {"_value": value, "_first_task": num_tasks - num_files, "_files": num_files}
        )
    schema = pa.schema(
        [("_value", pa.string()), ("_first_task", pa.int32()), ("_files", pa.int32())]
    )
    # Small enough to broadcast: one row per table partition.
    assignments = F.broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments, schema))
    )
    assigned_df = df.join(
        assignments, F.col(partition_col).cast("string").eqNullSafe(F.col("_value"))
    )
    task_id = F.col("_first_task") + F.pmod(F.hash(*df.columns), "_files")
    return assigned_df.repartitionById(num_tasks, task_id).select(*df.columns)


def _watermark_path(table: Table) -> str:
    return f"{compacted_table(table).checkpoint}/complete_until"


def _list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the data files under the given paths without opening them."""
    if not paths:
        return create_empty_df(spark, _FILE_LISTING_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "path AS file_path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def _file_partition_value(table: Table) -> Column:
    """Return a source file's partition value in the compacted copy, as a string."""
    if not table.partitioning:
        return utc_date("modified_at").cast("string")
    return F.nullif(
        decode_path(F.regexp_extract("file_path", "=([^/]*)/[^/]*$", 1)),
        F.lit(NULL_PARTITION),
    )
