"""Table maintenance reports: monthly inventory, compaction candidates and expired files."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cinderlake.operators.listings import find_expired_files, find_fragmented_partitions
from cinderlake.plans.silver import import_history
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.storage.catalog import register_table
from cinderlake.storage.layout import DEFAULT_GRAIN, GIB, Table
from cinderlake.storage.upkeep import RETENTION

# Snapshot time of a dataset's storage_files listing.
LISTED_AT = datetime(2023, 1, 11, tzinfo=timezone.utc)


def build_monthly_inventory(spark: SparkSession, silver: Table) -> DataFrame:
    """Summarize a registered silver table by discovery month."""
    # Count distinct dates with a bitmap, because a second DISTINCT would triple the shuffled rows.
    return spark.sql(f"""
        SELECT trunc(discovery_date, 'month') AS discovery_month,
               count(*) AS row_count,
               CAST(bit_count(bit_or(shiftleft(1L, day(discovery_date)))) AS BIGINT) AS distinct_dates,
               count(DISTINCT fod_id) AS fire_ids,
               count_if(latitude IS NULL OR longitude IS NULL) AS null_coordinates
        FROM {silver.sql_name}
        GROUP BY trunc(discovery_date, 'month')
        """)


def archive_register_table(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Import the fire archive, re-register its table, and query the monthly inventory through the catalog."""
    silver = import_history(
        load(spark, data_dir, "fire_archive"), create_scratch_lakehouse(spark, grain)
    )
    register_table(spark, silver)
    return build_monthly_inventory(spark, silver)


def compaction_candidates(
    spark: SparkSession, data_dir: str, target_bytes: int = GIB
) -> DataFrame:
    """Return the partitions with multiple small live files that could be compacted."""
    storage_files = load(spark, data_dir, "storage_files")
    live_files = load(spark, data_dir, "live_files")
    return find_fragmented_partitions(
        storage_files, live_files, ["stored_table", "partition_value"], target_bytes
    )


def vacuum_expired_files(
    spark: SparkSession, data_dir: str, now: datetime = LISTED_AT
) -> DataFrame:
    """Return unreferenced files older than the retention period. This is a dry run: nothing is deleted."""
    storage_files = load(spark, data_dir, "storage_files")
    live_files = load(spark, data_dir, "live_files")
    return find_expired_files(storage_files, live_files, now - RETENTION).select(
        "file_path", "stored_table", "size_bytes", "modified_at"
    )
