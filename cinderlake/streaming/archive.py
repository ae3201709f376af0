"""Scheduled job that incrementally upserts new deliveries into the fire archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.operators.semantic import union_tables
from cinderlake.plans.cleansing import (
    DELIVERY_ORDER,
    USED_FIELDS,
    cleanse_lines,
    get_latest_per_fire,
)
from cinderlake.plans.corrections import get_latest_ending_per_fire
from cinderlake.schemas import SILVER_SCHEMA, SILVER_KEY
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.replay import replay_as_stream
from cinderlake.sources.tables import create_empty_df, read_partitions, read_table
from cinderlake.storage.catalog import add_partitions
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import read_rows_by_keys, upsert_archive
from cinderlake.storage.scratch import persisted
from cinderlake.storage.writes import append, replace_partitions
from cinderlake.streaming.sinks import run_batches

# Rows are versioned by their source line, so a late-arriving older line cannot overwrite a newer one.
VERSIONED_SCHEMA = {**SILVER_SCHEMA, "extraction_date": "date", "line_id": "bigint"}
OUTCOMES_SCHEMA = {
    "run_no": "int",
    "outcome": "string",
    **VERSIONED_SCHEMA,
    "batch_id": "bigint",
}


def corrected_archive_table(lake: Lakehouse) -> Table:
    """Return the archive table, which has one row per fire ID and is partitioned by discovery date."""
    return lake.dated_table(
        "silver", "corrected_fires", VERSIONED_SCHEMA, "discovery_date"
    )


def initialize_corrected_archive(history_df: DataFrame, lake: Lakehouse) -> None:
    """Seed the archive from silver history. Seeded rows have a null version, so any incoming line supersedes them."""
    append(
        union_tables(
            get_latest_ending_per_fire(history_df),
            create_empty_df(history_df.sparkSession, VERSIONED_SCHEMA),
        ),
        corrected_archive_table(lake),
    )


def apply_corrections(bronze_df: DataFrame, lake: Lakehouse, run_no: int) -> Table:
    """Upsert pending bronze lines into the archive and return the table of outcomes per run and fire.

    Each batch writes its outcomes first, as a write-ahead log, and then applies them to the archive.
    A batch replayed after a crash reuses those outcomes instead of comparing against its own writes.
    """
    archive_table = corrected_archive_table(lake)
    outcomes_table = lake.table(
        "silver", "corrections", OUTCOMES_SCHEMA, partition_by="batch_id"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partitions = [str(batch_id)]
        if read_partitions(spark, outcomes_table, partitions).isEmpty():
            with persisted(get_latest_per_fire(cleanse_lines(batch_df))) as latest_df:
                audit_cols = {"run_no": F.lit(run_no), "batch_id": F.lit(batch_id)}
                replace_partitions(
                    _classify_corrections(latest_df, archive_table).withColumns(
                        audit_cols
                    ),
                    outcomes_table,
                )
        add_partitions(spark, outcomes_table, partitions)
        upsert_archive(
            read_partitions(spark, outcomes_table, partitions).filter(
                "outcome != 'stale'"
            ),
            archive_table,
            ["fod_id"],
        )

    lines_df = bronze_df.select(
        *USED_FIELDS,
        *(F.col(name).cast(VERSIONED_SCHEMA[name]) for name in DELIVERY_ORDER)
    )
    run_batches(lines_df, upsert_batch, archive_table, outcomes_table)
    return outcomes_table


def _classify_corrections(latest_df: DataFrame, archive_table: Table) -> DataFrame:
    """Compare incoming rows with the archive and return each fire's latest version and its ``outcome``."""

    def to_version_struct(df: DataFrame, alias: str) -> DataFrame:
        version = F.struct(
            F.struct(*DELIVERY_ORDER).alias("line"),
            F.struct(*SILVER_KEY).alias("facts"),
        )
        return df.select("fod_id", version.alias(alias))

    existing_df = read_rows_by_keys(latest_df.select("fod_id"), archive_table)
    is_stale = F.col("old.line") > F.col("new.line")
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(is_stale, "stale")
        .when(F.col("old.facts") != F.col("new.facts"), "updated")
        .otherwise("unchanged")
    )
    joined_df = to_version_struct(latest_df, "new").join(
        to_version_struct(existing_df, "old"), "fod_id", "left"
    )
    resolved_df = joined_df.withColumn(
        "kept", F.when(is_stale, F.col("old")).otherwise(F.col("new"))
    )
    return resolved_df.select(
        "fod_id", outcome.alias("outcome"), "kept.line.*", "kept.facts.*"
    )


def stream_archive_corrections(
    spark: SparkSession,
    data_dir: str,
    grain: str = DEFAULT_GRAIN,
    delayed_year: int = 2022,
) -> DataFrame:
    """Replay fire reports in three runs, with ``delayed_year`` arriving last, and return each fire's outcomes."""
    lake = create_scratch_lakehouse(spark, grain)
    year = F.year("extraction_date")
    initialize_corrected_archive(load(spark, data_dir, "fire_archive"), lake)
    lines_df = load(spark, data_dir, "fire_reports").select(
        *USED_FIELDS, *DELIVERY_ORDER
    )
    run_dfs = [
        lines_df.filter(condition)
        for condition in (
            year < delayed_year,
            year > delayed_year,
            year == delayed_year,
        )
    ]
    for run_no, bronze_df in enumerate(replay_as_stream(run_dfs), start=1):
        outcomes_table = apply_corrections(bronze_df, lake, run_no)
    return read_table(spark, outcomes_table).select(
        "run_no", "fod_id", "outcome", *SILVER_KEY, "line_id"
    )
