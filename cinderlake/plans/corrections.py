"""Apply corrections to the fire archive, fire days and typed report mart, and run a one-off backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import julian_timestamp, adjust_year_rollover, utc_date
from cinderlake.functions.text import folded, integer, number
from cinderlake.operators.days import covered_days, explode_days
from cinderlake.operators.dedupe import latest
from cinderlake.operators.pruning import get_affected_partitions
from cinderlake.plans.cleansing import cleanse_lines, get_latest_per_fire
from cinderlake.plans.fires import (
    get_current_fires,
    valid_acres,
    with_valid_coordinates,
)
from cinderlake.schemas import SILVER_SCHEMA, SILVER_KEY
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.tables import read_partitions, read_table
from cinderlake.storage.catalog import create_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import replace_groups, upsert_archive
from cinderlake.storage.scratch import materialize
from cinderlake.storage.writes import append, replace_partitions


def build_corrections(lines: DataFrame) -> DataFrame:
    """Build the current silver row for each fire from its latest cleansed line."""
    return get_latest_per_fire(cleanse_lines(lines)).select(*SILVER_SCHEMA)


def get_latest_ending_per_fire(history: DataFrame) -> DataFrame:
    """Return the silver history row with the latest containment date for each fire ID."""
    return latest(
        history, ["fod_id"], ["cont_date", "discovery_date", "latitude", "longitude"]
    )


def initialize_archive(history: DataFrame, lake: Lakehouse) -> Table:
    """Deduplicate silver history with ``get_latest_ending_per_fire`` and write it to an updatable archive."""
    archive = lake.dated_table("silver", "fires_by_id", SILVER_SCHEMA, "discovery_date")
    append(get_latest_ending_per_fire(history), archive)
    return archive


def initialize_fire_days(history: DataFrame, lake: Lakehouse) -> Table:
    """Write each fire's distinct burn days from silver history to an updatable gold table."""
    table = lake.dated_table(
        "gold", "burning_days", {"fire_id": "string", "fire_date": "date"}, "fire_date"
    )
    fires = history.withColumnRenamed("fod_id", "fire_id")
    append(
        covered_days(
            fires,
            ["fire_id"],
            {"burning": ("discovery_date", "cont_date")},
            "fire_date",
        ),
        table,
    )
    return table


def apply_fire_day_corrections(corrections: DataFrame, table: Table) -> DataFrame:
    """Replace the burn days of each corrected fire and return the days added and removed."""
    fires = corrections.withColumnRenamed("fod_id", "fire_id")
    days = explode_days(
        fires.filter("discovery_date <= cont_date"),
        "discovery_date",
        "cont_date",
        "fire_date",
    )
    return replace_groups(fires.select("fire_id"), days, table)


def repair_year_rollover(spark: SparkSession, table: Table) -> list[str | None]:
    """Move ``cont_date`` to the next year where it precedes ``discovery_date``, and set ``repaired``.

    Rewrites and returns only the affected partitions. Streaming readers would treat the rewritten
    files as new rows, so downstream tables must be rebuilt afterwards.
    """
    is_reversed = F.col("cont_date") < F.col("discovery_date")
    affected_partitions = get_affected_partitions(
        read_table(spark, table).filter(is_reversed), table.partitioning.value
    )
    if affected_partitions:
        updates = {
            "cont_date": adjust_year_rollover("discovery_date", "cont_date"),
            "repaired": F.col("repaired") | is_reversed,
        }
        replace_partitions(
            read_partitions(spark, table, affected_partitions).withColumns(updates),
            table,
        )
    return list(affected_partitions)


def build_typed_fires(lines: DataFrame) -> DataFrame:
    """Build one typed row per fire. Unlike in silver, invalid values become null and never drop the row."""
    fires = get_current_fires(
        with_valid_coordinates(lines).withColumns(
            {name: number(name) for name in ("discovery_date", "cont_date")}
        ),
        discovered_at=julian_timestamp("discovery_date", "discovery_time"),
        contained_at=julian_timestamp("cont_date", "cont_time"),
        fire_year=integer("fire_year"),
        cause_code=integer("stat_cause_code"),
        acres=valid_acres(),
        latitude="latitude",
        longitude="longitude",
        state=folded("state"),
        fire_name=folded("fire_name"),
    )
    return fires.withColumn("discovery_date", utc_date("discovered_at"))


def update_report_mart(fires: DataFrame, lake: Lakehouse) -> Table:
    """Upsert the output of ``build_typed_fires`` into the report mart, rewriting only changed partitions."""
    mart = lake.dated_table(
        "report_mart", "fires", dict(fires.dtypes), "discovery_date"
    )
    upsert_archive(fires, mart, ["fod_id"])
    create_table(fires.sparkSession, mart)
    return mart


def archive_upsert_corrections(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Upsert the fire reports into the archive twice and return each row with its first upsert outcome."""
    archive = initialize_archive(
        load(spark, data_dir, "fire_archive"), create_scratch_lakehouse(spark, grain)
    )
    corrections = materialize(build_corrections(load(spark, data_dir, "fire_reports")))
    outcomes = upsert_archive(corrections, archive, ["fod_id"]).select(
        "fod_id", "outcome"
    )
    upsert_archive(corrections, archive, ["fod_id"])
    archive_df = read_table(spark, archive).join(outcomes, "fod_id", "left")
    return archive_df.select("fod_id", *SILVER_KEY, "outcome").fillna(
        "unchanged", ["outcome"]
    )


def gold_replace_corrected_days(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Apply the fire reports to gold twice and return the days added and removed."""
    lake = create_scratch_lakehouse(spark, grain)
    table = initialize_fire_days(load(spark, data_dir, "fire_archive"), lake)
    corrections = materialize(
        build_corrections(load(spark, data_dir, "fire_reports")).drop(
            "latitude", "longitude"
        )
    )
    return apply_fire_day_corrections(corrections, table).union(
        apply_fire_day_corrections(corrections, table)
    )


def silver_backfill_rollover(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Return the stored history after running the year rollover repair twice. The second run is a no-op."""
    lake = create_scratch_lakehouse(spark, grain)
    table = lake.dated_table(
        "silver",
        "repaired_fires",
        {**SILVER_SCHEMA, "repaired": "boolean"},
        "discovery_date",
    )
    append(
        load(spark, data_dir, "fire_archive").withColumn("repaired", F.lit(False)),
        table,
    )
    repair_year_rollover(spark, table)
    repair_year_rollover(spark, table)
    return read_table(spark, table)


def typed_report_mart(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Build the report mart, upsert the same reports again, and read it from the catalog."""
    lake = create_scratch_lakehouse(spark, grain)
    fires = materialize(build_typed_fires(load(spark, data_dir, "fire_reports")))
    update_report_mart(fires, lake)
    mart = update_report_mart(fires, lake)
    return spark.table(mart.sql_name).select(*fires.columns).drop("discovery_date")
