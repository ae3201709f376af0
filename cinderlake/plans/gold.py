"""Gold job: explode each silver row to the finest grain, one row per burn day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.operators.days import explode_days
from cinderlake.operators.semantic import aggregate, union_tables
from cinderlake.plans.silver import silver_table
from cinderlake.schemas import GOLD_SCHEMA
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.replay import replay_as_stream, replay
from cinderlake.sources.tables import read_table_stream
from cinderlake.storage.layout import Lakehouse, Table
from cinderlake.storage.scratch import materialize
from cinderlake.storage.upkeep import read_current, run_maintenance
from cinderlake.streaming.sinks import append_stream


def gold_table(lake: Lakehouse) -> Table:
    """Return the gold table, which has one row per silver row and burn day."""
    return lake.table("gold", "fire_days", GOLD_SCHEMA)


def read_gold(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Read each gold row exactly once for reporting, using compacted files where available."""
    return read_current(spark, gold_table(lake))


def fire_days(silver: DataFrame) -> DataFrame:
    """Explode silver rows into daily gold rows. A reversed date range yields one row with a null date."""
    days = explode_days(silver, "discovery_date", "cont_date", "fire_date")
    return days.withColumnRenamed("fod_id", "fire_id").select(*GOLD_SCHEMA)


def expand(
    spark: SparkSession,
    lake: Lakehouse,
    upkeep: bool = True,
    max_files_per_batch: int | None = None,
) -> None:
    """Explode the silver rows added since the last run into burn days and append them to gold."""
    load_gold(
        read_table_stream(spark, silver_table(lake), max_files_per_batch), lake, upkeep
    )


def load_gold(silver: DataFrame, lake: Lakehouse, upkeep: bool = True) -> None:
    """Stream all available silver rows into gold, then optionally compact it and check for expired files."""
    append_stream(fire_days(silver), gold_table(lake))
    if upkeep:
        run_maintenance(silver.sparkSession, gold_table(lake))


def gold_expand_fire_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after backfilling the archive in two runs, followed by a third run with no new data."""
    lake = create_scratch_lakehouse(spark)
    for silver in replay(
        load(spark, data_dir, "fire_archive"), F.col("discovery_date")
    ):
        load_gold(silver, lake)
    load_gold(silver, lake, upkeep=False)
    return read_gold(spark, lake)


def reports_across_compaction(
    spark: SparkSession, data_dir: str, num_loads: int = 4
) -> DataFrame:
    """Snapshot a daily gold report between each load and its compaction, and again after the final compaction."""
    lake = create_scratch_lakehouse(spark)
    history = load(spark, data_dir, "fire_archive")
    snapshots = []

    def capture_snapshot() -> None:
        measures = {"gold_rows": F.count("*"), "fire_ids": F.count_distinct("fire_id")}
        report = aggregate(read_gold(spark, lake), ["fire_date"], measures)
        snapshots.append(
            materialize(
                report.select(F.lit(len(snapshots) + 1).alias("reading_no"), "*")
            )
        )

    for silver in replay_as_stream(
        [
            history.filter(F.dayofmonth("cont_date") % num_loads == i)
            for i in range(num_loads)
        ]
    ):
        load_gold(silver, lake, upkeep=False)
        capture_snapshot()
        run_maintenance(spark, gold_table(lake))
    capture_snapshot()
    return union_tables(*snapshots)
