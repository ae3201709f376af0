"""Job dispatch and acceptance checks for the bronze, silver and gold zones.

The jobs share only stored tables, and each has its own checkpoint, so a scheduler can run them
in any order and rerun them safely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.operators.checks import (
    check_grain,
    check_not_null,
    check_report,
    check_row_count,
    check_unique,
)
from cinderlake.operators.lineage import with_source_file
from cinderlake.plans.bronze import bronze_table, ingest
from cinderlake.plans.gold import expand, gold_table
from cinderlake.plans.silver import cleanse, silver_table
from cinderlake.sources.dataset import load, load_stream, create_scratch_lakehouse
from cinderlake.sources.tables import read_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse
from cinderlake.storage.upkeep import read_current
from cinderlake.streaming.sinks import append_stream

JOB_NAMES = ("bronze.fires", "silver.fires", "gold.fire_days")


def run_job(
    spark: SparkSession,
    job_name: str,
    raw: str | None,
    curated: str | Lakehouse,
    **options,
) -> None:
    """Run a job, identified by its target table. Options are passed to ``ingest``, ``cleanse`` or ``expand``."""
    lake = curated if isinstance(curated, Lakehouse) else Lakehouse(curated)
    match job_name:
        case "bronze.fires":
            if raw is None:
                raise ValueError("bronze.fires needs the path of the raw zone")
            ingest(spark, raw, lake, **options)
        case "silver.fires":
            cleanse(spark, lake, **options)
        case "gold.fire_days":
            expand(spark, lake, **options)
        case _:
            raise ValueError(
                f"Unknown job {job_name!r}; choose from {', '.join(JOB_NAMES)}"
            )


def check_zones(
    spark: SparkSession, lake: Lakehouse, delivered: int | DataFrame
) -> DataFrame:
    """Validate the stored tables and return one row per check. ``delivered`` is the source data or its row count."""
    bronze = read_table(spark, bronze_table(lake))
    silver, gold = (
        read_current(spark, get_table(lake)) for get_table in (silver_table, gold_table)
    )
    return check_report(
        {
            "bronze_row_count": check_row_count(bronze, delivered),
            "silver_unique": check_unique(silver),
            "silver_cont_date": check_not_null(silver, ["cont_date"]),
            "gold_grain": check_grain(silver, gold, "fire_date"),
        }
    )


def zone_acceptance_checks(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Build the bronze, silver and gold zones from the fire reports and run the acceptance checks."""
    lake = create_scratch_lakehouse(spark, grain)
    raw_reports = with_source_file(
        load_stream(spark, data_dir, "fire_reports"), "file_source"
    )
    append_stream(
        raw_reports.withColumn(
            "extraction_date", F.col("extraction_date").cast("string")
        ),
        bronze_table(lake),
    )
    cleanse(spark, lake, upkeep=False)
    expand(spark, lake, upkeep=False)
    return check_zones(spark, lake, load(spark, data_dir, "fire_reports"))
