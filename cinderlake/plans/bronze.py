"""Bronze job: ingest raw files exactly once as string columns with lineage metadata."""

from datetime import date

from pyspark.sql import SparkSession

from cinderlake.operators.lineage import with_path_part, with_source_file
from cinderlake.schemas import BRONZE_SCHEMA, RAW_SCHEMA
from cinderlake.sources.delimited import read_recent_days
from cinderlake.storage.layout import Lakehouse, Table
from cinderlake.streaming.sinks import append_stream


def bronze_table(lake: Lakehouse) -> Table:
    """Return the bronze table: one row per source line, including duplicates, partitioned by extraction date."""
    return lake.table("bronze", "fires", BRONZE_SCHEMA, partition_by="extraction_date")


def ingest(
    spark: SparkSession,
    raw: str,
    lake: Lakehouse,
    previous_days: int | None = None,
    as_of: date | None = None,
    escape: str = '"',
    max_files_per_batch: int | None = None,
) -> None:
    """Incrementally load new files under ``<raw>/fires/<day>/in`` into bronze.

    If ``previous_days`` is set, only folders in that lookback window, ending at ``as_of``, are
    listed. This keeps a scheduled run's cost constant as the raw zone grows. No shuffle is needed.
    """
    lines = read_recent_days(
        spark,
        f"{raw}/fires",
        RAW_SCHEMA,
        previous_days,
        as_of,
        escape=escape,
        max_files_per_batch=max_files_per_batch,
    )
    bronze_df = with_path_part(
        with_source_file(lines, "file_source"), "extraction_date", 2, path="file_source"
    )
    append_stream(bronze_df, bronze_table(lake))
