"""Readers for delimited files in a raw zone laid out as ``<root>/<yyyy-MM-dd>/in/<file>``."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from cinderlake.schemas import to_ddl
from cinderlake.sources.tables import file_stream_options


def read_delimited_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    sep: str = "\t",
    escape: str = '"',
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from unprocessed files, skipping their headers.

    Fields map to columns by position: short rows are padded with null, extra fields are dropped and
    empty ones are null. Quotes inside a quoted field are escaped with ``escape``, by default another quote.
    """
    reader = spark.readStream.schema(to_ddl(columns)).options(
        **file_stream_options(max_files_per_batch)
    )
    return reader.csv(path, sep=sep, header=True, escape=escape)


def read_recent_days(
    spark: SparkSession,
    root: str,
    columns: Mapping[str, str],
    previous_days: int | None = None,
    as_of: date | None = None,
    **options,
) -> DataFrame:
    """Stream the delimited files matched by ``build_date_glob``, without listing files for other dates."""
    return read_delimited_stream(
        spark, build_date_glob(root, previous_days, as_of), columns, **options
    )


def build_date_glob(
    root: str, previous_days: int | None = None, as_of: date | None = None
) -> str:
    """Build a glob for ``as_of`` (default: today in UTC) and the ``previous_days`` before it (default: all dates)."""
    if previous_days is None:
        return f"{root}/*/in"
    if previous_days < 0:
        raise ValueError("previous_days cannot be negative")
    as_of = as_of or datetime.now(timezone.utc).date()
    days = (as_of - timedelta(days=offset) for offset in range(previous_days, -1, -1))
    return f"{root}/{{{','.join(day.isoformat() for day in days)}}}/in"
