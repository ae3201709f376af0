"""Cleansing rules that convert source lines to silver rows, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.dates import try_date_from_ordinal
from cinderlake.functions.text import fill_blank, integer, is_blank
from cinderlake.operators.columns import (
    cast_columns,
    compute_once,
    project,
    drop_null_or_empty,
)
from cinderlake.operators.dedupe import dedupe, latest
from cinderlake.schemas import SILVER_KEY, SOURCE_FIELDS

# Order matters: the first missing field determines the rejection reason.
REQUIRED_FIELDS = ("fod_id", "fire_year", "latitude", "longitude", "discovery_doy")
USED_FIELDS = (*REQUIRED_FIELDS, "cont_doy")

# Deduplication keeps the earliest delivered line per silver key; the ID is a deterministic tiebreaker.
FIRST_DELIVERED = ("extraction_date", "fod_id")
DELIVERY_ORDER = ("extraction_date", "line_id")


def lineage_columns(lines: DataFrame) -> Sequence[str]:
    """Return the lineage column names: all columns except the source fields."""
    return [name for name in lines.columns if name not in SOURCE_FIELDS]


def with_burning_dates(lines: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date`` from the day-of-year fields, using null for invalid dates.

    Both dates use ``fire_year``, so a fire that spans a year boundary ends before it starts.
    A missing containment day defaults to the discovery day.
    """
    typed_df = lines.withColumns(
        {
            "_year": integer("fire_year"),
            "_start": integer("discovery_doy"),
            "_end": integer(fill_blank("cont_doy", "discovery_doy")),
        }
    )
    dates = {
        "start_date": try_date_from_ordinal("_year", "_start"),
        "end_date": try_date_from_ordinal("_year", "_end"),
    }
    return compute_once(typed_df, dates).drop("_year", "_start", "_end")


def has_impossible_date() -> Column:
    """Return a predicate that is true when either date added by ``with_burning_dates`` is null."""
    return F.isnull("start_date") | F.isnull("end_date")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that have all required fields into silver and lineage columns, plus ``fault`` for invalid dates.

    The ``fault`` struct holds the raw line and the ``reason``, so one pass feeds both silver and quarantine.
    """
    fault = F.when(
        has_impossible_date(),
        F.struct(*lines.columns, _date_error_reason().alias("reason")),
    )
    flagged_df = with_burning_dates(
        drop_null_or_empty(lines, REQUIRED_FIELDS)
    ).withColumn("fault", fault)
    typed_df = cast_columns(flagged_df, {"latitude": "double", "longitude": "double"})
    passthrough_cols = {
        name: name
        for name in (
            "latitude",
            "longitude",
            "fod_id",
            *lineage_columns(lines),
            "fault",
        )
    }
    return project(
        typed_df,
        {"discovery_date": "start_date", "cont_date": "end_date", **passthrough_cols},
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_lines`` to rows with valid dates and drop ``fault``."""
    return parsed_df.drop("fault").filter(
        "discovery_date IS NOT NULL AND cont_date IS NOT NULL"
    )


def cleanse_lines(lines: DataFrame) -> DataFrame:
    """Return silver and lineage columns for lines with all required fields and valid dates.

    Unparseable coordinates become null. Reversed dates and out-of-range coordinates are retained.
    """
    return filter_valid_rows(parse_lines(lines))


def refused_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``cleanse_lines`` rejects, with the first failed check as ``reason``."""
    reason = F.coalesce(
        *(F.when(is_blank(name), f"missing_{name}") for name in REQUIRED_FIELDS),
        _date_error_reason(),
    )
    rejected_df = (
        with_burning_dates(lines)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    return rejected_df.drop("start_date", "end_date")


def fatal_lines(lines: DataFrame) -> DataFrame:
    """Return lines that have all required fields but are rejected for an invalid date."""
    return refused_lines(drop_null_or_empty(lines, REQUIRED_FIELDS))


def deduplicate_by_silver_key(cleansed_df: DataFrame) -> DataFrame:
    """Keep the earliest delivered line for each silver key (dates and coordinates)."""
    return dedupe(cleansed_df, SILVER_KEY, FIRST_DELIVERED)


def get_latest_per_fire(lines: DataFrame) -> DataFrame:
    """Return the latest delivered line for each fire ID, so corrections supersede earlier versions."""
    return latest(drop_null_or_empty(lines, ["fod_id"]), ["fod_id"], DELIVERY_ORDER)


def _date_error_reason() -> Column:
    return F.when(F.isnull("start_date"), "bad_discovery_date").when(
        F.isnull("end_date"), "bad_cont_date"
    )
