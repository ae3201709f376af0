"""Shared report helpers for selecting the current version of each fire and parsing its fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName
from cinderlake.functions.geo import has_valid_coordinates
from cinderlake.functions.text import folded, parse_non_negative, number
from cinderlake.operators.columns import cast_columns, project
from cinderlake.plans.cleansing import (
    DELIVERY_ORDER,
    get_latest_per_fire,
    with_burning_dates,
)

COUNTY_KEY = ["state", "fips_code"]


def get_current_fires(lines: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Return ``fod_id`` and the given columns from the latest line for each fire ID.

    Columns are projected before deduplication to avoid shuffling unused data.
    """
    dedupe_cols = {name: name for name in ("fod_id", *DELIVERY_ORDER)}
    return get_latest_per_fire(project(lines, {**dedupe_cols, **columns})).select(
        "fod_id", *columns
    )


def get_fires_with_burn_dates(lines: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Return the rows of ``get_current_fires`` that have a valid ``start_date`` to ``end_date`` range."""
    fires = get_current_fires(
        with_burning_dates(lines),
        start_date="start_date",
        end_date="end_date",
        **columns
    )
    return fires.filter("start_date <= end_date")


def with_valid_coordinates(lines: DataFrame) -> DataFrame:
    """Cast ``latitude`` and ``longitude`` to double, setting both to null unless the pair is valid."""
    typed_df = cast_columns(lines, {"latitude": "double", "longitude": "double"})
    is_valid = has_valid_coordinates()
    return typed_df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("latitude", "longitude")}
    )


def valid_acres() -> Column:
    """Return the fire size in acres, or null if it is unparseable or negative."""
    return parse_non_negative("fire_size")


def days_to_contain() -> Column:
    """Return the days between the Julian discovery and containment dates, or null if negative."""
    days = number("cont_date") - number("discovery_date")
    return F.when(days >= 0, days)


def county_code() -> Column:
    """Return the county FIPS code, restoring leading zeros stripped by spreadsheets."""
    code = folded("fips_code")
    return F.when(F.length(code) < 3, F.lpad(code, 3, "0")).otherwise(code)
