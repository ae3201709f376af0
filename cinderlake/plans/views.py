"""Star, snowflake and flat schemas for BI tools, all joined at query time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import ratio
from cinderlake.functions.sql import register_sql_functions
from cinderlake.functions.text import folded, integer
from cinderlake.operators.columns import cast_columns, compute_once
from cinderlake.operators.days import build_date_spine, explode_days
from cinderlake.operators.semantic import (
    aggregate,
    create_temp_view,
    create_star_views,
    with_surrogate_key,
)
from cinderlake.plans.cleansing import has_impossible_date, with_burning_dates
from cinderlake.plans.fires import (
    COUNTY_KEY,
    get_fires_with_burn_dates,
    county_code,
    get_current_fires,
    valid_acres,
)
from cinderlake.schemas import SILVER_KEY
from cinderlake.sources.dataset import load

# Cause and owner keys are low-cardinality and skewed, so their dimensions are joined after aggregating the facts.
QUARTERLY_FIRE_DAYS_SQL = """
    WITH quarters AS (
        SELECT calendar_year, calendar_quarter, cause_key, owner_key,
               count(*) AS fire_days, count(DISTINCT fod_id) AS fires
        FROM fact_fire_day JOIN dim_date USING (date_key)
        GROUP BY calendar_year, calendar_quarter, cause_key, owner_key
    )
    SELECT calendar_year, calendar_quarter, cause, land_owner, fire_days, fires
    FROM quarters JOIN dim_cause USING (cause_key) JOIN dim_owner USING (owner_key)
"""

LINE_FIRE_DAYS_SQL = """
    WITH dated AS (
        SELECT line_id,
               date_from_ordinal(fire_year, discovery_doy) AS start_date,
               date_from_ordinal(fire_year, coalesce(cont_doy, discovery_doy)) AS end_date
        FROM {lines}
    ), listed AS (
        SELECT *, days_between(start_date, end_date) AS days FROM dated
    )
    SELECT line_id, start_date, end_date,
           array_join(CAST(days AS ARRAY<STRING>), ',') AS day_list, size(days) AS day_count
    FROM listed
"""


def build_surrogate_key_map(silver: DataFrame) -> DataFrame:
    """Map each natural key in a silver table to its surrogate ``fire_key`` and row count."""
    key_counts = aggregate(silver, SILVER_KEY, {"row_count": F.count("*")})
    return with_surrogate_key(key_counts, SILVER_KEY, "fire_key").select(
        *SILVER_KEY, "fire_key", "row_count"
    )


def create_fire_day_star(lines: DataFrame) -> None:
    """Create the views ``fact_fire_day``, ``dim_date``, ``dim_cause`` and ``dim_owner``.

    The views are not materialized, so every query rereads the input lines.
    """
    fires = get_fires_with_burn_dates(
        lines, cause=folded("stat_cause_descr"), land_owner=folded("owner_descr")
    )
    fires = fires.fillna("UNKNOWN", ["cause", "land_owner"])
    # Prevent per-view column pruning, so the views share one shuffle instead of scanning and shuffling four times.
    fires = compute_once(fires, {name: F.col(name) for name in fires.columns})
    fact_fire = create_star_views(
        fires, "fire", {"cause": ["cause"], "owner": ["land_owner"]}
    )["fact_fire"]
    date_key = F.unix_date("day").alias("date_key")
    fact_fire_day = explode_days(fact_fire, "start_date", "end_date", "day").select(
        "fod_id", date_key, "cause_key", "owner_key"
    )
    dim_date = build_date_spine(fires, "start_date", "end_date", "day").select(
        date_key,
        "day",
        F.year("day").alias("calendar_year"),
        F.quarter("day").alias("calendar_quarter"),
    )
    create_temp_view(fact_fire_day, "fact_fire_day")
    create_temp_view(dim_date, "dim_date")


def compute_county_rates(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute each county's fires and acres, fire rates by land area and population, and share of state fires."""
    fires = get_current_fires(
        lines, state=folded("state"), fips_code=county_code(), acres=valid_acres()
    )
    totals = aggregate(
        fires, COUNTY_KEY, {"fires": F.count("*"), "acres": F.sum("acres")}
    )
    all_counties = counties.join(totals, COUNTY_KEY, "left").fillna(
        0, ["fires", "acres"]
    )
    return all_counties.select(
        *COUNTY_KEY,
        "county_name",
        "fires",
        "acres",
        ratio(1000 * F.col("fires"), "land_km2").alias("per_1000_km2"),
        ratio(10000 * F.col("fires"), "population").alias("per_10000_people"),
        ratio("fires", F.sum("fires").over(Window.partitionBy("state"))).alias(
            "state_share"
        ),
    )


def flat_fires(lines: DataFrame, units: DataFrame, counties: DataFrame) -> DataFrame:
    """Return one denormalized row per fire with its unit, parent unit and county, each null if unmatched."""
    fires = get_current_fires(
        lines,
        fire_year=integer("fire_year"),
        acres=valid_acres(),
        reported_by=folded("nwcg_reporting_unit_id"),
        state=folded("state"),
        fips_code=county_code(),
    )
    parent_units = units.selectExpr(
        "unit_id AS parent_unit_id", "unit_name AS parent_unit_name"
    )
    return (
        fires.join(
            units.drop("state"), F.col("reported_by") == F.col("unit_id"), "left"
        )
        .join(parent_units, "parent_unit_id", "left")
        .join(counties, COUNTY_KEY, "left")
        .select(
            "fod_id",
            "fire_year",
            "acres",
            "unit_id",
            "unit_name",
            "agency",
            "parent_unit_name",
            "county_name",
        )
    )


def expand_fire_days_in_sql(lines: DataFrame) -> DataFrame:
    """List the fire days of each line using the registered SQL functions, excluding lines with invalid dates."""
    register_sql_functions(lines.sparkSession)
    valid_lines = (
        with_burning_dates(lines)
        .filter(~has_impossible_date())
        .drop("start_date", "end_date")
    )
    typed = cast_columns(
        valid_lines, dict.fromkeys(["fire_year", "discovery_doy", "cont_doy"], "int")
    )
    return lines.sparkSession.sql(LINE_FIRE_DAYS_SQL, lines=typed)


def fire_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable surrogate key for each natural key in the fire archive."""
    return build_surrogate_key_map(load(spark, data_dir, "fire_archive"))


def star_schema_fire_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema in SQL for fire days per quarter, cause and land owner."""
    create_fire_day_star(load(spark, data_dir, "fire_reports"))
    return spark.sql(QUARTERLY_FIRE_DAYS_SQL)


def snowflake_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported fire rates per county, with each county's share of its state's fires."""
    return compute_county_rates(
        load(spark, data_dir, "fire_reports"), load(spark, data_dir, "counties")
    )


def flat_fire_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``flat_fires`` view for BI tools that need a single denormalized table."""
    tables = (
        load(spark, data_dir, name)
        for name in ("fire_reports", "reporting_units", "counties")
    )
    return create_temp_view(flat_fires(*tables), "flat_fires")


def sql_date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fire days of each fire report line, using the SQL date functions available to analysts."""
    return expand_fire_days_in_sql(load(spark, data_dir, "fire_reports"))
