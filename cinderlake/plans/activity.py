"""Fire activity over time: daily series, seasons, streaks and outbreaks.

The silver history may contain several rows per fire with overlapping dates, so these reports count
distinct ids. Rows are pre-aggregated to at most one per cell and day before any window function
runs, so window partition size is bounded by the number of days rather than the number of fires.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.geo import has_valid_coordinates, grid_cell
from cinderlake.operators.days import build_date_spine, covered_days
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.semantic import (
    sum_by_key,
    aggregate,
    create_temp_view,
    with_window_aggregates,
)
from cinderlake.plans.cleansing import cleanse_lines, deduplicate_by_silver_key
from cinderlake.plans.gold import fire_days
from cinderlake.schemas import SILVER_KEY
from cinderlake.sources.dataset import load

CELL_KEY = ("cell_lat", "cell_lon")
BURNING_INTERVAL = ("discovery_date", "cont_date")
DISCOVERY_INTERVAL = ("discovery_date", "discovery_date")
BASELINE_DAYS = 28
OUTBREAK_MIN_FIRES = 3
OUTBREAK_DEVIATIONS = 3


def filter_valid_intervals(silver: DataFrame) -> DataFrame:
    """Keep rows whose discovery date is on or before their containment date."""
    return silver.filter("discovery_date <= cont_date")


def assign_grid_cells(silver: DataFrame, cell_degrees: float) -> DataFrame:
    """Keep rows with valid coordinates and add their grid cell."""
    return silver.filter(has_valid_coordinates()).withColumns(grid_cell(cell_degrees))


def daily_activity(gold: DataFrame) -> DataFrame:
    """Count gold rows and distinct active fires per day."""
    measures = {"fire_rows": F.count("*"), "active_fires": F.count_distinct("fire_id")}
    return aggregate(gold.filter("fire_date IS NOT NULL"), ["fire_date"], measures)


def map_activity(silver: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Count active and newly discovered fires per day and grid cell."""
    fires = assign_grid_cells(filter_valid_intervals(silver), cell_degrees)
    active_days = covered_days(
        fires,
        [*CELL_KEY, "fod_id"],
        {"burning": BURNING_INTERVAL, "is_new": DISCOVERY_INTERVAL},
        "fire_date",
    )
    return aggregate(
        active_days,
        ["fire_date", *CELL_KEY],
        {"active_fires": F.count("*"), "new_fires": F.count_if("is_new")},
    )


def rolling_weekly_activity(silver: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day fire activity for every day, including days with no fires."""
    fires = filter_valid_intervals(silver)
    # A fire stays in the trailing seven-day window until six days after containment.
    intervals = {
        "burning": BURNING_INTERVAL,
        "in_week": ("discovery_date", F.date_add("cont_date", 6)),
    }
    daily_counts = aggregate(
        covered_days(fires, ["fod_id"], intervals, "day"),
        ["day"],
        {"active_fires": F.count_if("burning"), "week_fires": F.count("*")},
    )
    contributions = daily_counts.withColumn(
        "later", F.expr("explode(sequence(0, 6))")
    ).selectExpr(
        "date_add(day, later) AS fire_date",
        "if(later = 0, active_fires, 0) AS active_fires",
        "active_fires AS week_sum",
        "if(later = 0, week_fires, 0) AS week_fires",
    )
    date_spine = build_date_spine(fires, *BURNING_INTERVAL, "fire_date").withColumn(
        "in_series", F.lit(1)
    )
    series = sum_by_key(["fire_date"], contributions, date_spine).filter(
        "in_series = 1"
    )
    return series.selectExpr(
        "fire_date", "active_fires", "week_sum / 7 AS week_mean", "week_fires"
    )


def burning_on_peak_day(silver: DataFrame) -> DataFrame:
    """Return the distinct rows active on the day with the most fires, breaking ties by earliest day."""
    daily_counts = (
        covered_days(silver, ["fod_id"], {"burning": BURNING_INTERVAL}, "day")
        .groupBy("day")
        .count()
    )
    peak_day = (
        daily_counts.orderBy(F.desc("count"), "day").limit(1).select("day").scalar()
    )
    active_fires = silver.withColumn("fire_date", peak_day).filter(
        "discovery_date <= fire_date AND fire_date <= cont_date"
    )
    return active_fires.selectExpr(
        "fod_id",
        *SILVER_KEY,
        "fire_date",
        "datediff(fire_date, discovery_date) + 1 AS day_number",
        "datediff(cont_date, fire_date) AS days_left",
    ).distinct()


def compute_season_bounds(silver: DataFrame, cell_degrees: float = 4) -> DataFrame:
    """Find the dates when cumulative fire days reach 10%, 50% and 90% of the total, per grid cell and year."""
    active_days = covered_days(
        assign_grid_cells(silver, cell_degrees),
        [*CELL_KEY, "fod_id"],
        {"burning": BURNING_INTERVAL},
        "day",
    )
    daily_counts = aggregate(
        active_days, [*CELL_KEY, "day"], {"fires": F.count("*")}
    ).withColumn("calendar_year", F.year("day"))
    season_keys = [*CELL_KEY, "calendar_year"]
    running_totals = with_window_aggregates(
        daily_counts, season_keys, "day", {"so_far": F.sum("fires")}
    )
    running_totals = running_totals.withColumn(
        "whole_year", F.sum("fires").over(Window.partitionBy(*season_keys))
    )
    percentile_dates = {
        name: F.expr(f"min(if(100 * so_far >= {percent} * whole_year, day, NULL))")
        for name, percent in {
            "season_start": 10,
            "season_middle": 50,
            "season_end": 90,
        }.items()
    }
    bounds = aggregate(
        running_totals, season_keys, {"fire_days": F.sum("fires"), **percentile_dates}
    )
    return bounds.withColumn(
        "season_days", F.datediff("season_end", "season_start") + 1
    )


def find_streaks(silver: DataFrame, cell_degrees: float = 1) -> DataFrame:
    """Find maximal runs of consecutive active days per grid cell (gaps and islands), without exploding intervals."""
    fires = assign_grid_cells(filter_valid_intervals(silver), cell_degrees)
    start_keys = [*CELL_KEY, "discovery_date"]
    intervals = aggregate(fires, start_keys, {"until": F.max("cont_date")})
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("discovery_date")
    previous_max_end = F.max("until").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_streak_start = F.coalesce(
        F.datediff("discovery_date", previous_max_end) > 1, F.lit(True)
    )
    streaks = (
        intervals.withColumn("opens", F.when(is_streak_start, F.col("discovery_date")))
        .withColumn("first_day", F.max("opens").over(cell_window))
        .withColumn(
            "last_day", F.max("until").over(Window.partitionBy(*CELL_KEY, "first_day"))
        )
        .withColumn("day_count", F.datediff("last_day", "first_day") + 1)
    )
    streak_fires = null_safe_join(
        fires.select(*start_keys, "fod_id"), streaks, start_keys
    )
    return aggregate(
        streak_fires,
        [*CELL_KEY, "first_day", "last_day", "day_count"],
        {"fires": F.count_distinct("fod_id")},
    )


def detect_outbreaks(silver: DataFrame, cell_degrees: float = 4) -> DataFrame:
    """Find days when a grid cell's new fire count is far above its baseline from the preceding four weeks."""
    daily_counts = aggregate(
        assign_grid_cells(silver, cell_degrees),
        [*CELL_KEY, "discovery_date"],
        {"new_fires": F.count_distinct("fod_id")},
    )
    # Use decimals to keep the comparison exact and avoid overflow when squaring large counts.
    new_fires = F.col("new_fires").cast("decimal(15, 0)")
    sums = {"fires": F.sum(new_fires), "squares": F.sum(new_fires * new_fires)}
    baseline = with_window_aggregates(
        daily_counts,
        CELL_KEY,
        F.unix_date("discovery_date"),
        sums,
        frame=(-BASELINE_DAYS, -1),
    )
    sum_fires, sum_squares = (F.coalesce(name, F.lit(0)) for name in sums)
    # The excess over the mean is scaled by BASELINE_DAYS, and the variance by BASELINE_DAYS squared.
    scaled_excess = BASELINE_DAYS * new_fires - sum_fires
    scaled_variance = BASELINE_DAYS * sum_squares - sum_fires * sum_fires
    is_outlier = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > OUTBREAK_DEVIATIONS**2 * scaled_variance
    )
    return baseline.filter((new_fires >= OUTBREAK_MIN_FIRES) & is_outlier).select(
        *daily_counts.columns,
        (sum_fires.cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_sd"),
    )


def find_reburns(silver: DataFrame, cell_degrees: float = 1 / 64) -> DataFrame:
    """Find small grid cells with fires discovered on multiple dates, and the gaps between those dates."""
    # Each cell's date set is bounded by the number of days, and needs one shuffle where a window needs two.
    cells = aggregate(
        assign_grid_cells(silver, cell_degrees),
        CELL_KEY,
        {"days": F.sort_array(F.collect_set("discovery_date"))},
    )
    gaps = F.expr(
        "transform(slice(days, 2, size(days)), (day, before) -> datediff(day, days[before]))"
    )
    reburn_cells = cells.filter("size(days) > 1").withColumn("gaps", gaps)
    return reburn_cells.selectExpr(
        *CELL_KEY,
        "CAST(size(days) AS BIGINT) AS start_days",
        "array_min(days) AS first_date",
        "array_max(days) AS last_date",
        "array_min(gaps) AS shortest_gap",
        "array_max(gaps) AS longest_gap",
    )


def active_fires_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active fires per day from the raw fire reports in a single batch."""
    return daily_activity(
        fire_days(
            deduplicate_by_silver_key(
                cleanse_lines(load(spark, data_dir, "fire_reports"))
            )
        )
    )


def fire_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``fire_map`` view over the fire archive, which backs a map with a date slider."""
    return create_temp_view(
        map_activity(load(spark, data_dir, "fire_archive")), "fire_map"
    )


def active_fires_moving_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily series with rolling seven-day measures from the fire archive."""
    return rolling_weekly_activity(load(spark, data_dir, "fire_archive"))


def fires_burning_on_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fire that was active on the fire archive's peak day."""
    return burning_on_peak_day(load(spark, data_dir, "fire_archive"))


def fire_season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fire season's start, midpoint and end for each region and year in the fire archive."""
    return compute_season_bounds(load(spark, data_dir, "fire_archive"))


def burning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive active days for each one-degree cell in the fire archive."""
    return find_streaks(load(spark, data_dir, "fire_archive"))


def outbreak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional outbreaks of new fires in the fire archive."""
    return detect_outbreaks(load(spark, data_dir, "fire_archive"))


def reburn_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with recurring fires in the fire archive, and their recurrence intervals."""
    return find_reburns(load(spark, data_dir, "fire_archive"))
