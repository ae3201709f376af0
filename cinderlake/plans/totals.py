"""Totals, rankings and distributions over the current version of every reported fire."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import ceil_div, floor_div, ratio, total
from cinderlake.functions.text import folded, integer
from cinderlake.operators.days import explode_days
from cinderlake.operators.dedupe import top_per_key
from cinderlake.operators.graphs import find_ancestors
from cinderlake.operators.ranks import interpolated_percentile, rank_values
from cinderlake.operators.semantic import aggregate, with_window_aggregates
from cinderlake.plans.cleansing import with_burning_dates
from cinderlake.plans.fires import (
    get_fires_with_burn_dates,
    get_current_fires,
    days_to_contain,
    valid_acres,
)
from cinderlake.sources.dataset import load

SIZE_CLASSES = "ABCDEFG"


def build_totals_cube(lines: DataFrame) -> DataFrame:
    """Cube fire counts and acres by year, state and cause. ``rolled_up`` distinguishes subtotals from null values."""
    dimensions = {
        "fire_year": integer("fire_year"),
        "state": folded("state"),
        "cause_code": integer("stat_cause_code"),
    }
    fires = get_current_fires(lines, acres=valid_acres(), **dimensions)
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_totals = aggregate(
        fires,
        dimensions,
        {"fires": F.count("*"), "acres": total("acres"), "largest": F.max("acres")},
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("fires").alias("fires"),
        F.sum("acres").alias("acres"),
        F.max("largest").alias("largest_acres"),
    )
    return cube.select("rolled_up", *dimensions, "fires", "acres", "largest_acres")


def get_largest_per_state(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest fires per state and year."""
    fires = get_current_fires(
        lines,
        state=folded("state"),
        fire_year=integer("fire_year"),
        fire_name="fire_name",
        acres=valid_acres(),
    )
    valid_fires = fires.dropna(subset=["state", "fire_year", "acres"])
    largest = top_per_key(
        valid_fires,
        ["state", "fire_year"],
        [F.desc("acres"), "fod_id"],
        count,
        "size_rank",
    )
    return largest.select(
        "state", "fire_year", "size_rank", "fod_id", "fire_name", "acres"
    )


def compute_containment_stats(lines: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of days to containment per cause."""
    fires = get_current_fires(
        lines, cause_code=integer("stat_cause_code"), days=days_to_contain()
    )
    return aggregate(
        rank_values(fires, ["cause_code"], "days"),
        ["cause_code"],
        {
            "fires": F.sum("copies"),
            "timed_fires": F.max("known"),
            "mean_days": ratio(F.sum(F.col("days") * F.col("copies")), F.max("known")),
            **{
                f"p{percent}_days": interpolated_percentile("days", percent / 100)
                for percent in (50, 90, 99)
            },
        },
    )


def pivot_by_size_class(lines: DataFrame) -> DataFrame:
    """Count fires per land owner and year, with one column per reported size class."""
    fires = get_current_fires(
        lines,
        land_owner=folded("owner_descr"),
        fire_year=integer("fire_year"),
        size_class=folded("fire_size_class"),
    )
    class_counts = {
        f"class_{letter.lower()}": F.count_if(F.col("size_class") == letter)
        for letter in SIZE_CLASSES
    }
    other_count = F.count("*") - F.count_if(F.col("size_class").isin(*SIZE_CLASSES))
    return aggregate(
        fires, ["land_owner", "fire_year"], {**class_counts, "class_other": other_count}
    )


def compute_year_over_year(lines: DataFrame) -> DataFrame:
    """Count fires per state and month, with year-to-date totals and a year-over-year comparison."""
    month = F.trunc("start_date", "month")
    fires = get_current_fires(
        with_burning_dates(lines), state=folded("state"), discovery_month=month
    )
    monthly = aggregate(
        fires.dropna(), ["state", "discovery_month"], {"fires": F.count("*")}
    )
    year = F.year("discovery_month")
    month_index = 12 * year + F.month("discovery_month")
    monthly = with_window_aggregates(
        monthly,
        ["state"],
        month_index,
        {"fires_year_before": F.sum("fires")},
        frame=(-12, -12),
    )
    monthly = with_window_aggregates(
        monthly, ["state", year], month_index, {"year_to_date": F.sum("fires")}
    )
    return monthly.fillna(0, ["fires_year_before"]).select(
        "state",
        "discovery_month",
        "fires",
        "year_to_date",
        "fires_year_before",
        ratio("fires", "fires_year_before").alias("ratio"),
    )


def compute_peak_loads(lines: DataFrame) -> DataFrame:
    """Compute each reporting unit's peak daily count of active fires and its number of days with an active fire."""
    fires = get_fires_with_burn_dates(lines, unit_id=folded("nwcg_reporting_unit_id"))
    daily = aggregate(
        explode_days(fires, "start_date", "end_date", "day"),
        ["unit_id", "day"],
        {
            "burning": F.count("*"),
            "started": F.count_if(F.col("day") == F.col("start_date")),
        },
    )
    return aggregate(
        daily,
        ["unit_id"],
        {
            "fires": F.sum("started"),
            "peak_fires": F.max("burning"),
            "peak_date": F.min_by("day", F.struct(-F.col("burning"), "day")),
            "busy_days": F.count("*"),
        },
    )


def compute_area_concentration(lines: DataFrame) -> DataFrame:
    """Bucket fires into 100 percentile bands, largest first, with the cumulative share of burned area.

    To avoid sorting individual fires, those of equal size form one rank range, which is split at band boundaries.
    """
    ranked_sizes = rank_values(
        get_current_fires(lines, acres=valid_acres()).dropna(), [], "acres"
    )
    fire_count = F.col("known")
    band = F.col("percent_band")
    # In descending size order, each size covers the ranks in (`larger_count`, `last_rank`].
    last_rank = fire_count - F.col("before")
    larger_count = last_rank - F.col("copies")
    overlapping_bands = F.sequence(
        ceil_div(100 * (larger_count + 1), fire_count),
        ceil_div(100 * last_rank, fire_count),
    ).cast("array<int>")
    fires_in_band = F.least(last_rank, floor_div(band * fire_count, 100)) - F.greatest(
        larger_count, floor_div((band - 1) * fire_count, 100)
    )
    sizes_by_band = (
        ranked_sizes.withColumn("percent_band", F.explode(overlapping_bands))
        .withColumn("fires", fires_in_band)
        .filter("fires > 0")
    )
    band_totals = aggregate(
        sizes_by_band,
        ["percent_band"],
        {
            "fires": F.sum("fires"),
            "acres": F.sum(F.col("fires") * F.col("acres")),
            "smallest_acres": F.min("acres"),
        },
    )
    # An unpartitioned window is safe here because there are at most 100 bands.
    running_window = Window.orderBy("percent_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return band_totals.withColumn(
        "cumulative_share",
        ratio(F.sum("acres").over(running_window), F.sum("acres").over(full_window)),
    )


def aggregate_complexes(lines: DataFrame) -> DataFrame:
    """Aggregate complexes (fires managed together) by normalized name and year."""
    fires = get_current_fires(
        lines,
        complex_name=F.regexp_replace(folded("complex_name"), " +", " "),
        fire_year=integer("fire_year"),
        state=folded("state"),
        acres=valid_acres(),
    )
    return aggregate(
        fires.filter("complex_name IS NOT NULL"),
        ["complex_name", "fire_year"],
        {
            "fires": F.count("*"),
            "acres": total("acres"),
            "states": F.array_join(F.sort_array(F.collect_set("state")), ","),
            "largest_fod_id": F.min_by(
                "fod_id", F.struct(F.isnull("acres"), -F.col("acres"), "fod_id")
            ),
        },
    )


def roll_up_units(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's own fire count, plus totals that include all of its descendants."""
    fires = get_current_fires(
        lines, node=folded("nwcg_reporting_unit_id"), acres=valid_acres()
    )
    unit_totals = aggregate(
        fires, ["node"], {"fires": F.count("*"), "acres": F.sum("acres")}
    )
    ancestors = find_ancestors(
        units.selectExpr("unit_id AS node", "parent_unit_id AS parent")
    )
    return aggregate(
        ancestors.withColumnRenamed("ancestor", "unit_id").join(
            unit_totals, "node", "left"
        ),
        ["unit_id"],
        {
            "covered_units": F.count("*"),
            "own_fires": total(
                F.when(F.col("node") == F.col("unit_id"), F.col("fires"))
            ),
            "total_fires": total("fires"),
            "total_acres": total("acres"),
        },
    )


def fire_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals of the reported fires by year, state and cause."""
    return build_totals_cube(load(spark, data_dir, "fire_reports"))


def largest_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest reported fires per state and year."""
    return get_largest_per_state(load(spark, data_dir, "fire_reports"))


def containment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return containment time statistics for the reported fires, by cause."""
    return compute_containment_stats(load(spark, data_dir, "fire_reports"))


def size_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported fire counts per land owner and year, pivoted by size class."""
    return pivot_by_size_class(load(spark, data_dir, "fire_reports"))


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly reported fire counts with the previous year."""
    return compute_year_over_year(load(spark, data_dir, "fire_reports"))


def unit_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's peak number of concurrent reported fires, for staffing."""
    return compute_peak_loads(load(spark, data_dir, "fire_reports"))


def burned_area_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reported burned area that the largest fires account for."""
    return compute_area_concentration(load(spark, data_dir, "fire_reports"))


def complex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each complex in the fire reports."""
    return aggregate_complexes(load(spark, data_dir, "fire_reports"))


def unit_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reported fire counts and acres through the unit hierarchy."""
    return roll_up_units(
        load(spark, data_dir, "fire_reports"), load(spark, data_dir, "reporting_units")
    )
