"""Approximate queries using bounded-size sketches and samples, for reports that trade accuracy for speed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.text import blank_to_null, folded
from cinderlake.operators.dedupe import top_per_key
from cinderlake.operators.semantic import aggregate
from cinderlake.plans.activity import CELL_KEY, assign_grid_cells
from cinderlake.plans.fires import get_current_fires, valid_acres
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.tables import read_table
from cinderlake.storage.catalog import register_table
from cinderlake.storage.layout import Lakehouse, Table
from cinderlake.storage.writes import append

# 2 ** 14 HyperLogLog registers use at most 16 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# This many counters keeps the error in a value's count below 0.2% of all lines.
FREQUENCY_COUNTERS = 2000
# Pre-aggregate frequency sketches into this many groups, so no task receives one per input split.
MERGE_GROUPS = 64
MONITORED_FIELDS = ("nwcg_reporting_unit_id", "fire_name", "state")


def store_id_sketches(lines: DataFrame, lake: Lakehouse) -> Table:
    """Append one HLL sketch of fire IDs per delivery. Reprocessing a delivery does not change the estimates."""
    table = lake.table(
        "gold", "delivery_id_sketches", {"extraction_date": "date", "sketch": "binary"}
    )
    delivery_date = F.col("extraction_date").cast("date").alias("extraction_date")
    append(
        aggregate(
            lines,
            [delivery_date],
            {"sketch": F.hll_sketch_agg(blank_to_null("fod_id"), SKETCH_PRECISION)},
        ),
        table,
    )
    register_table(lines.sparkSession, table)
    return table


def estimate_distinct_fires(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct fire counts using only the stored sketches."""
    deliveries = aggregate(
        sketches, ["extraction_date"], {"sketch": F.hll_union_agg("sketch")}
    )
    # An unpartitioned window is safe because there is only one small sketch per day.
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy("extraction_date")
    )
    return deliveries.select(
        "extraction_date",
        F.hll_sketch_estimate("sketch").alias("fires_in_delivery"),
        F.hll_sketch_estimate(cumulative_sketch).alias("fires_to_date"),
    )


def estimate_size_quantiles(lines: DataFrame) -> DataFrame:
    """Count the fires with a known size in each state and estimate their p50, p90 and p99 acreage."""
    fires = get_current_fires(lines, state=folded("state"), acres=valid_acres()).filter(
        "acres IS NOT NULL"
    )
    quantiles = F.percentile_approx("acres", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    estimates = {
        "p50_acres": quantiles[0],
        "p90_acres": quantiles[1],
        "p99_acres": quantiles[2],
    }
    return aggregate(fires, ["state"], {"fires": F.count("*"), **estimates})


def find_frequent_values(
    lines: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Find all non-blank values that occur in at least 1% of lines, and none below 0.5%, in a single scan.

    Only sketches are shuffled, regardless of field cardinality.
    """
    partial_sketches = aggregate(
        lines.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS),
        ["_group"],
        {
            "_lines": F.count("*"),
            **{
                name: F.expr(
                    f"approx_top_k_accumulate(coalesce({name}, ''), {FREQUENCY_COUNTERS})"
                )
                for name in fields
            },
        },
    )
    # At most 200 values can each occur in 0.5% of the lines.
    top_k_exprs = {
        name: F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {FREQUENCY_COUNTERS}), 200)"
        )
        for name in fields
    }
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged_df = aggregate(
        partial_sketches, [F.lit(True)], {"_lines": F.sum("_lines"), **top_k_exprs}
    )
    value_counts = merged_df.unpivot(
        "_lines", list(fields), "field_name", "leaders"
    ).select("*", F.inline("leaders"))
    # Use the midpoint of 0.5% and 1% so that sketch error cannot violate either bound.
    frequent_df = value_counts.filter("item != '' AND count >= 0.0075 * _lines")
    return frequent_df.selectExpr(
        "field_name", "item AS field_value", "count AS estimated_lines"
    )


def sample_stratified_points(silver: DataFrame, max_per_stratum: int = 5) -> DataFrame:
    """Sample up to ``max_per_stratum`` points per year and one-degree grid cell, with sampling weights.

    Points are selected in hash order, so the sample is deterministic.
    """
    point_cols = ["fod_id", "discovery_date", "latitude", "longitude"]
    stratum_cols = ["discovery_year", *CELL_KEY]
    points = assign_grid_cells(silver.select(*point_cols).distinct(), 1).withColumn(
        "discovery_year", F.year("discovery_date")
    )
    sampled_df = top_per_key(
        points,
        stratum_cols,
        [F.xxhash64(*point_cols), *point_cols],
        max_per_stratum,
        "slot",
    )
    weights = aggregate(
        points,
        stratum_cols,
        {"weight": F.count("*") / F.least(F.count("*"), F.lit(max_per_stratum))},
    )
    return sampled_df.join(weights, stratum_cols).select(
        *stratum_cols, "slot", *point_cols, "weight"
    )


def approx_distinct_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct fire counts from the fire reports."""
    lake = create_scratch_lakehouse(spark)
    return estimate_distinct_fires(
        read_table(
            spark, store_id_sketches(load(spark, data_dir, "fire_reports"), lake)
        )
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of reported fire sizes in each state."""
    return estimate_size_quantiles(load(spark, data_dir, "fire_reports"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent units, names and states in the fire reports, such as hot keys and placeholders."""
    return find_frequent_values(load(spark, data_dir, "fire_reports"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of archived fires for map rendering, keeping sparse areas visible."""
    return sample_stratified_points(load(spark, data_dir, "fire_archive"))
