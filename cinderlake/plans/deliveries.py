"""Change tracking for fire reports across deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import ceil_div, total
from cinderlake.functions.keys import digest, serialize_key
from cinderlake.functions.text import integer, is_blank, name_array
from cinderlake.operators.columns import drop_null_or_empty
from cinderlake.operators.dedupe import dedupe, latest
from cinderlake.operators.ordered import with_preceding_aggregate
from cinderlake.operators.ranks import rank_values, value_at
from cinderlake.operators.semantic import sum_by_key, aggregate
from cinderlake.plans.cleansing import DELIVERY_ORDER, with_burning_dates
from cinderlake.plans.fires import valid_acres
from cinderlake.plans.quality import build_field_names_df
from cinderlake.schemas import SOURCE_FIELDS
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import materialize


def normalized_field_values() -> Column:
    """Return a line's source fields as an array, replacing nulls with empty strings."""
    return F.expr(
        "array(" + ", ".join(f"coalesce({name}, '')" for name in SOURCE_FIELDS) + ")"
    )


def line_digest() -> Column:
    """Hash all source fields so lines can be compared without shuffling their full contents."""
    return digest(serialize_key(normalized_field_values()))


def build_version_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per fire, with each version valid from its delivery until the next version's."""
    latest_df = _get_latest_per_delivery(lines, content=line_digest())
    fire_window = Window.partitionBy("fod_id").orderBy("extraction_date")
    numbered_df = latest_df.withColumns(
        {
            "is_new": ~F.col("content").eqNullSafe(F.lag("content").over(fire_window)),
            "position": F.row_number().over(fire_window),
            "beyond_last": F.count("*").over(Window.partitionBy("fod_id")) + 1,
        }
    )
    return numbered_df.filter("is_new").select(
        "fod_id",
        F.row_number().over(fire_window).alias("version_no"),
        "line_id",
        F.col("extraction_date").alias("valid_from"),
        F.lead("extraction_date").over(fire_window).alias("valid_to"),
        (
            F.coalesce(F.lead("position").over(fire_window), "beyond_last")
            - F.col("position")
        ).alias("deliveries"),
    )


def count_field_changes(lines: DataFrame) -> DataFrame:
    """Count how often each source field is filled, cleared or changed between a fire's consecutive lines."""
    lines = drop_null_or_empty(lines, ["fod_id"])
    # Most fires have only one distinct version, so filter them out to avoid sorting their lines.
    version_counts = (
        lines.select("fod_id", line_digest().alias("content"))
        .distinct()
        .groupBy("fod_id")
        .count()
    )
    packed_df = lines.join(
        version_counts.filter("count > 1"), "fod_id", "left_semi"
    ).select(
        "fod_id",
        *DELIVERY_ORDER,
        F.struct(*DELIVERY_ORDER, normalized_field_values().alias("fields")).alias(
            "line"
        ),
    )
    lagged_df = with_preceding_aggregate(
        materialize(packed_df), ["fod_id"], DELIVERY_ORDER, F.max, "line", "previous"
    )
    changed_df = lagged_df.filter("previous.fields != line.fields").select(
        "fod_id",
        name_array(SOURCE_FIELDS).alias("field_name"),
        F.col("previous.fields").alias("old"),
        F.col("line.fields").alias("new"),
    )
    field_changes = changed_df.select(
        "fod_id", F.inline(F.arrays_zip("field_name", "old", "new"))
    ).filter("old != new")
    counts_per_fire = aggregate(
        field_changes,
        ["field_name", "fod_id"],
        {
            "times_filled": F.expr("count_if(old = '')"),
            "times_cleared": F.expr("count_if(new = '')"),
            "times_changed": F.expr("count_if(old != '' AND new != '')"),
            "fires_affected": F.lit(1),
        },
    )
    return sum_by_key(
        ["field_name"],
        counts_per_fire.drop("fod_id"),
        build_field_names_df(lines.sparkSession, SOURCE_FIELDS),
    )


def compute_restated_totals(lines: DataFrame) -> DataFrame:
    """Compute yearly fire counts and acreage as of each delivery.

    Fires are aggregated by validity period before the periods are exploded into delivery dates,
    which avoids duplicating every fire for each delivery.
    """
    latest_df = _get_latest_per_delivery(
        lines, fire_year=integer("fire_year"), acres=valid_acres()
    )
    replaced_on = F.lead("extraction_date").over(
        Window.partitionBy("fod_id").orderBy("extraction_date")
    )
    periods = aggregate(
        latest_df.withColumn("replaced_on", replaced_on),
        ["extraction_date", "replaced_on", "fire_year"],
        {"fires": F.count("*"), "acres": F.sum("acres")},
    )
    delivery_dates = (
        lines.select("extraction_date")
        .distinct()
        .agg(F.collect_list("extraction_date"))
        .scalar()
    )
    valid_dates_sql = "filter(days, day -> day >= extraction_date AND (replaced_on IS NULL OR day < replaced_on))"
    exploded_df = periods.withColumn("days", delivery_dates).withColumn(
        "known_on", F.expr(f"explode({valid_dates_sql})")
    )
    return aggregate(
        exploded_df,
        ["known_on", "fire_year"],
        {"fires": F.sum("fires"), "acres": total("acres")},
    )


def count_lines_by_change_type(lines: DataFrame) -> DataFrame:
    """Count each delivery's lines by type: missing ID, new, duplicate or corrected.

    No sort is needed: each distinct ID and content hash is counted once, in its earliest
    delivery, and the duplicate and corrected counts are derived by subtraction.
    """
    lines_with_id = drop_null_or_empty(lines, ["fod_id"])

    def get_first_occurrences(key: Column, count_col: str) -> DataFrame:
        first_seen_df = aggregate(
            lines_with_id, [key], {"extraction_date": F.min("extraction_date")}
        )
        return first_seen_df.select("extraction_date", F.lit(1).alias(count_col))

    counts = sum_by_key(
        ["extraction_date"],
        lines.select(
            "extraction_date",
            F.lit(1).alias("lines"),
            is_blank("fod_id").cast("int").alias("no_id_lines"),
        ),
        get_first_occurrences(F.col("fod_id"), "new_lines"),
        get_first_occurrences(line_digest(), "unseen_lines"),
    )
    return counts.selectExpr(
        "extraction_date",
        "no_id_lines",
        "new_lines",
        "lines - no_id_lines - unseen_lines AS repeated_lines",
        "unseen_lines - new_lines AS corrected_lines",
    )


def compute_reporting_lag(lines: DataFrame) -> DataFrame:
    """Compute statistics per source system for the days between a fire's discovery and first delivery."""
    dated_df = with_burning_dates(drop_null_or_empty(lines, ["fod_id"]))
    lag_days = F.datediff("extraction_date", "start_date").alias("lag")
    lags = dated_df.select("fod_id", *DELIVERY_ORDER, "source_system", lag_days)
    first_deliveries = dedupe(lags, ["fod_id"], DELIVERY_ORDER).filter(
        "lag IS NOT NULL"
    )
    return aggregate(
        rank_values(first_deliveries, ["source_system"], "lag", few_values=True),
        ["source_system"],
        {
            "fires": F.sum("copies"),
            "median_days": value_at("lag", ceil_div(F.col("known"), 2)),
            "p95_days": value_at("lag", ceil_div(95 * F.col("known"), 100)),
            "max_days": F.max("lag"),
            "over_a_year": total(F.when(F.col("lag") > 365, F.col("copies"))),
        },
    )


def _get_latest_per_delivery(lines: DataFrame, **columns: Column) -> DataFrame:
    """Keep the latest row per ID and delivery. This bounds the partition size of later windows by ID."""
    projected_df = (
        drop_null_or_empty(lines, ["fod_id"])
        .withColumns(columns)
        .select("fod_id", *DELIVERY_ORDER, *columns)
    )
    return latest(projected_df, ["fod_id", "extraction_date"], ["line_id"])


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of every reported fire with their validity periods."""
    return build_version_history(load(spark, data_dir, "fire_reports"))


def report_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to each fire report field after a fire is first reported."""
    return count_field_changes(load(spark, data_dir, "fire_reports"))


def totals_as_known_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time yearly totals, showing restatements from late and corrected fire reports."""
    return compute_restated_totals(load(spark, data_dir, "fire_reports"))


def delivery_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, corrected and duplicate lines in each fire report delivery."""
    return count_lines_by_change_type(load(spark, data_dir, "fire_reports"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting lag statistics for each source system."""
    return compute_reporting_lag(load(spark, data_dir, "fire_reports"))
