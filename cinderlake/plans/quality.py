"""Data quality reports on raw input lines and the tables derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import total
from cinderlake.functions.dates import julian_to_unix_day
from cinderlake.functions.geo import has_valid_coordinates
from cinderlake.functions.text import name_array, number
from cinderlake.operators.columns import cast_columns
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.semantic import sum_by_key, aggregate, union_tables
from cinderlake.plans.cleansing import (
    cleanse_lines,
    deduplicate_by_silver_key,
    get_latest_per_fire,
    with_burning_dates,
)
from cinderlake.plans.fires import valid_acres
from cinderlake.plans.gold import fire_days
from cinderlake.schemas import SILVER_SCHEMA, SILVER_KEY, SOURCE_FIELDS
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import materialize

# Size class upper bounds in acres: inclusive for A, exclusive for B to F. Class G is unbounded.
CLASS_A_ACRES = 0.25
CLASS_LIMITS = {"B": 10, "C": 100, "D": 300, "E": 1000, "F": 5000}


def reconcile_line_counts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare each delivered file's line count with the count declared in its upload receipts."""
    file_key = ["extraction_date", "file_id"]
    actual_counts = aggregate(lines, file_key, {"actual_rows": F.count("*")})
    declared_counts = aggregate(
        receipts.select("receipt_id", *file_key, "declared_rows").distinct(),
        file_key,
        {
            "receipts": F.count("*"),
            "declared_rows": F.when(
                F.bool_and(F.isnotnull("declared_rows")), F.sum("declared_rows")
            ),
        },
    )
    status = (
        F.when(F.col("actual_rows") == 0, "no_file")
        .when(F.isnull("receipts"), "no_receipt")
        .when(F.isnull("declared_rows"), "unstated")
        .when(F.col("actual_rows") < F.col("declared_rows"), "short")
        .when(F.col("actual_rows") > F.col("declared_rows"), "over")
        .otherwise("ok")
    )
    file_counts = actual_counts.join(declared_counts, file_key, "full").fillna(
        0, ["actual_rows"]
    )
    return file_counts.select(
        *file_key, "actual_rows", "declared_rows", status.alias("status")
    )


def find_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Return the duplicate keys in a silver table, with their row count, distinct ID count and lowest ID."""
    counts_by_id = aggregate(silver, list(SILVER_SCHEMA), {"copies": F.count("*")})
    measures = {
        "row_count": F.sum("copies"),
        "distinct_ids": F.count("*"),
        "least_fod_id": F.min("fod_id"),
    }
    return aggregate(counts_by_id, SILVER_KEY, measures).filter("row_count > 1")


def compare_grains(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per discovery year, check that gold rolls up to silver's row count, and count duplicate and null days."""
    year = F.year("discovery_date").alias("discovery_year")
    gold_parents = aggregate(
        gold,
        gold.drop("fire_date").columns,
        {"gold_rows": F.count("*"), "dated_rows": F.count("fire_date")},
    )
    day_bitmaps = aggregate(
        gold.filter("fire_date IS NOT NULL"),
        [year, "fire_id", F.expr("shiftright(unix_date(fire_date), 6)")],
        {
            "distinct_days": F.expr(
                "bit_count(bit_or(shiftleft(1L, unix_date(fire_date) & 63)))"
            )
        },
    )
    yearly_counts = sum_by_key(
        ["discovery_year"],
        silver.select(year, F.lit(1).alias("silver_rows")),
        gold_parents.select(
            year, "gold_rows", "dated_rows", F.lit(1).alias("gold_parents")
        ),
        day_bitmaps.select("discovery_year", "distinct_days"),
    )
    return yearly_counts.selectExpr(
        "discovery_year",
        "silver_rows",
        "gold_rows",
        "gold_parents",
        "gold_rows - dated_rows AS undated_rows",
        "dated_rows - distinct_days AS repeated_days",
        "gold_parents = silver_rows AS passed",
    )


def build_field_names_df(spark: SparkSession, fields: Sequence[str]) -> DataFrame:
    """Return one row per ``field_name``, so that reports also include fields with no data."""
    return spark.range(1).select(F.explode(name_array(fields)).alias("field_name"))


def profile_fields(
    lines: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length of each string field in a single scan."""
    unpivoted = lines.unpivot([], list(fields), "field_name", "value")
    value_counts = aggregate(
        unpivoted, ["field_name", "value"], {"lines": F.count("*")}
    )
    profile = aggregate(
        union_tables(value_counts, build_field_names_df(lines.sparkSession, fields)),
        ["field_name"],
        {
            "null_count": total(F.when(F.isnull("value"), F.col("lines"))),
            "empty_count": total(F.when(F.col("value") == "", F.col("lines"))),
            "distinct_values": F.count_if(F.col("value") != ""),
            "max_length": F.max(F.length("value")),
        },
    )
    return profile.withColumn(
        "always_present", F.col("null_count") + F.col("empty_count") == 0
    )


def size_class(acres: Column) -> Column:
    """Map acreage to its size class, A to G."""
    class_expr = F.when(acres <= CLASS_A_ACRES, "A")
    for letter, limit in CLASS_LIMITS.items():
        class_expr = class_expr.when(acres < limit, letter)
    return class_expr.otherwise("G")


def count_violations(lines: DataFrame) -> DataFrame:
    """Count checked lines and violations per source system and rule."""
    typed = cast_columns(
        with_burning_dates(lines),
        {
            "latitude": "double",
            "longitude": "double",
            "discovery_doy": "int",
            "cont_doy": "int",
        },
    ).withColumns({"julian_day": number("discovery_date"), "acres": valid_acres()})
    # Each flag is true if the rule is violated, and null if the rule's inputs are missing.
    violation_flags = {
        "coordinates": F.when(
            F.isnotnull("latitude") & F.isnotnull("longitude"), ~has_valid_coordinates()
        ),
        "julian_date": julian_to_unix_day("julian_day") != F.unix_date("start_date"),
        "day_order": F.col("cont_doy") < F.col("discovery_doy"),
        "size_class": F.when(
            F.isnotnull("acres"),
            ~size_class(F.col("acres")).eqNullSafe(F.col("fire_size_class")),
        ),
    }
    measures = {
        rule: F.expr(
            f"struct(count({rule}) AS checked, count_if({rule}) AS violations)"
        )
        for rule in violation_flags
    }
    counts_by_system = aggregate(
        typed.withColumns(violation_flags), ["source_system"], measures
    )
    return counts_by_system.unpivot(
        "source_system", list(violation_flags), "rule_name", "tally"
    ).select("source_system", "rule_name", "tally.*")


def find_collapsed_ids(lines: DataFrame) -> DataFrame:
    """Return the IDs that silver deduplication drops because an earlier ID has the same dates and location."""
    id_stats = aggregate(
        cleanse_lines(lines),
        list(SILVER_SCHEMA),
        {"delivered": F.min("extraction_date"), "lines": F.count("*")},
    )
    id_stats = materialize(id_stats)
    retained_ids = aggregate(
        id_stats,
        SILVER_KEY,
        {
            "kept_fod_id": F.min(F.struct("delivered", "fod_id"))["fod_id"],
            "ids": F.count("*"),
        },
    )
    dropped_ids = null_safe_join(
        id_stats, retained_ids.filter("ids > 1"), SILVER_KEY
    ).filter("fod_id != kept_fod_id")
    return dropped_ids.selectExpr(
        *SILVER_KEY, "fod_id AS dropped_fod_id", "kept_fod_id", "lines AS dropped_lines"
    )


def reconcile_marts(lines: DataFrame) -> DataFrame:
    """Count matched and unmatched rows per year between the first-per-silver-key and latest-per-ID marts."""
    cleansed = cleanse_lines(lines)
    mart_counts = sum_by_key(
        list(SILVER_SCHEMA),
        deduplicate_by_silver_key(cleansed).selectExpr(*SILVER_SCHEMA, "1 AS by_place"),
        get_latest_per_fire(cleansed).selectExpr(*SILVER_SCHEMA, "1 AS by_id"),
    )
    return aggregate(
        mart_counts,
        [F.year("discovery_date").alias("discovery_year")],
        {
            "in_both": F.count_if(F.col("by_place") == F.col("by_id")),
            "only_place_mart": F.count_if(F.col("by_id") == 0),
            "only_id_mart": F.count_if(F.col("by_place") == 0),
        },
    )


def delivery_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's line count against its upload receipts."""
    return reconcile_line_counts(
        load(spark, data_dir, "fire_reports"), load(spark, data_dir, "upload_receipts")
    )


def archive_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the fire archive."""
    return find_duplicate_keys(load(spark, data_dir, "fire_archive"))


def fire_day_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly grain check between the fire archive and the gold rows derived from it."""
    silver = load(spark, data_dir, "fire_archive")
    return compare_grains(silver, fire_days(silver))


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source field of the fire reports."""
    return profile_fields(load(spark, data_dir, "fire_reports"))


def report_consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consistency rule violations in the fire reports per source system."""
    return count_violations(load(spark, data_dir, "fire_reports"))


def silver_collapsed_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fire report IDs dropped by silver deduplication."""
    return find_collapsed_ids(load(spark, data_dir, "fire_reports"))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the two deduplication strategies on the fire reports."""
    return reconcile_marts(load(spark, data_dir, "fire_reports"))
