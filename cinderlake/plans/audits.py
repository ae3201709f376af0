"""Cross-table audits: row lineage, merge cost, referential integrity and location validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import ratio, total
from cinderlake.functions.geo import is_in_polygon, has_valid_coordinates, polygon_edges
from cinderlake.functions.text import blank_to_null, folded, number
from cinderlake.operators.semantic import (
    sum_by_key,
    aggregate,
    union_tables,
    with_window_aggregates,
)
from cinderlake.plans.cleansing import FIRST_DELIVERED, cleanse_lines
from cinderlake.plans.fires import COUNTY_KEY, county_code, get_current_fires
from cinderlake.schemas import SILVER_KEY
from cinderlake.sources.dataset import load
from cinderlake.storage.layout import GRAINS, Partitioning
from cinderlake.storage.scratch import materialize


def trace_silver_lineage(lines: DataFrame) -> DataFrame:
    """Return each silver key with its source line, line count and last delivery date."""
    lineage_df = aggregate(
        cleanse_lines(lines),
        SILVER_KEY,
        {
            "origin": F.min(F.struct(*FIRST_DELIVERED, "line_id", "file_id")),
            "lines": F.count("*"),
            "last_delivered": F.max("extraction_date"),
        },
    )
    return lineage_df.select(*SILVER_KEY, "origin.*", "lines", "last_delivered")


def estimate_merge_reads(lines: DataFrame) -> DataFrame:
    """Estimate how much of silver each delivery's merge would scan at each partition grain.

    Late-arriving rows force reads of old partitions. Use this to compare that cost before choosing
    a grain. All steps after the first operate on counts per delivery and discovery date.
    """
    cleansed_df = cleanse_lines(lines)
    date_cols = ["extraction_date", "discovery_date"]
    inserts = aggregate(
        cleansed_df, SILVER_KEY, {"extraction_date": F.min("extraction_date")}
    )
    daily_counts = materialize(
        sum_by_key(
            date_cols,
            cleansed_df.select(*date_cols),
            inserts.selectExpr(*date_cols, "1 AS inserted"),
        )
    )
    partitions = union_tables(
        *(
            daily_counts.withColumns(
                {
                    "grain": F.lit(grain),
                    "discovery_date": Partitioning("discovery_date", grain).value,
                }
            )
            for grain in GRAINS
        )
    )

    def with_prior_row_count(
        df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        frame = (Window.unboundedPreceding, -1)
        return with_window_aggregates(
            df,
            keys,
            F.unix_date("extraction_date"),
            {output_col: F.sum("inserted")},
            frame,
        ).fillna(0, [output_col])

    scanned_df = with_prior_row_count(
        sum_by_key(["grain", *date_cols], partitions),
        ["grain", "discovery_date"],
        "rows_read",
    )
    merges = sum_by_key(
        ["extraction_date", "grain"],
        scanned_df.drop("discovery_date").withColumn("partitions", F.lit(1)),
    )
    return with_prior_row_count(merges, ["grain"], "stored_rows").select(
        "extraction_date",
        "grain",
        "partitions",
        "rows_read",
        "stored_rows",
        ratio("rows_read", "stored_rows").alias("read_share"),
    )


def count_orphans(
    child_df: DataFrame, foreign_key: Column, parent_df: DataFrame, parent_key: Column
) -> DataFrame:
    """Return one row counting rows with a non-null foreign key, orphan rows and distinct orphan keys."""
    key_counts = sum_by_key(
        ["key"],
        child_df.select(foreign_key.alias("key"), F.lit(1).alias("rows")).dropna(),
        parent_df.select(parent_key.alias("key"), F.lit(1).alias("targets")),
    )
    is_orphan = F.col("targets") == 0
    return key_counts.agg(
        total("rows").alias("linked_rows"),
        total(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def validate_locations(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Validate each fire's coordinates against its reported county and repair them where possible.

    Swapped coordinates or a missing longitude sign are detected by testing whether the corrected
    point falls inside the county. Every fire is returned with its reported coordinates; those that
    cannot be validated have the status 'unlocated', 'no_county' or 'no_outline'.
    """
    coordinates = {"latitude": number("latitude"), "longitude": number("longitude")}
    fires = get_current_fires(
        lines, state=folded("state"), fips_code=county_code(), **coordinates
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    candidates = {
        "inside": (latitude, longitude),
        "swapped": (longitude, latitude),
        "unsigned": (latitude, -longitude),
    }
    first_match = F.coalesce(
        *(
            F.when(
                is_in_polygon("edges", lat, lon),
                F.struct(
                    F.lit(status).alias("status"),
                    lat.alias("latitude"),
                    lon.alias("longitude"),
                ),
            )
            for status, (lat, lon) in candidates.items()
        )
    )
    fallback_status = (
        F.when(~F.coalesce(has_valid_coordinates(), F.lit(False)), "unlocated")
        .when(F.isnull("is_known"), "no_county")
        .when(F.isnull("edges"), "no_outline")
        .otherwise("outside")
    )
    boundaries = counties.select(
        *COUNTY_KEY,
        polygon_edges("outline").alias("edges"),
        F.lit(True).alias("is_known"),
    )
    reported_cols = (F.col(name).alias(f"reported_{name}") for name in coordinates)
    return (
        fires.join(boundaries, COUNTY_KEY, "left")
        .withColumn("reading", first_match)
        .withColumn("status", F.coalesce("reading.status", fallback_status))
        .select(
            "fod_id",
            *COUNTY_KEY,
            "status",
            "reading.latitude",
            "reading.longitude",
            *reported_cols,
        )
    )


def silver_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and line of every silver row, which silver itself does not store."""
    return trace_silver_lineage(load(spark, data_dir, "fire_reports"))


def merge_pruning_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily, monthly and yearly partition pruning for the merge of each fire report delivery."""
    return estimate_merge_reads(load(spark, data_dir, "fire_reports"))


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a query-time join would leave unmatched for each foreign key relationship."""
    tables = (
        "fire_reports",
        "incident_snapshots",
        "incident_messages",
        "reporting_units",
        "counties",
    )
    lines, snapshots, messages, units, counties = (
        load(spark, data_dir, name) for name in tables
    )
    file_tables = ("upload_receipts", "live_files", "storage_files")
    receipts, live_files, storage_files = (
        load(spark, data_dir, name) for name in file_tables
    )
    unit_id = F.col("unit_id")
    incident_id = F.col("incident_id")
    file_path = F.col("file_path")
    file_key = F.struct("extraction_date", "file_id")
    # Every fire belongs to a county, so a line with a missing county also counts as unmatched.
    county_key = F.array(folded("state"), county_code())
    orphan_counts = {
        "report_to_unit": count_orphans(
            lines, folded("nwcg_reporting_unit_id"), units, unit_id
        ),
        "unit_to_parent": count_orphans(units, F.col("parent_unit_id"), units, unit_id),
        "incident_to_report": count_orphans(
            snapshots, blank_to_null("fod_id"), lines, F.col("fod_id")
        ),
        "incident_to_absorber": count_orphans(
            snapshots, F.col("merged_into"), snapshots, incident_id
        ),
        "message_to_incident": count_orphans(
            messages, incident_id, snapshots, incident_id
        ),
        "message_to_unit": count_orphans(
            messages, blank_to_null(unit_id), units, unit_id
        ),
        "report_to_county": count_orphans(
            lines, county_key, counties, F.array(*COUNTY_KEY)
        ),
        "receipt_to_file": count_orphans(receipts, file_key, lines, file_key),
        "live_file_to_listing": count_orphans(
            live_files, file_path, storage_files, file_path
        ),
    }
    return union_tables(
        *(
            counts.select(F.lit(name).alias("link"), "*")
            for name, counts in orphan_counts.items()
        )
    )


def reported_place_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported fire coordinates against county boundaries and repair them where possible."""
    return validate_locations(
        load(spark, data_dir, "fire_reports"), load(spark, data_dir, "counties")
    )
