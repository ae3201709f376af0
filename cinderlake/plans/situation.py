"""Daily incident status reports, built from snapshots with missing days and fields."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.dates import utc_date
from cinderlake.operators.days import explode_days
from cinderlake.operators.semantic import sum_by_key, aggregate, create_temp_view
from cinderlake.plans.incidents import get_daily_records, is_closed
from cinderlake.plans.messages import dispatched_resources
from cinderlake.sources.dataset import load


def build_situation_report(
    snapshots: DataFrame, messages: DataFrame, units: DataFrame
) -> DataFrame:
    """Summarize open incidents, their acres, dispatches and resources sent per day and agency.

    Each source is pre-aggregated by day and unit to avoid fan-out. On days with no snapshots at all,
    the open incident measures are unknown and reported as null.
    """
    group_cols = ["report_date", "unit_id"]
    is_open = ~is_closed()
    incidents = aggregate(
        get_daily_records(snapshots).withColumnRenamed("snapshot_date", "report_date"),
        group_cols,
        {
            "records": F.count("*"),
            "open": F.count_if(is_open),
            "acres": F.sum(F.when(is_open, F.col("acres"))),
        },
    )
    dispatch_items = dispatched_resources(
        messages.filter("event_at IS NOT NULL"), "unit_id"
    ).drop("incident_id", "kind")
    dispatches = aggregate(
        dispatch_items.distinct().withColumn("report_date", utc_date("event_at")),
        group_cols,
        {
            "dispatches": F.count_if(F.col("item_no") <= 1),
            "resources_sent": F.sum("quantity"),
        },
    )
    agencies = units.select("unit_id", "agency")
    sources_with_agency = (
        source.join(agencies, "unit_id", "left").drop("unit_id")
        for source in (incidents, dispatches)
    )
    has_snapshot = F.sum("records").over(Window.partitionBy("report_date")) > 0
    daily_totals = sum_by_key(
        ["report_date", "agency"], *sources_with_agency
    ).withColumn("has_snapshot", has_snapshot)
    return daily_totals.filter("open > 0 OR dispatches > 0").selectExpr(
        "report_date",
        "agency",
        "if(has_snapshot, open, NULL) AS open_incidents",
        "CAST(if(has_snapshot, acres, NULL) AS DECIMAL(22, 2)) AS open_acres",
        "dispatches",
        "resources_sent",
    )


def compute_daily_growth(snapshots: DataFrame) -> DataFrame:
    """Compute each incident's daily growth from its first snapshot to its last, forward-filling missing values.

    The window runs over the records, at most one per day. Each is then exploded to fill the gap until the next.
    """
    incident_window = Window.partitionBy("incident_id").orderBy("snapshot_date")
    running_window = incident_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in ("acres", "percent_contained")
    }
    last_day = F.coalesce(
        F.date_sub(F.lead("snapshot_date").over(incident_window), 1), "snapshot_date"
    )
    records = get_daily_records(snapshots).withColumns(
        {**filled_cols, "last_day": last_day}
    )
    records = records.withColumn("acres_before", F.lag("acres").over(incident_window))
    is_gap_day = F.col("report_date") > F.col("snapshot_date")
    return explode_days(records, "snapshot_date", "last_day", "report_date").select(
        "incident_id",
        "report_date",
        is_gap_day.alias("carried"),
        (~is_closed()).alias("is_open"),
        *filled_cols,
        (
            F.col("acres")
            - F.when(is_gap_day, F.col("acres")).otherwise(F.col("acres_before"))
        ).alias("growth_acres"),
    )


def daily_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``daily_situation`` view, combining open incidents from snapshots with dispatches from messages."""
    tables = (
        load(spark, data_dir, name)
        for name in ("incident_snapshots", "incident_messages", "reporting_units")
    )
    return create_temp_view(build_situation_report(*tables), "daily_situation")


def incident_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily size, growth and containment of every incident in the snapshots."""
    return compute_daily_growth(load(spark, data_dir, "incident_snapshots"))
