"""Incident register jobs: write closed incidents to an archive and open incidents to snapshot tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.text import is_blank
from cinderlake.operators import semantic
from cinderlake.operators.checks import check_unique, enforce
from cinderlake.operators.columns import drop_null_or_empty
from cinderlake.operators.dedupe import latest
from cinderlake.operators.graphs import follow_pointers
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.semantic import aggregate, union_tables, create_temp_view
from cinderlake.plans.cleansing import DELIVERY_ORDER
from cinderlake.plans.fires import valid_acres
from cinderlake.schemas import SILVER_KEY
from cinderlake.sources.dataset import load, create_scratch_lakehouse
from cinderlake.sources.tables import read_partitions, read_table
from cinderlake.storage.catalog import create_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import replace_groups, write_snapshot
from cinderlake.storage.scratch import materialize
from cinderlake.storage.writes import replace_partitions

RECORD_SCHEMA = {
    "incident_id": "bigint",
    "snapshot_date": "date",
    "revision": "int",
    "discovery_date": "date",
    "cont_date": "date",
    "acres": "decimal(12,2)",
}
OPEN_RECORD_SCHEMA = {
    "snapshot_date": "date",
    "incident_id": "bigint",
    "revision": "int",
    "unit_id": "string",
    "acres": "decimal(12,2)",
    "percent_contained": "int",
}


def is_closed() -> Column:
    """Return whether an incident is closed, meaning it has a containment date."""
    return F.isnotnull("cont_date")


def get_latest_records(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each incident, including incidents since removed from the register."""
    return latest(snapshots, ["incident_id"], ["snapshot_date", "revision"])


def get_daily_records(snapshots: DataFrame) -> DataFrame:
    """Deduplicate each snapshot, keeping the highest revision of each incident."""
    return latest(snapshots, ["snapshot_date", "incident_id"], ["revision"])


def get_open_records(snapshots: DataFrame) -> DataFrame:
    """Return the open daily records, deduplicating first so that superseded open revisions are excluded."""
    return get_daily_records(snapshots).filter(~is_closed())


def store_open_and_closed(
    snapshots: DataFrame, lake: Lakehouse, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Write each incident's latest record to the ``as_of`` snapshot if open, or to the archive if closed.

    Reopened incidents are deleted from the archive. Returns the stored open and closed records.
    """
    spark = snapshots.sparkSession
    archive_table = lake.dated_table(
        "gold", "closed_incidents", RECORD_SCHEMA, "cont_date"
    )
    snapshot_table = lake.table(
        "gold",
        "unclosed_incidents",
        {**RECORD_SCHEMA, "as_of": "date"},
        partition_by="as_of",
    )
    records = materialize(get_latest_records(snapshots).select(*RECORD_SCHEMA))
    open_records, closed_records = semantic.split_open_closed(records, is_closed())
    replace_groups(records.select("incident_id"), closed_records, archive_table)
    write_snapshot(open_records, snapshot_table, ["incident_id"], as_of)
    for table in (archive_table, snapshot_table):
        create_table(spark, table)
    stored_open = read_partitions(spark, snapshot_table, [as_of.isoformat()])
    stored_closed = read_table(spark, archive_table)
    enforce(
        {
            "open incidents are unique": check_unique(stored_open, ["incident_id"]),
            "closed incidents are unique": check_unique(stored_closed, ["incident_id"]),
        }
    )
    return stored_open.drop("as_of"), stored_closed


def open_incidents_table(lake: Lakehouse) -> Table:
    """Return the gold table of daily open incidents, partitioned by snapshot date."""
    return lake.table(
        "gold", "open_incidents", OPEN_RECORD_SCHEMA, partition_by="snapshot_date"
    )


def store_open_snapshot(
    snapshots: DataFrame, lake: Lakehouse, snapshot_date: date
) -> None:
    """Write the open incidents for ``snapshot_date``, overwriting only that partition."""
    records = get_open_records(
        snapshots.filter(F.col("snapshot_date") == snapshot_date)
    )
    write_snapshot(records, open_incidents_table(lake), ["incident_id"], snapshot_date)
    create_table(snapshots.sparkSession, open_incidents_table(lake))


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Compare consecutive snapshots to find added, removed, closed and changed incidents."""
    state = F.struct("cont_date", "acres", "percent_contained")
    after = get_daily_records(snapshots).select(
        "snapshot_date", "incident_id", state.alias("after")
    )
    # There is only one row per date, so the unpartitioned window stays small.
    dates = snapshots.select("snapshot_date").distinct()
    dates = dates.withColumn(
        "next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    before = after.join(
        materialize(dates.filter("next_date IS NOT NULL")), "snapshot_date"
    )
    before = before.selectExpr(
        "next_date AS snapshot_date", "incident_id", "after AS before"
    )
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .when(F.isnull("before.cont_date") & F.isnotnull("after.cont_date"), "closed")
        .otherwise("changed")
    )
    changes = after.join(before, ["snapshot_date", "incident_id"], "full").filter(
        "NOT (before <=> after)"
    )
    return changes.select(
        "snapshot_date",
        "incident_id",
        change_type.alias("change_type"),
        F.col("before.acres").alias("acres_before"),
        F.col("after.acres").alias("acres_after"),
    )


def match_final_reports(snapshots: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Left join closed incidents to their final reports, with a ``status`` that explains unmatched rows."""
    reports = aggregate(
        drop_null_or_empty(raw_reports, ["fod_id"]),
        ["fod_id"],
        {
            "reported_on": F.min("extraction_date"),
            "fire_size": F.max_by("fire_size", F.struct(*DELIVERY_ORDER)),
        },
    )
    status = (
        F.when(is_blank("fod_id"), "no_id")
        .when(F.isnull("reported_on"), "no_report")
        .otherwise("matched")
    )
    return null_safe_join(
        get_latest_records(snapshots).filter(is_closed()), reports, ["fod_id"], "left"
    ).select(
        "incident_id",
        "fod_id",
        status.alias("status"),
        F.col("acres").alias("register_acres"),
        valid_acres().alias("report_acres"),
        F.datediff("reported_on", "cont_date").alias("days_to_report"),
    )


def union_closed_and_open(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union the deduplicated silver history with the open incidents in the latest snapshot."""
    latest_snapshot = snapshots.filter(
        F.col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )
    fires = union_tables(
        history.distinct().withColumn("origin", F.lit("archive")),
        get_open_records(latest_snapshot).withColumn("origin", F.lit("open")),
    )
    return fires.select("origin", "fod_id", "incident_id", *SILVER_KEY, "acres")


def resolve_mergers(snapshots: DataFrame) -> DataFrame:
    """Resolve each incident's merge chain to its final incident, flagging dangling references and cycles."""
    chains = follow_pointers(
        get_latest_records(snapshots).selectExpr(
            "incident_id AS node", "merged_into AS target"
        )
    )
    return chains.selectExpr(
        "node AS incident_id",
        "status",
        "end AS final_incident_id",
        "CAST(hops AS INT) AS hops",
    )


def _get_latest_snapshot_date(snapshots: DataFrame) -> date:
    return snapshots.agg(F.coalesce(F.max("snapshot_date"), F.current_date())).first()[
        0
    ]


def split_open_closed(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Write incidents to the archive or snapshot table and return them with their destination in ``target``."""
    snapshots = load(spark, data_dir, "incident_snapshots")
    lake = create_scratch_lakehouse(spark, grain)
    open_records, closed_records = store_open_and_closed(
        snapshots, lake, _get_latest_snapshot_date(snapshots)
    )
    stored_records = union_tables(
        open_records.withColumn("target", F.lit("snapshot")),
        closed_records.withColumn("target", F.lit("archive")),
    )
    return stored_records.select(
        "incident_id",
        "target",
        "snapshot_date",
        "revision",
        "discovery_date",
        "cont_date",
        "acres",
    )


def open_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily open incident snapshots, rerun the latest date, and return the stored rows."""
    snapshots = load(spark, data_dir, "incident_snapshots")
    lake = create_scratch_lakehouse(spark)
    replace_partitions(get_open_records(snapshots), open_incidents_table(lake))
    store_open_snapshot(snapshots, lake, _get_latest_snapshot_date(snapshots))
    stored_records = read_table(spark, open_incidents_table(lake))
    enforce(
        {
            "incidents are unique in each snapshot": check_unique(
                stored_records, ["snapshot_date", "incident_id"]
            )
        }
    )
    return stored_records


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from full snapshots of the incident register."""
    return build_change_feed(load(spark, data_dir, "incident_snapshots"))


def closed_incident_final_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the register's closed incidents to the fire reports."""
    return match_final_reports(
        load(spark, data_dir, "incident_snapshots"),
        load(spark, data_dir, "fire_reports"),
    )


def union_archive_and_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived fires and open incidents into the temporary view ``closed_and_open_fires``."""
    fires = union_closed_and_open(
        load(spark, data_dir, "fire_archive"),
        load(spark, data_dir, "incident_snapshots"),
    )
    return create_temp_view(fires, "closed_and_open_fires")


def incident_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the merge chain of every incident in the register."""
    return resolve_mergers(load(spark, data_dir, "incident_snapshots"))
