"""Post-load repairs: recover quarantined lines and roll back bad deliveries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import julian_date
from cinderlake.functions.text import NUMBER_PATTERN, fill_blank, is_blank, number
from cinderlake.operators.dedupe import select_new_rows
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.lineage import with_source_file
from cinderlake.operators.pruning import get_affected_partitions
from cinderlake.plans.bronze import bronze_table
from cinderlake.plans.cleansing import (
    FIRST_DELIVERED,
    cleanse_lines,
    deduplicate_by_silver_key,
    with_burning_dates,
)
from cinderlake.plans.gold import fire_days
from cinderlake.plans.silver import (
    cleanse,
    store_rejected_lines,
    load_silver,
    quarantine_table,
    silver_table,
    prune_bronze_columns,
)
from cinderlake.schemas import GOLD_SCHEMA, SILVER_SCHEMA, SILVER_KEY
from cinderlake.sources.dataset import load, load_stream, create_scratch_lakehouse
from cinderlake.sources.tables import (
    read_partitions,
    read_table,
    read_table_stream,
    read_touched_partitions,
)
from cinderlake.storage import filesystem
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import apply_changes, insert_rows, replace_groups
from cinderlake.storage.scratch import materialize
from cinderlake.storage.writes import replace_partitions, write_empty_partitions
from cinderlake.streaming.sinks import dedupe_stream

_POINT = rf"\APOINT \(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)\z"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Mend impossible dates from a line's own Julian days, and blank coordinates from its point geometry.

    A source that is unusable itself changes nothing.
    """

    def replace_if_invalid(field: str, is_invalid: Column, fallback: Column) -> Column:
        return F.coalesce(F.when(is_invalid, fallback.cast("string")), field)

    discovery_date, cont_date = (
        julian_date(number(name)) for name in ("discovery_date", "cont_date")
    )
    start_fallbacks = {
        "fire_year": F.year(discovery_date),
        "discovery_doy": F.dayofyear(discovery_date),
    }
    start_repaired = with_burning_dates(lines).withColumns(
        {
            field: replace_if_invalid(field, F.isnull("start_date"), value)
            for field, value in start_fallbacks.items()
        }
    )
    longitude, latitude = (F.regexp_extract("shape", _POINT, group) for group in (1, 2))
    has_point = number(longitude).isNotNull() & number(latitude).isNotNull()
    remaining_repairs = {
        "cont_doy": replace_if_invalid(
            "cont_doy",
            F.isnull("end_date") & ~is_blank("cont_doy"),
            F.dayofyear(cont_date),
        ),
        "latitude": fill_blank("latitude", F.when(has_point, latitude)),
        "longitude": fill_blank("longitude", F.when(has_point, longitude)),
    }
    return (
        with_burning_dates(start_repaired.select(*lines.columns))
        .withColumns(remaining_repairs)
        .select(*lines.columns)
    )


def replay_quarantine(
    spark: SparkSession, quarantine: Table, silver: Table
) -> DataFrame:
    """Merge repairable quarantined lines into silver, and return each ``line_id`` with its outcome.

    The outcome is 'inserted', 'duplicate' (the key is already in silver or inserted by another line) or
    'refused' (still invalid). The quarantine table is not modified, and replaying it is idempotent.
    """
    rejected = read_table(spark, quarantine)
    repaired = materialize(
        cleanse_lines(repair_lines(rejected)).select(
            *SILVER_SCHEMA, "extraction_date", "line_id"
        )
    )
    new_rows = materialize(
        select_new_rows(
            repaired,
            read_touched_partitions(repaired, silver),
            SILVER_KEY,
            [*FIRST_DELIVERED, "line_id"],
        )
    )
    insert_rows(new_rows, silver)
    keyed_lines = rejected.select("line_id", "fod_id").join(
        repaired.select("line_id", *SILVER_KEY), "line_id", "left"
    )
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.isnotnull("discovery_date"), "duplicate")
        .otherwise("refused")
    )
    flagged_lines = keyed_lines.join(
        new_rows.select("line_id", F.lit(True).alias("is_new")), "line_id", "left"
    )
    return flagged_lines.select(
        "line_id", "fod_id", outcome.alias("outcome"), *SILVER_KEY
    )


def reversible_gold_table(lake: Lakehouse) -> Table:
    """Return the gold table partitioned by discovery date, so that rows can be replaced by silver key."""
    return lake.dated_table(
        "gold", "fire_days_by_discovery", GOLD_SCHEMA, "discovery_date"
    )


def load_reversible_deliveries(deliveries: DataFrame, lake: Lakehouse) -> None:
    """Write complete deliveries to bronze, then update silver and ``reversible_gold_table``.

    Unlike ``ingest`` and ``expand``, this writes no commit log, which would keep referencing replaced files.
    It also merges gold by key, so that rewriting a silver file does not create duplicate rows.
    """
    spark = deliveries.sparkSession
    replace_partitions(deliveries, _reversible_bronze_table(spark, lake))
    cleanse(spark, lake, upkeep=False)
    gold_stream = fire_days(read_table_stream(spark, silver_table(lake)))
    dedupe_stream(gold_stream, reversible_gold_table(lake), [*SILVER_KEY, "fire_date"])


def roll_back_delivery(
    spark: SparkSession, lake: Lakehouse, delivery_date: date | str
) -> DataFrame:
    """Roll back a delivery loaded by ``load_reversible_deliveries``, and return the net changes to gold.

    Each affected key is rebuilt from the remaining deliveries, or deleted if none contains it. Bronze is
    updated last, so an interrupted rollback can be retried. Rerunning a completed rollback is a no-op.
    """
    bronze = _reversible_bronze_table(spark, lake)
    day = date.fromisoformat(str(delivery_date)).isoformat()
    delivery_lines = read_partitions(spark, bronze, [day])
    in_delivery = F.col("extraction_date") == day
    affected_keys = materialize(
        cleanse_lines(delivery_lines).select(*SILVER_KEY).distinct()
    )
    candidates = null_safe_join(
        cleanse_lines(read_table(spark, bronze).filter(~in_delivery)),
        affected_keys,
        SILVER_KEY,
        "left_semi",
    )
    replacements = materialize(
        deduplicate_by_silver_key(candidates).select(*SILVER_SCHEMA)
    )
    replace_groups(affected_keys, replacements, silver_table(lake))
    changes = replace_groups(
        affected_keys, fire_days(replacements), reversible_gold_table(lake)
    )

    quarantine = quarantine_table(lake, prune_bronze_columns(delivery_lines))
    rejected = read_table(spark, quarantine).filter(in_delivery)
    apply_changes(quarantine, rejected, rejected.limit(0), ["extraction_date"])
    if not delivery_lines.isEmpty():
        write_empty_partitions(spark, bronze, [day])
    return changes


def _reversible_bronze_table(spark: SparkSession, lake: Lakehouse) -> Table:
    bronze = bronze_table(lake)
    if filesystem.exists(spark, bronze.commit_log):
        raise ValueError(
            f"A stream appends to {bronze.sql_name}, so its deliveries cannot be replaced"
        )
    return bronze


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Repair and replay the lines rejected by cleansing, and return the outcome of each."""
    lake = create_scratch_lakehouse(spark, grain)
    bronze = load_stream(spark, data_dir, "fire_reports")
    load_silver(bronze, lake, upkeep=False)
    return replay_quarantine(
        spark, store_rejected_lines(bronze, lake), silver_table(lake)
    )


def withdraw_delivery(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Roll back the largest fire report delivery, and return the gold rows deleted and inserted."""
    lake = create_scratch_lakehouse(spark, grain)
    lines = with_source_file(load(spark, data_dir, "fire_reports"), "file_source")
    load_reversible_deliveries(lines, lake)
    line_counts = get_affected_partitions(lines, "extraction_date")
    changes = roll_back_delivery(
        spark, lake, max(sorted(line_counts), key=line_counts.get, default=date.min)
    )
    return changes.select("outcome", *GOLD_SCHEMA)
