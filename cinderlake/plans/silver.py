"""The silver job: cleanse, cast and deduplicate bronze lines against the full history.

Silver is insert-only. Existing rows are never updated, so correcting a fire's dates or location adds
a second row for its ID. See ``plans.corrections`` for the tables that apply updates instead.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import adjust_year_rollover
from cinderlake.operators.checks import check_row_count, enforce
from cinderlake.operators.dedupe import select_new_rows
from cinderlake.operators.pruning import prune_partitions, get_affected_partitions
from cinderlake.operators.semantic import sum_by_key, aggregate, union_tables
from cinderlake.plans.bronze import bronze_table
from cinderlake.plans.cleansing import (
    FIRST_DELIVERED,
    USED_FIELDS,
    cleanse_lines,
    fatal_lines,
    lineage_columns,
    parse_lines,
    refused_lines,
    filter_valid_rows,
)
from cinderlake.schemas import SILVER_SCHEMA, SILVER_KEY
from cinderlake.sources.dataset import load, load_stream, create_scratch_lakehouse
from cinderlake.sources.replay import replay
from cinderlake.sources.tables import (
    read_partitions,
    read_table,
    read_table_stream,
    read_touched_partitions,
)
from cinderlake.storage.catalog import add_partitions, create_table, register_table
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse, Table
from cinderlake.storage.merges import insert_rows, insert_new_keys, read_rows_by_keys
from cinderlake.storage.scratch import materialize, persisted
from cinderlake.storage.upkeep import read_current, run_maintenance
from cinderlake.storage.writes import append, replace_partitions
from cinderlake.streaming.sinks import append_stream, run_batches

DELIVERY_LOG_SCHEMA = {
    "extraction_date": "date",
    "status": "string",
    "line_count": "bigint",
    "fatal_lines": "bigint",
    "inserted_rows": "bigint",
}


def silver_table(lake: Lakehouse) -> Table:
    """Return the silver table: one row per date range and location, partitioned by discovery date."""
    return lake.dated_table("silver", "fires", SILVER_SCHEMA, "discovery_date")


def quarantine_table(lake: Lakehouse, lines: DataFrame) -> Table:
    """The lines with impossible dates, stored by batch so that a replayed batch replaces its own.

    It has the fields that silver reads and the lineage. ``keep_refused_lines`` stores all fields.
    """
    schema = {**dict(lines.dtypes), "reason": "string", "batch_id": "bigint"}
    return lake.table("silver", "fires_quarantine", schema, partition_by="batch_id")


def cleanse(
    spark: SparkSession,
    lake: Lakehouse,
    strict: bool = False,
    roll_over: bool = False,
    upkeep: bool = True,
    max_days_per_merge: int | None = None,
) -> None:
    """Merge the bronze rows that arrived since the last run into silver; see ``load_silver``."""
    load_silver(
        read_table_stream(spark, bronze_table(lake)),
        lake,
        strict,
        roll_over,
        upkeep,
        max_days_per_merge,
    )


def load_silver(
    bronze: DataFrame,
    lake: Lakehouse,
    strict: bool = False,
    roll_over: bool = False,
    upkeep: bool = True,
    max_days_per_merge: int | None = None,
) -> None:
    """Merge a bronze stream's backlog into silver and, if ``upkeep``, compact it and check for expired files.

    A line with an invalid date is quarantined or, if ``strict``, fails the run before any of its
    batch is written. ``roll_over`` moves the containment date of a fire that spans New Year into the
    next year. Keep it fixed for the life of the table, because that date is part of the key.

    The stream must emit its backlog as a single batch, since Spark would split it by file timestamp rather
    than by delivery. Use ``max_days_per_merge`` to limit the size of each merge; it does not affect the result.
    """
    lines = prune_bronze_columns(bronze)
    merge_batch = partial(
        merge_lines,
        lake=lake,
        strict=strict,
        roll_over=roll_over,
        max_days_per_merge=max_days_per_merge,
    )
    run_batches(lines, merge_batch, silver_table(lake), quarantine_table(lake, lines))
    if upkeep:
        run_maintenance(bronze.sparkSession, silver_table(lake))


def prune_bronze_columns(bronze: DataFrame) -> DataFrame:
    """Select the bronze columns that silver needs. Streams must be pruned before micro-batching."""
    return bronze.select(*USED_FIELDS, *lineage_columns(bronze))


def merge_lines(
    lines: DataFrame,
    batch_id: int,
    lake: Lakehouse,
    strict: bool = False,
    roll_over: bool = False,
    max_days_per_merge: int | None = None,
) -> None:
    """Merge one batch of bronze lines into silver, parsing it only once. The merge is idempotent."""
    with persisted(parse_lines(lines)) as parsed:
        invalid_lines, valid_rows = parsed.filter("fault IS NOT NULL").select(
            "fault.*"
        ), filter_valid_rows(parsed)
        if strict:
            enforce({"lines with impossible dates": check_row_count(invalid_lines, 0)})
        else:
            replace_partitions(
                invalid_lines.withColumn("batch_id", F.lit(batch_id)),
                quarantine_table(lake, lines),
            )
            add_partitions(
                lines.sparkSession, quarantine_table(lake, lines), [str(batch_id)]
            )
        if roll_over:
            valid_rows = valid_rows.withColumn(
                "cont_date", adjust_year_rollover("discovery_date", "cont_date")
            )
        for chunk in _split_by_delivery_date(valid_rows, max_days_per_merge):
            insert_new_keys(chunk, silver_table(lake), SILVER_KEY, FIRST_DELIVERED)


def _split_by_delivery_date(df: DataFrame, max_days: int | None) -> list[DataFrame]:
    """Split rows into ordered chunks of whole delivery days, so each key's earliest delivery is merged first."""
    if not max_days:
        return [df]
    days = sorted(
        get_affected_partitions(df, "extraction_date"), key=lambda day: day or ""
    )
    day_chunks = (
        days[start : start + max_days] for start in range(0, len(days), max_days)
    )
    return [prune_partitions(df, "extraction_date", chunk) for chunk in day_chunks]


def import_history(history: DataFrame, lake: Lakehouse) -> Table:
    """Append rows that already match the silver schema, unchanged, and register the table."""
    silver = silver_table(lake)
    append(history, silver)
    register_table(history.sparkSession, silver)
    return silver


def merge_with_metrics(lines: DataFrame, silver: Table) -> DataFrame:
    """Merge lines into silver, and count incoming keys, existing rows and inserted rows per discovery date."""
    with persisted(
        cleanse_lines(lines).select(
            *SILVER_KEY, F.struct(*FIRST_DELIVERED).alias("line")
        )
    ) as batch:
        affected_partitions = get_affected_partitions(batch, silver.partitioning.value)
        combined = union_tables(
            batch,
            read_partitions(lines.sparkSession, silver, affected_partitions).select(
                *SILVER_KEY
            ),
        )
        measures = {
            "fod_id": F.min("line")["fod_id"],
            "stored_rows": F.count_if(F.isnull("line")),
        }
        key_stats = materialize(aggregate(combined, SILVER_KEY, measures))
    is_new = F.col("stored_rows") == 0
    append(key_stats.filter(is_new), silver)
    add_partitions(lines.sparkSession, silver, affected_partitions)
    metrics = {
        "batch_keys": F.count("fod_id"),
        "stored_rows": F.sum("stored_rows"),
        "inserted_rows": F.count_if(is_new),
    }
    return aggregate(key_stats, ["discovery_date"], metrics).filter("batch_keys > 0")


def load_deliveries_atomically(lines: DataFrame, lake: Lakehouse) -> Table:
    """Load or reject each delivery as a whole, and return the delivery log table.

    A single invalid date fails its delivery without affecting later ones. All deliveries are processed
    in one pass: each key is attributed to the first valid delivery that contains it, as if they had
    been loaded sequentially.
    """
    spark = lines.sparkSession
    silver = silver_table(lake)
    log_table = lake.dated_table(
        "silver", "delivery_log", DELIVERY_LOG_SCHEMA, "extraction_date"
    )
    lines = prune_bronze_columns(lines).withColumn(
        "extraction_date", F.col("extraction_date").cast("date")
    )

    def count_by_delivery(df: DataFrame, count_col: str) -> DataFrame:
        return aggregate(df, ["extraction_date"], {count_col: F.count("*")})

    failed_deliveries = materialize(
        count_by_delivery(fatal_lines(lines), "fatal_lines")
    )
    batch = cleanse_lines(
        lines.join(failed_deliveries, "extraction_date", "left_anti")
    ).select(*SILVER_SCHEMA, "extraction_date")
    new_rows = materialize(
        select_new_rows(
            batch, read_touched_partitions(batch, silver), SILVER_KEY, FIRST_DELIVERED
        )
    )
    counts = sum_by_key(
        ["extraction_date"],
        count_by_delivery(lines, "line_count"),
        failed_deliveries,
        count_by_delivery(new_rows, "inserted_rows"),
    )
    outcomes = materialize(
        counts.withColumn("status", F.expr("if(fatal_lines > 0, 'failed', 'loaded')"))
    )

    # Inserted rows no longer count as new, so a retry after a crash logs the counts saved by the first attempt.
    attempts_table = replace(log_table, name="delivery_attempts")
    log_key = ["extraction_date", "status"]
    insert_new_keys(outcomes, attempts_table, log_key)
    insert_rows(new_rows, silver)
    insert_new_keys(
        read_rows_by_keys(outcomes.select(*log_key), attempts_table), log_table, log_key
    )
    for table in (silver, log_table):
        create_table(spark, table)
    return log_table


def store_rejected_lines(bronze: DataFrame, lake: Lakehouse) -> Table:
    """Append a stream's rejected lines, with all fields and a reason, to a table for senders to review."""
    rejected = refused_lines(bronze)
    table = lake.table("silver", "refused_lines", dict(rejected.dtypes))
    append_stream(rejected, table)
    return table


def silver_cleanse_fires(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Backfill all fire reports into silver in two runs, and return the resulting rows."""
    lake = create_scratch_lakehouse(spark, grain)
    for bronze in replay(
        prune_bronze_columns(load(spark, data_dir, "fire_reports")),
        F.col("extraction_date"),
    ):
        load_silver(bronze, lake)
    return read_current(spark, silver_table(lake))


def silver_strict_deliveries(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Load or reject each fire report delivery as a whole, and return the outcomes."""
    lake = create_scratch_lakehouse(spark, grain)
    return read_table(
        spark, load_deliveries_atomically(load(spark, data_dir, "fire_reports"), lake)
    )


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line rejected by cleansing, with its lineage and rejection reason."""
    lake = create_scratch_lakehouse(spark)
    table = store_rejected_lines(load_stream(spark, data_dir, "fire_reports"), lake)
    return read_table(spark, table).select(
        "line_id", "extraction_date", "file_id", "fod_id", "reason"
    )


def merge_touched_partitions(
    spark: SparkSession, data_dir: str, grain: str = DEFAULT_GRAIN
) -> DataFrame:
    """Merge the fire reports into the imported fire archive, and return merge metrics per discovery date."""
    lake = create_scratch_lakehouse(spark, grain)
    silver = import_history(load(spark, data_dir, "fire_archive"), lake)
    return merge_with_metrics(load(spark, data_dir, "fire_reports"), silver)
