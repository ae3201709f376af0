"""Idempotency tests for jobs that modify stored tables, using synthetic records."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cinderlake.plans import corrections, incidents, landing, silver
from cinderlake.schemas import SILVER_SCHEMA, to_ddl
from cinderlake.sources.replay import replay_as_stream
from cinderlake.sources.tables import read_table
from cinderlake.storage.writes import append
from cinderlake.streaming import archive
from tests.helpers import (
    assert_rows,
    list_data_files,
    simulate_crash_before_commit,
    create_df,
)

FIRST, SECOND, THIRD = (date(2022, 1, day) for day in (1, 2, 3))


@pytest.fixture
def lines(spark):
    """Return a factory for 2022 report lines at one location, taking (extraction_date, fod_id, discovery_doy) tuples."""
    constants = (
        "'2022' AS fire_year",
        "'' AS cont_doy",
        "'40' AS latitude",
        "'-120' AS longitude",
    )
    schema = "extraction_date date, fod_id string, discovery_doy string"
    return lambda *rows: create_df(spark, schema, rows).selectExpr("*", *constants)


def test_repeated_or_empty_batch_inserts_nothing(spark, lake, lines):
    table = silver.import_history(
        create_df(
            spark, to_ddl(SILVER_SCHEMA), [(FIRST, FIRST, 40.0, -120.0, "old")] * 2
        ),
        lake,
    )
    batch = lines((THIRD, "a", "1"), (THIRD, "c", "2"), (THIRD, "b", "2"))
    assert_rows(
        silver.merge_with_metrics(batch, table), [(FIRST, 1, 2, 0), (SECOND, 1, 0, 1)]
    )
    files_before = list_data_files(table.folder)
    assert_rows(
        silver.merge_with_metrics(batch, table), [(FIRST, 1, 2, 0), (SECOND, 1, 1, 0)]
    )
    assert_rows(silver.merge_with_metrics(lines(), table), [])
    assert list_data_files(table.folder) == files_before
    assert_rows(read_table(spark, table).select("fod_id"), [("old",), ("old",), ("b",)])


def test_failed_delivery_loads_no_rows_until_corrected_and_resent(spark, lake, lines):
    valid_rows = [(FIRST, "a", "1"), (FIRST, "b", "2"), (SECOND, "c", "1")]
    expected_log = [(FIRST, "failed", 3, 1, 0), (SECOND, "loaded", 1, 0, 1)]
    log_table = silver.load_deliveries_atomically(
        lines(*valid_rows, (FIRST, "x", "366")), lake
    )
    assert_rows(read_table(spark, log_table), expected_log)
    assert_rows(read_table(spark, silver.silver_table(lake)).select("fod_id"), [("c",)])

    silver.load_deliveries_atomically(lines(*valid_rows), lake)
    assert_rows(
        read_table(spark, log_table), [*expected_log, (FIRST, "loaded", 2, 0, 1)]
    )
    assert_rows(
        read_table(spark, silver.silver_table(lake)).select("fod_id"), [("c",), ("b",)]
    )


def test_year_rollover_repair_rewrites_only_partitions_with_reversed_dates(spark, lake):
    table = lake.dated_table(
        "silver", "fires", {**SILVER_SCHEMA, "repaired": "boolean"}, "discovery_date"
    )
    december = date(2021, 12, 30)
    valid_rows = [
        (FIRST, SECOND, None, None, "a", False),
        (december, december, 1.0, 1.0, "b", False),
    ]
    append(
        create_df(
            spark,
            to_ddl(table.columns),
            [*valid_rows, (december, date(2021, 1, 2), 1.0, 1.0, "c", False)],
        ),
        table,
    )
    untouched_files = list_data_files(f"{table.folder}/discovery_date={FIRST}")
    assert corrections.repair_year_rollover(spark, table) == [str(december)]
    assert corrections.repair_year_rollover(spark, table) == []
    assert_rows(
        read_table(spark, table), [*valid_rows, (december, SECOND, 1.0, 1.0, "c", True)]
    )
    assert list_data_files(f"{table.folder}/discovery_date={FIRST}") == untouched_files


def test_bronze_schema_evolution_ingests_files_once_and_preserves_unapproved_columns(
    spark, lake, tmp_path
):
    contents = [
        "fod_id\n1",
        "Fuel_Type\tfod_id\ngrass\t2",
        "fod_id\n3",
        "fod_id\tWind_Speed\tfod_id\n4\t12\t5\tx",
    ]
    files = [(f"p/d/in/{i}", text) for i, text in enumerate(contents)]
    schema = "file_path string, file_text string"
    for batch in (files[:2], files[2:]):
        create_df(spark, schema, batch).write.mode("append").parquet(
            str(tmp_path / "files")
        )
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "files"))
        table = landing.ingest_by_name(stream, lake)
    simulate_crash_before_commit(table.checkpoint)
    landing.ingest_by_name(stream, lake)
    assert sorted(
        spark.table(table.sql_name)
        .select("fod_id", "fuel_type", "other_fields")
        .collect()
    ) == [
        ("1", None, None),
        ("2", "grass", None),
        ("3", None, None),
        ("4", None, [("wind_speed", "12"), ("fod_id", "5"), (None, "x")]),
    ]


def test_retry_after_crash_before_log_write_preserves_counts(
    spark, lake, lines, monkeypatch
):
    def insert_then_crash(df, table):
        append(df, table)
        raise ConnectionError

    delivery = lines((FIRST, "a", "1"), (FIRST, "b", "2"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(silver, "insert_rows", insert_then_crash)
        silver.load_deliveries_atomically(delivery, lake)
    assert_rows(
        read_table(spark, silver.load_deliveries_atomically(delivery, lake)),
        [(FIRST, "loaded", 2, 0, 2)],
    )
    assert read_table(spark, silver.silver_table(lake)).count() == 2


def test_out_of_order_and_replayed_corrections_keep_latest_record(spark, lake, lines):
    history = create_df(
        spark,
        to_ddl(SILVER_SCHEMA),
        [(FIRST, FIRST, 40.0, -120.0, fod_id) for fod_id in "ab"],
    )
    archive.initialize_corrected_archive(history, lake)
    batches = [
        [(THIRD, "a", "2"), (THIRD, "b", "1"), (THIRD, "c", "3")],
        [(SECOND, "b", "3"), (THIRD, "c", "2")],
    ]
    batch_dfs = [
        lines(*batch).withColumn("line_id", F.lit(i)) for i, batch in enumerate(batches)
    ]
    for run_no, bronze in enumerate(replay_as_stream(batch_dfs), start=1):
        outcomes_table = archive.apply_corrections(bronze, lake, run_no)
    table = archive.corrected_archive_table(lake)
    files_before = list_data_files(lake.root)
    simulate_crash_before_commit(table.checkpoint)
    for run_no in (3, 4):
        archive.apply_corrections(bronze, lake, run_no)
    assert list_data_files(lake.root) == files_before
    stored_df = spark.table(table.sql_name).select("fod_id", "discovery_date")
    assert_rows(stored_df, [("a", SECOND), ("b", FIRST), ("c", SECOND)])
    assert_rows(
        spark.table(outcomes_table.sql_name).select("run_no", "fod_id", "outcome"),
        [
            (1, "a", "updated"),
            (1, "b", "unchanged"),
            (1, "c", "inserted"),
            (2, "b", "stale"),
            (2, "c", "updated"),
        ],
    )


def test_incidents_move_between_snapshot_and_archive(spark, lake):
    def store_and_get_ids(records, day):
        stored_dfs = incidents.store_open_and_closed(
            create_df(spark, to_ddl(incidents.RECORD_SCHEMA), records), lake, day
        )
        return [[row.incident_id for row in df.collect()] for df in stored_dfs]

    records = [(1, FIRST, 1, FIRST, None, None), (2, FIRST, 1, FIRST, FIRST, None)]
    assert store_and_get_ids(records, FIRST) == [[1], [2]]
    records += [(1, SECOND, 2, FIRST, SECOND, None), (2, SECOND, 2, FIRST, None, None)]
    assert (
        store_and_get_ids(records, SECOND)
        == store_and_get_ids(records, SECOND)
        == [[2], [1]]
    )
