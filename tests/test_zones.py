"""Integration tests for the bronze, silver and gold jobs, using synthetic files that include malformed records."""

import os
from datetime import date
from inspect import signature

import pytest
from pyspark.errors import StreamingQueryException

from cinderlake.__main__ import parse_options
from cinderlake.plans.bronze import bronze_table, ingest
from cinderlake.plans.gold import expand, gold_table, read_gold
from cinderlake.plans.jobs import JOB_NAMES, check_zones, run_job
from cinderlake.plans.silver import cleanse, silver_cleanse_fires, silver_table
from cinderlake.schemas import SOURCE_FIELDS
from cinderlake.sources.tables import read_table
from cinderlake.storage.layout import Lakehouse
from cinderlake.storage.upkeep import read_compacted
from tests.helpers import assert_rows, simulate_crash_before_commit, collect_row_counts

ZONES = (bronze_table, silver_table, gold_table)
FIELDS = ("fod_id", "fire_year", "discovery_doy", "cont_doy", "latitude", "longitude")
FIRST_BATCH = [
    "1,2022,1,3,40.5,-120.5",
    "2,2022,1,3,40.50,-120.5",
    "3,2022,10,,41,-121",
    "4,2020,59,61,42,-122",
    "5,2020,366,366,43,-123",
    "6,2021,364,2,44,-124",
    "7,2022,5,5,abc,-120",
    "8,2022,5,5,,-120",
]
SECOND_BATCH = [
    "0,2022,1,3,40.5,-120.5",
    "9,2022,5,5,xyz,-120",
    "3,2022,10,11,41,-121",
    "10,1999,100,100,35,-110",
]


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


def write_raw_text(raw_dir, extraction_date, text, name="export.csv"):
    path = raw_dir / "fires" / extraction_date / "in" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\t".join(SOURCE_FIELDS).upper() + "\n" + text, newline="")
    return path


def write_raw_batch(raw_dir, extraction_date, lines, name="export.csv"):
    records = (dict(zip(FIELDS, line.split(","))) for line in lines)
    text = "\n".join(
        "\t".join(record.get(field, "") for field in SOURCE_FIELDS)
        for record in records
    )
    return write_raw_text(raw_dir, extraction_date, text, name)


def run_all_jobs(spark, raw_dir, lake):
    """Run the bronze, silver and gold jobs and return each table's row count, read through the catalog."""
    for job in JOB_NAMES:
        run_job(spark, job, str(raw_dir), lake)
    return [read_table(spark, table(lake).sql_name).count() for table in ZONES]


def test_late_duplicate_and_corrected_records_reach_gold_exactly_once(spark, raw, lake):
    assert run_all_jobs(spark, raw, lake) == [0, 0, 0]
    write_raw_batch(raw, "2023-01-02", FIRST_BATCH)
    assert run_all_jobs(spark, raw, lake) == [8, 6, 10]
    # A file can keep an old modification time when it is moved into the raw zone.
    os.utime(write_raw_batch(raw, "2023-01-01", SECOND_BATCH), (1e9, 1e9))
    assert run_all_jobs(spark, raw, lake) == [12, 8, 13]
    assert run_all_jobs(spark, raw, lake) == [12, 8, 13]

    gold_df = read_table(spark, gold_table(lake))
    assert dict(gold_df.groupBy("fire_id").count().collect()) == {
        "1": 3,
        "3": 3,
        "4": 3,
        "5": 1,
        "6": 1,
        "7": 1,
        "10": 1,
    }
    assert_rows(
        gold_df.filter("fire_date IS NULL OR latitude IS NULL").select("fire_id"),
        [("6",), ("7",)],
    )
    assert collect_row_counts(
        read_compacted(spark, gold_table(lake))
    ) == collect_row_counts(gold_df)
    failed_checks_df = check_zones(spark, lake, delivered=11).filter("NOT passed")
    assert_rows(failed_checks_df, [("bronze_row_count", 11, 12, False)])


def test_replaying_first_batch_is_idempotent_for_all_jobs(spark, raw, lake):
    write_raw_batch(raw, "2023-01-01", [*FIRST_BATCH, "11,2022,366,,40,-120"])
    counts_before = run_all_jobs(spark, raw, lake)
    for table in ZONES:
        simulate_crash_before_commit(table(lake).checkpoint)
    assert run_all_jobs(spark, raw, lake) == counts_before == [9, 6, 10]
    quarantine_df = spark.table(f"{lake.prefix}silver.fires_quarantine")
    assert_rows(
        quarantine_df.select("fod_id", "extraction_date", "reason"),
        [("11", "2023-01-01", "bad_discovery_date")],
    )


def test_ingest_maps_columns_by_position_and_records_lineage(spark, raw, lake):
    write_raw_text(
        raw,
        "2023-01-01",
        '1\t" a\t""b"" "\r\n\n2\t""\tc\\' + "\tx" * 40,
        name="a b.csv",
    )
    write_raw_text(raw, "2023-01-01", "3", name="_partial.csv")
    ingest(spark, str(raw), lake)
    bronze_df = read_table(spark, bronze_table(lake))
    assert_rows(
        bronze_df.select("objectid", "fod_id", "fpa_id", "shape", "extraction_date"),
        [
            ("1", ' a\t"b" ', None, None, "2023-01-01"),
            ("2", None, "c\\", "x", "2023-01-01"),
        ],
    )
    assert bronze_df.first().file_source.endswith("/2023-01-01/in/a%20b.csv")


def test_lookback_window_is_inclusive_and_skips_ingested_files(spark, raw, lake):
    for day in (1, 2, 4, 5):
        write_raw_batch(raw, f"2023-01-0{day}", [str(day)])

    def ingest_and_get_ids(**window_options):
        ingest(spark, str(raw), lake, **window_options)
        return sorted(
            row.fod_id for row in read_table(spark, bronze_table(lake)).collect()
        )

    assert ingest_and_get_ids(previous_days=0, as_of=date(2023, 1, 3)) == []
    assert ingest_and_get_ids(previous_days=2, as_of=date(2023, 1, 4)) == ["2", "4"]
    assert ingest_and_get_ids() == ["1", "2", "4", "5"]


@pytest.mark.parametrize(
    "line", ["9,2022,366,,1,1", "9,2022,0,,1,1", "9,abc,1,,1,1", "9,2022,1,abc,1,1"]
)
def test_strict_mode_fails_batch_on_invalid_date(spark, raw, lake, line):
    write_raw_batch(raw, "2023-01-01", [FIRST_BATCH[0], line])
    ingest(spark, str(raw), lake)
    with pytest.raises(StreamingQueryException, match="impossible dates"):
        cleanse(spark, lake, strict=True)
    assert read_table(spark, silver_table(lake)).isEmpty()


def test_roll_over_extends_fire_dates_into_next_year(spark, raw, lake):
    write_raw_batch(raw, "2023-01-01", ["6,2021,365,2,44,-124"])
    ingest(spark, str(raw), lake)
    cleanse(spark, lake, strict=True, roll_over=True, upkeep=False)
    expand(spark, lake, upkeep=False)
    fire_dates_df = read_table(spark, gold_table(lake)).select("fire_date")
    assert_rows(
        fire_dates_df, [(date(2021, 12, 31),), (date(2022, 1, 1),), (date(2022, 1, 2),)]
    )


@pytest.mark.parametrize("max_days", [None, 1, 2])
def test_deduplication_keeps_earliest_extraction_regardless_of_batching_and_mtime(
    spark, raw, lake, max_days
):
    # The latest extraction date is ingested first. The earliest spans two files, with its lowest ID in the last one.
    files = [
        (
            "2023-01-03",
            ["1,2022,1,,40,-120", "2,2022,2,,40,-120", "3,2022,3,4,40,-120"],
        ),
        ("2023-01-01", ["9,2022,1,,40,-120"]),
        ("2023-01-02", ["4,2022,1,,40,-120", "5,2022,2,,40,-120"]),
        ("2023-01-01", ["8,2022,1,,40,-120"]),
    ]
    for index, (extraction_date, lines) in enumerate(files):
        os.utime(
            write_raw_batch(raw, extraction_date, lines, f"{index}.csv"),
            (1e9 + index, 1e9 + index),
        )
    ingest(spark, str(raw), lake, max_files_per_batch=1)
    cleanse(spark, lake, upkeep=False, max_days_per_merge=max_days)
    expand(spark, lake, upkeep=False, max_files_per_batch=2)
    assert all(
        os.path.exists(f"{table(lake).checkpoint}/commits/1")
        for table in (bronze_table, gold_table)
    )
    expected = [
        (date(2022, 1, 1), "8"),
        (date(2022, 1, 2), "5"),
        (date(2022, 1, 3), "3"),
    ]
    assert_rows(
        read_table(spark, silver_table(lake)).select("discovery_date", "fod_id"),
        expected,
    )
    assert_rows(
        read_gold(spark, lake).select("discovery_date", "fire_id"),
        [*expected, expected[-1]],
    )


def test_silver_job_lists_only_affected_partitions(spark, raw, lake):
    files_metric = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    write_raw_batch(
        raw, "2023-01-01", [f"{day},2022,{day},,40,-120" for day in range(1, 41)]
    )
    ingest(spark, str(raw), lake)
    cleanse(spark, lake, upkeep=False)
    # Full partition discovery would register this dummy directory in the catalog.
    os.mkdir(f"{silver_table(lake).folder}/discovery_date=1999-01-01")
    write_raw_batch(raw, "2023-01-02", ["a,2022,1,,41,-120", "b,2022,100,,41,-120"])
    ingest(spark, str(raw), lake)
    count_before = files_metric.getCount()
    cleanse(spark, lake, upkeep=False)
    assert 0 < files_metric.getCount() - count_before < 10
    assert spark.sql(f"SHOW PARTITIONS {silver_table(lake).sql_name}").count() == 41
    assert spark.table(silver_table(lake).sql_name).count() == 42


@pytest.mark.parametrize(
    ("job", "function"), list(zip(JOB_NAMES, (ingest, cleanse, expand)))
)
def test_cli_options_match_job_signature(job, function):
    arguments = [
        job,
        "--curated",
        "folder",
        *(["--raw", "folder"] if function is ingest else []),
    ]
    common_options = {"job", "curated", "grain", "master"}
    assert set(parse_options(arguments)) - common_options == set(
        signature(function).parameters
    ) - {"spark", "lake"}


def test_jobs_and_queries_use_same_default_grain():
    defaults = {
        signature(query).parameters["grain"].default
        for query in (silver_cleanse_fires, Lakehouse)
    }
    assert defaults == {parse_options(["silver.fires", "--curated", "folder"])["grain"]}


def test_run_job_rejects_invalid_arguments(spark, lake):
    with pytest.raises(ValueError, match="Unknown job"):
        run_job(spark, "platinum.fires", "raw", lake)
    with pytest.raises(ValueError, match="raw zone"):
        run_job(spark, "bronze.fires", None, lake)
    with pytest.raises(ValueError, match="negative"):
        run_job(spark, "bronze.fires", "raw", lake, previous_days=-1)
