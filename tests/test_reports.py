"""Tests for reports and audits, using synthetic records and hand-computed expected rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from cinderlake.plans import audits, deliveries, situation, views
from tests.helpers import assert_rows, get_executed_plan, create_df, create_report_lines

JULY = {day: date(2022, 7, day) for day in range(1, 8)}
SNAPSHOT_SCHEMA = (
    "incident_id long, snapshot_date date, revision int, unit_id string, cont_date date, "
    "acres decimal(12,2), percent_contained int"
)


def test_location_validation_classifies_every_fire_and_handles_missing_outlines(spark):
    corners = ((40, -121), (41, -121), (41, -120), (40, -120))
    square = [{"latitude": lat, "longitude": lon} for lat, lon in corners]
    schema = "state string, fips_code string, outline array<struct<latitude: double, longitude: double>>"
    counties = create_df(
        spark,
        schema,
        [("CA", "001", square), ("CA", "003", None), ("CA", "005", square[:2])],
    )
    cases = [
        ("1", "40.5", "-120.5", "inside", 40.5, -120.5),
        ("001", "-120.5", "40.5", "swapped", 40.5, -120.5),
        ("1", "40.5", "120.5", "unsigned", 40.5, -120.5),
        ("1", "45", "-120.5", "outside", None, None),
        ("1", "95", "-120.5", "unlocated", None, None),
        ("3", "45", "-120.5", "no_outline", None, None),
        ("5", "45", "-120.5", "no_outline", None, None),
        ("7", "45", "-120.5", "no_county", None, None),
        (None, "45", "-120.5", "no_county", None, None),
    ]
    records = (
        dict(zip(("fips_code", "latitude", "longitude"), case)) for case in cases
    )
    lines = create_report_lines(
        spark,
        *(
            {"fod_id": str(i), "state": " ca", **record}
            for i, record in enumerate(records)
        ),
    )
    assert_rows(
        audits.validate_locations(lines, counties).drop("state", "fips_code"),
        [
            (str(i), *case[3:], float(case[1]), float(case[2]))
            for i, case in enumerate(cases)
        ],
    )


def test_orphans_are_counted_by_row_and_by_key(spark):
    child_df = create_df(spark, "key string", zip(["a", "a", "b", "b", "c", None]))
    parent_df = create_df(spark, "key string", zip(["a", "a", "d", None]))
    assert_rows(
        audits.count_orphans(child_df, F.col("key"), parent_df, F.col("key")),
        [(5, 3, 2)],
    )


def test_orphan_key_check_covers_all_nine_foreign_keys(spark, tmp_path):
    day = date(2023, 1, 1)
    fire = {"fod_id": "1", "state": "ca", "nwcg_reporting_unit_id": "u1"}
    tables = {
        "fire_reports": create_report_lines(
            spark, fire | {"fips_code": "1"}, fire | {"fips_code": "9"}, {"fod_id": "2"}
        ),
        "reporting_units": create_df(
            spark, "unit_id string, parent_unit_id string", [("U1", "U0"), ("U2", None)]
        ),
        "counties": create_df(
            spark, "state string, fips_code string", [("CA", "001"), ("OR", "009")]
        ),
        "incident_snapshots": create_df(
            spark,
            "incident_id long, fod_id string, merged_into long",
            [(1, "3", 2), (2, "", 3)],
        ),
        "incident_messages": create_df(
            spark,
            "incident_id long, unit_id string",
            [(1, "U3"), (None, "U3"), (4, "")],
        ),
        "upload_receipts": create_df(
            spark,
            "extraction_date date, file_id long",
            [(day, 1), (day, 2), (JULY[1], 1)],
        ),
        "live_files": create_df(spark, "file_path string", zip("abb")),
        "storage_files": create_df(spark, "file_path string", zip("ac")),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {
        row.link: row[1:]
        for row in audits.orphan_key_check(spark, str(tmp_path)).collect()
    } == {
        "report_to_unit": (2, 0, 0),
        "unit_to_parent": (1, 1, 1),
        "incident_to_report": (1, 1, 1),
        "incident_to_absorber": (2, 1, 1),
        "message_to_incident": (2, 1, 1),
        "message_to_unit": (2, 2, 1),
        "report_to_county": (3, 2, 2),
        "receipt_to_file": (3, 2, 2),
        "live_file_to_listing": (3, 2, 1),
    }


def test_versions_and_field_changes_are_tracked_across_deliveries(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, ""),
        ("a", 3, "X"),
        ("a", 4, "Y"),
        ("a", 5, ""),
        ("b", 1, "Z"),
        ("b", 2, "Z"),
    ]
    records = (
        {"fod_id": fod_id, "extraction_date": JULY[day], "fire_name": name}
        for fod_id, day, name in rows
    )
    lines = create_report_lines(spark, *records)
    assert_rows(
        deliveries.count_field_changes(lines).filter("fires_affected > 0"),
        [("fire_name", 1, 1, 1, 1)],
    )
    assert_rows(
        deliveries.build_version_history(lines).drop("line_id"),
        [
            ("a", 1, JULY[1], JULY[3], 2),
            ("a", 2, JULY[3], JULY[4], 1),
            ("a", 3, JULY[4], JULY[5], 1),
            ("a", 4, JULY[5], None, 1),
            ("b", 1, JULY[1], None, 2),
        ],
    )


def test_star_schema_counts_fire_days_by_quarter_and_includes_appended_rows(
    spark, tmp_path
):
    def append_report(fod_id):
        fire = {
            "fod_id": fod_id,
            "fire_year": "2022",
            "discovery_doy": "89",
            "cont_doy": "91",
            "owner_descr": "State",
        }
        create_report_lines(spark, fire).write.option(
            "path", str(tmp_path / "lines")
        ).saveAsTable("star_lines", mode="append")

    append_report("a")
    views.create_fire_day_star(spark.table("star_lines"))
    append_report("b")
    spark.catalog.refreshTable("fact_fire_day")
    expected = [
        (2022, 1, "UNKNOWN", "STATE", 4, 2),
        (2022, 2, "UNKNOWN", "STATE", 2, 2),
    ]
    report = spark.sql(views.QUARTERLY_FIRE_DAYS_SQL)
    assert_rows(report, expected)
    assert get_executed_plan(report).partition("Initial Plan")[0].count("FileScan") == 1


def test_daily_growth_forward_fills_missing_days_and_nulls(spark):
    rows = [
        (1, JULY[1], 1, "U", None, None, 10),
        (1, JULY[2], 2, "U", None, Decimal(5), None),
        (1, JULY[4], 3, "U", None, Decimal(99), 99),
        (1, JULY[4], 4, "U", None, None, 50),
        (1, JULY[6], 5, "U", JULY[6], Decimal(3), None),
    ]
    assert_rows(
        situation.compute_daily_growth(
            create_df(spark, SNAPSHOT_SCHEMA, rows + rows[:2])
        ).drop("incident_id"),
        [
            (JULY[1], False, True, None, 10, None),
            (JULY[2], False, True, 5, 10, None),
            (JULY[3], True, True, 5, 10, 0),
            (JULY[4], False, True, 5, 50, 0),
            (JULY[5], True, True, 5, 50, 0),
            (JULY[6], False, False, 3, 50, -2),
        ],
    )


def test_situation_report_distinguishes_zero_open_incidents_from_missing_snapshot(
    spark,
):
    records = [(1, "U1", None), (2, "U1", None), (3, "U2", JULY[1])]
    snapshots = create_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(id, JULY[1], 1, unit, end, Decimal(2), 0) for id, unit, end in records],
    )
    payload = '{"resources": [{"quantity": 2}, {"quantity": 2}, {"quantity": "7"}]}'
    message_rows = [
        (1, 1, "U2", payload),
        (1, 1, "U2", payload),
        (2, 1, "U2", "{cut"),
        (3, 2, "U9", payload),
    ]
    messages = create_df(
        spark,
        "message_id long, event_at timestamp, unit_id string, payload string",
        [
            (id, datetime(2022, 7, day, tzinfo=timezone.utc), unit, body)
            for id, day, unit, body in message_rows
        ],
    ).selectExpr("*", "' Dispatched' AS event_type", "1L AS incident_id")
    units = create_df(
        spark, "unit_id string, agency string", [("U1", "X"), ("U2", "Y")]
    )
    expected = [
        (JULY[1], "X", 2, 4, 0, 0),
        (JULY[1], "Y", 0, 0, 2, 4),
        (JULY[2], None, None, None, 1, 4),
    ]
    assert_rows(situation.build_situation_report(snapshots, messages, units), expected)
