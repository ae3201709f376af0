"""Tests for totals and activity time series, using synthetic fires and hand-computed expected rows."""

from datetime import date

import pytest

from cinderlake.plans import activity, quality, totals
from cinderlake.schemas import SILVER_SCHEMA, to_ddl
from tests.helpers import assert_rows, create_df, create_report_lines

JAN = {day: date(2022, 1, day) for day in range(1, 32)}
FIELDS = (
    "fod_id",
    "state",
    "fire_year",
    "discovery_doy",
    "cont_doy",
    "fire_size",
    "nwcg_reporting_unit_id",
)


@pytest.fixture
def lines(spark):
    """Return report lines for five fires. The first is corrected from 900 acres to 30, the last to an invalid size."""
    rows = [
        ("9", "CA", "2022", "1", "3", "900", "A"),
        ("9", "ca ", "2022", "1", "3", "30", "a"),
        ("10", "CA", "2022.0", "3", "4", "30.0", "A"),
        ("11", "CA", "2022", "40", "", "0", "B"),
        ("12", "CA", "2021", "31", "2", "40", "B"),
        ("13", "OR", "2022", "1", "", "5", "X"),
        ("13", "OR", "2022", "1", "", "-1", "X"),
    ]
    complex_names = {"9": "big  ridge", "10": " Big Ridge", "13": "BIG RIDGE"}
    return create_report_lines(
        spark,
        *(
            dict(zip(FIELDS, row), complex_name=complex_names.get(row[0]))
            for row in rows
        )
    )


@pytest.fixture
def history(spark):
    """Return fires at one location: days 1-2 (duplicated), day 3, days 9-10 (corrected) and one with reversed dates."""
    date_ranges = [
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", 3, 3),
        ("c", 9, 9),
        ("c", 9, 10),
        ("d", 20, 4),
    ]
    return create_df(
        spark,
        to_ddl(SILVER_SCHEMA),
        [
            (JAN[start], JAN[end], 0.5, -0.5, fod_id)
            for fod_id, start, end in date_ranges
        ],
    )


def test_largest_fires_use_latest_record_and_break_ties_lexicographically(lines):
    largest_fires = totals.get_largest_per_state(lines, count=2).select(
        "fire_year", "size_rank", "fod_id"
    )
    assert_rows(largest_fires, [(2022, 1, "10"), (2022, 2, "9"), (2021, 1, "12")])


def test_monthly_counts_are_compared_year_over_year(lines):
    assert_rows(
        totals.compute_year_over_year(lines),
        [
            ("CA", date(2021, 1, 1), 1, 1, 0, None),
            ("CA", JAN[1], 2, 2, 1, 2.0),
            ("CA", date(2022, 2, 1), 1, 3, 0, None),
            ("OR", JAN[1], 1, 1, 0, None),
        ],
    )


def test_peak_load_counts_same_day_end_and_start_as_overlap(lines):
    expected = [
        ("A", 2, 2, JAN[3], 4),
        ("B", 1, 1, date(2022, 2, 9), 1),
        ("X", 1, 1, JAN[1], 1),
    ]
    assert_rows(totals.compute_peak_loads(lines), expected)


def test_equal_sizes_can_fall_in_different_percentile_bands(lines):
    expected = [
        (25, 1, 40, 40, 0.4),
        (50, 1, 30, 30, 0.7),
        (75, 1, 30, 30, 1),
        (100, 1, 0, 0, 1),
    ]
    assert_rows(totals.compute_area_concentration(lines), expected)


def test_complexes_are_grouped_by_normalized_name(lines):
    assert_rows(
        totals.aggregate_complexes(lines), [("BIG RIDGE", 2022, 3, 60.0, "CA,OR", "10")]
    )


def test_rollup_counts_each_unit_once_in_cyclic_hierarchy(spark, lines):
    units = create_df(
        spark,
        "unit_id string, parent_unit_id string",
        [("A", "B"), ("B", "C"), ("C", "B"), ("D", "gone")],
    )
    expected = [
        ("A", 1, 2, 2, 60),
        ("B", 3, 2, 4, 100),
        ("C", 3, 0, 4, 100),
        ("D", 1, 0, 0, 0),
    ]
    assert_rows(totals.roll_up_units(lines, units), expected)


def test_reconciliation_counts_duplicate_receipts_once(spark):
    lines = create_report_lines(
        spark, *({"file_id": file_id} for file_id in (1, 1, 2, 3, 3, 4, 5))
    )
    receipt_rows = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 2, 1),
        (3, 2, 1),
        (4, 3, 1),
        (5, 4, 1),
        (6, 4, None),
        (7, 6, 1),
    ]
    receipts = create_df(
        spark, "receipt_id long, file_id long, declared_rows int", receipt_rows
    )
    reconciled_df = quality.reconcile_line_counts(
        lines, receipts.selectExpr("*", "DATE '2023-01-01' AS extraction_date")
    )
    statuses = ["ok", "short", "over", "unstated", "no_receipt", "no_file"]
    assert_rows(reconciled_df.select("file_id", "status"), enumerate(statuses, start=1))


def test_streak_continues_when_fire_starts_next_day(history):
    assert_rows(
        activity.find_streaks(history),
        [(0, -1, JAN[1], JAN[3], 3, 2), (0, -1, JAN[9], JAN[10], 2, 1)],
    )


def test_reburns_count_distinct_days_and_include_rows_with_reversed_dates(history):
    assert_rows(activity.find_reburns(history), [(32, -32, 4, JAN[1], JAN[20], 2, 11)])


def test_season_bounds_use_distinct_fire_days(history):
    assert_rows(
        activity.compute_season_bounds(history),
        [(0, -1, 2022, 5, JAN[1], JAN[3], JAN[10], 10)],
    )


def test_rolling_weekly_activity_includes_days_without_fires(history):
    daily_counts = [1, 1, 1, 0, 0, 0, 0, 0, 1, 1]
    rolling_sums = [1, 2, 3, 3, 3, 3, 3, 2, 2, 2]
    rolling_distinct_fires = [1, 1, 2, 2, 2, 2, 2, 2, 2, 1]
    rolling_means = (total / 7 for total in rolling_sums)
    assert_rows(
        activity.rolling_weekly_activity(history),
        zip(JAN.values(), daily_counts, rolling_means, rolling_distinct_fires),
    )
