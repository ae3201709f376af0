"""Tests for quarantine replay and delivery rollback. All records, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from cinderlake.plans import repairs
from cinderlake.plans.bronze import bronze_table
from cinderlake.plans.silver import import_history, silver_table
from cinderlake.schemas import SILVER_SCHEMA, to_ddl
from cinderlake.sources.tables import read_table
from cinderlake.storage.writes import append
from tests.helpers import assert_rows, list_data_files, create_df, create_report_lines

FIRST, SECOND, THIRD = (date(2022, 1, day) for day in (1, 2, 3))
VALID_RECORD = {
    "fire_year": "2022",
    "discovery_doy": "1",
    "latitude": "40",
    "longitude": "-120",
}


def test_quarantine_replay_recovers_records_from_fallback_fields_idempotently(
    spark, lake
):
    silver = import_history(
        create_df(spark, to_ddl(SILVER_SCHEMA), [(FIRST, FIRST, 40.0, -120.0, "old")]),
        lake,
    )
    malformed_overrides = [
        {
            "fod_id": "a",
            "fire_year": "20x2",
            "discovery_date": "2459581.5",
            "cont_doy": "0",
            "cont_date": "2459583.4",
        },
        {"fod_id": "b", "latitude": "", "shape": "POINT (-1 40.0)"},
        {"fod_id": "c", "longitude": None, "shape": "POINT (-120  40)"},
        {"fod_id": "d", "discovery_doy": "366", "discovery_date": "1e30"},
    ]
    malformed_df = create_report_lines(
        spark, *(VALID_RECORD | fields for fields in malformed_overrides)
    )
    quarantine = lake.table("silver", "refused_lines", dict(malformed_df.dtypes))
    append(malformed_df, quarantine)
    for expected_outcome in ("inserted", "duplicate"):
        outcomes_df = repairs.replay_quarantine(spark, quarantine, silver).select(
            "fod_id", "outcome", "cont_date"
        )
        assert_rows(
            outcomes_df,
            [
                ("a", expected_outcome, THIRD),
                ("b", "duplicate", FIRST),
                *((fod_id, "refused", None) for fod_id in "cd"),
            ],
        )
    assert_rows(
        spark.table(silver.sql_name).select("fod_id", "discovery_date"),
        [("old", FIRST), ("a", SECOND)],
    )
    assert read_table(spark, quarantine).count() == len(malformed_overrides)


def test_rollback_promotes_later_duplicates_and_persists_across_loads(spark, lake):
    def load_deliveries(*records):
        overrides = (
            dict(zip(("extraction_date", "fod_id", "discovery_doy"), record))
            for record in records
        )
        repairs.load_reversible_deliveries(
            create_report_lines(
                spark, *(VALID_RECORD | record for record in overrides)
            ),
            lake,
        )

    gold = repairs.reversible_gold_table(lake)
    load_deliveries(
        (FIRST, "a", "1"),
        (FIRST, "b", "2"),
        (FIRST, "x", "366"),
        (SECOND, "c", "1"),
        (SECOND, "d", "3"),
    )
    unaffected_files = {
        file
        for file in list_data_files(lake.root)
        if file.parent.name == f"discovery_date={THIRD}"
    }
    changes_df = repairs.roll_back_delivery(spark, lake, FIRST).select(
        "fire_id", "outcome"
    )
    assert_rows(changes_df, [("a", "removed"), ("b", "removed"), ("c", "added")])
    files = list_data_files(lake.root)
    assert len(unaffected_files & files) == 2
    assert (
        repairs.roll_back_delivery(spark, lake, FIRST).isEmpty()
        and list_data_files(lake.root) == files
    )

    load_deliveries((THIRD, "e", "2"), (THIRD, "f", "1"))
    expected = [("c", FIRST), ("e", SECOND), ("d", THIRD)]
    assert_rows(
        spark.table(silver_table(lake).sql_name).select("fod_id", "discovery_date"),
        expected,
    )
    assert_rows(spark.table(gold.sql_name).select("fire_id", "fire_date"), expected)
    assert_rows(read_table(spark, bronze_table(lake)).select("fod_id"), zip("cdef"))
    assert spark.table(f"{lake.prefix}silver.fires_quarantine").isEmpty()


def test_rollback_rejects_deliveries_appended_by_stream(spark, lake):
    Path(bronze_table(lake).commit_log).mkdir(parents=True)
    with pytest.raises(ValueError, match="cannot be replaced"):
        repairs.roll_back_delivery(spark, lake, FIRST)
