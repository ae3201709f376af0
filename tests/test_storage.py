"""Tests for table storage, merges and scratch paths."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from cinderlake.schemas import to_ddl
from cinderlake.sources.tables import read_partitions, read_table
from cinderlake.storage.catalog import add_columns, register_table
from cinderlake.storage.layout import GRAINS, Partitioning
from cinderlake.storage.merges import (
    insert_new_keys,
    read_match_candidates,
    replace_groups,
    upsert_archive,
    write_snapshot,
)
from cinderlake.storage.scratch import scratch_path
from cinderlake.storage.writes import append
from tests.helpers import assert_rows, list_data_files, get_executed_plan, create_df

COLUMNS = {"id": "string", "day": "date", "size": "double"}
JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 5) for month in (1, 2, 3, 4))


@pytest.fixture
def table(lake):
    return lake.dated_table("mart", "things", COLUMNS, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, to_ddl(COLUMNS), values)


@pytest.mark.parametrize("grain", GRAINS)
def test_registered_table_returns_same_rows_by_name_and_by_path(
    spark, lake, rows, grain
):
    table = replace(lake, grain=grain).dated_table("mart", "things", COLUMNS, "day")
    expected = [
        ("a", JANUARY, 1.0),
        ("a", JANUARY, 1.0),
        ("b", MARCH, None),
        ("c", None, 2.0),
    ]
    append(rows(*expected), table)
    register_table(spark, table)
    register_table(spark, table)
    assert_rows(spark.table(table.sql_name).select(*COLUMNS), expected)
    assert_rows(read_table(spark, table), expected)


def test_register_table_rejects_conflicting_location_or_partitioning(
    spark, table, rows, tmp_path
):
    append(rows(("a", JANUARY, 1.0)), table)
    register_table(spark, table)
    with pytest.raises(ValueError, match="already names"):
        register_table(spark, replace(table, root=str(tmp_path / "elsewhere")))
    with pytest.raises(ValueError, match="not partitioned by"):
        register_table(spark, replace(table, partitioning=Partitioning("day", "month")))


def test_added_column_is_null_for_existing_rows(spark, table, rows):
    append(rows(("a", JANUARY, 1.0)), table)
    register_table(spark, table)
    add_columns(spark, table, {"note": "string"})
    evolved_table = add_columns(spark, table, {"note": "string"})
    append(rows(("b", MARCH, 2.0)).selectExpr("*", "'new' AS note"), evolved_table)
    register_table(spark, evolved_table)
    assert_rows(
        spark.table(table.sql_name).select("id", "note"), [("a", None), ("b", "new")]
    )


def test_insert_only_merge_reads_only_affected_partitions(spark, table, rows):
    append(rows(("a", JANUARY, None), ("b", FEBRUARY, 1.0), ("c", None, 1.0)), table)
    # Corrupt this partition so that any attempt to read it fails.
    for file in list_data_files(f"{table.folder}/day={FEBRUARY}"):
        file.write_bytes(b"not a Parquet file")
    batch = rows(
        ("x", JANUARY, None), ("z", MARCH, 2.0), ("y", MARCH, 2.0), ("w", None, 1.0)
    )
    for source_df in (batch, batch, rows()):
        insert_new_keys(source_df, table, ["day", "size"], ["id"])
    stored_df = read_partitions(spark, table, [str(JANUARY), str(MARCH), None])
    assert_rows(stored_df, [("a", JANUARY, None), ("y", MARCH, 2.0), ("c", None, 1.0)])


def test_small_batch_is_compared_only_to_stored_rows_with_matching_keys(
    spark, table, rows
):
    append(
        rows(
            ("n", JANUARY, None), *(("s", JANUARY, float(size)) for size in range(100))
        ),
        table,
    )
    batch = rows(("a", JANUARY, -0.0), ("b", JANUARY, None), ("c", JANUARY, 0.5))
    keys = ["day", "size"]
    assert_rows(
        read_match_candidates(batch, table, keys, {str(JANUARY): 3}),
        [("s", JANUARY, 0.0), ("n", JANUARY, None)],
    )
    insert_new_keys(batch, table, keys)
    assert_rows(read_table(spark, table).filter("id < 'n'"), [("c", JANUARY, 0.5)])


def test_large_batch_is_not_broadcast(spark, table, rows, monkeypatch):
    monkeypatch.setattr("cinderlake.storage.merges.MAX_BROADCAST_KEYS", 1)
    append(rows(*(("s", JANUARY, float(size)) for size in range(100))), table)
    batch = rows(("a", JANUARY, 1.0), ("b", JANUARY, 2.0))
    assert "Broadcast" not in get_executed_plan(
        read_match_candidates(batch, table, ["day", "size"], {str(JANUARY): 2})
    )


def test_staged_files_from_killed_job_are_not_committed_by_next_job(spark, table, rows):
    batch = rows(("a", JANUARY, 1.0))
    batch.drop("day").write.parquet(
        f"{table.folder}/_temporary/0/task_202301010000_0001_m_000000/day={JANUARY}"
    )
    insert_new_keys(batch, table, ["day", "size"])
    assert_rows(read_table(spark, table), [("a", JANUARY, 1.0)])


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, table, rows):
    day_by_id = {"a": JANUARY, "b": FEBRUARY, "c": MARCH, "d": MARCH, "n": None}
    append(rows(*((row_id, day, 1.0) for row_id, day in day_by_id.items())), table)
    untouched_files = list_data_files(f"{table.folder}/day={FEBRUARY}")
    updates = [
        ("a", APRIL, None),
        ("b", FEBRUARY, 1.0),
        ("c", APRIL, 1.0),
        ("e", APRIL, 3.0),
        ("n", APRIL, 1.0),
    ]
    changes = upsert_archive(rows(*updates), table, ["id"])
    assert dict(changes.select("id", "outcome").collect()) == {
        **dict.fromkeys("acn", "updated"),
        "e": "inserted",
    }
    assert_rows(read_table(spark, table), [*updates, ("d", MARCH, 1.0)])
    assert list_data_files(f"{table.folder}/day={FEBRUARY}") == untouched_files

    files_before = list_data_files(table.folder)
    assert upsert_archive(rows(*updates), table, ["id"]).isEmpty()
    assert list_data_files(table.folder) == files_before


def test_upsert_completes_interrupted_move_between_partitions(spark, table, rows):
    append(rows(("a", JANUARY, 1.0), ("a", MARCH, 2.0)), table)
    upsert_archive(rows(("a", MARCH, 2.0)), table, ["id"])
    assert_rows(read_table(spark, table), [("a", MARCH, 2.0)])


def test_replace_groups_reports_net_changes(spark, table, rows):
    append(
        rows(
            ("a", JANUARY, 1.0),
            ("a", FEBRUARY, None),
            ("b", JANUARY, 1.0),
            ("c", MARCH, 1.0),
        ),
        table,
    )
    groups = create_df(spark, "id string", [("a",), ("c",)])
    replacements = [("a", FEBRUARY, None), ("a", APRIL, 1.0)]
    assert_rows(
        replace_groups(groups, rows(*replacements), table),
        [
            ("a", JANUARY, 1.0, "removed"),
            ("c", MARCH, 1.0, "removed"),
            ("a", APRIL, 1.0, "added"),
        ],
    )
    assert_rows(read_table(spark, table), [*replacements, ("b", JANUARY, 1.0)])


def test_write_snapshot_overwrites_only_the_snapshot_date(spark, table, rows):
    write_snapshot(
        rows(("a", None, 2.0), ("a", None, 1.0)), table, ["id"], JANUARY, ["size"]
    )
    write_snapshot(rows(("a", None, 3.0), ("b", None, 3.0)), table, ["id"], MARCH)
    write_snapshot(rows(("b", None, 4.0)), table, ["id"], MARCH)
    assert_rows(read_table(spark, table), [("a", JANUARY, 1.0), ("b", MARCH, 4.0)])
    write_snapshot(rows(), table, ["id"], MARCH)
    assert_rows(read_table(spark, table), [("a", JANUARY, 1.0)])


def test_upsert_reads_full_rows_only_from_partitions_with_matching_keys(
    spark, table, rows
):
    append(rows(("a", JANUARY, 1.0)), table)
    # Write `size` with the wrong type so that reading it from this partition fails while the keys stay readable.
    create_df(spark, "id string, size string", [("b", "wide")]).write.parquet(
        f"{table.folder}/day={FEBRUARY}"
    )
    assert_rows(
        upsert_archive(rows(("a", MARCH, 2.0)), table, ["id"]), [("a", "updated")]
    )
    assert_rows(
        read_partitions(spark, table, [str(JANUARY), str(MARCH)]), [("a", MARCH, 2.0)]
    )


def test_read_partitions_handles_escaped_partition_values(spark, lake, rows):
    table = lake.table("mart", "named", COLUMNS, partition_by="id")
    values = ["a/b", "a,b", "a}b", "a b", "ab", None]
    append(rows(*((value, JANUARY, 1.0) for value in values)), table)
    assert_rows(
        read_partitions(spark, table, ["a/b", "a}b", None, "c"]).select("id"),
        [("a/b",), ("a}b",), (None,)],
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_spark, "rows").startswith(
        "hdfs:///shared/cinderlake-app/rows-"
    )
