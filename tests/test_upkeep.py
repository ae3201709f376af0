"""Tests for compaction and detection of expired orphan files."""

import os
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from cinderlake.schemas import to_ddl
from cinderlake.sources.tables import read_table, read_table_stream
from cinderlake.storage.upkeep import (
    compact,
    compacted_table,
    read_compacted,
    read_current,
    run_maintenance,
    find_orphan_files,
)
from cinderlake.storage.writes import append, replace_partitions, write_empty_partitions
from cinderlake.streaming.sinks import append_stream
from tests.helpers import (
    assert_rows,
    list_data_files,
    create_df,
    collect_row_counts,
    get_write_task_metrics,
)

COLUMNS = {"id": "int", "day": "date"}
DAYS = (date(2022, 1, 1), date(2022, 1, 2), None)


@pytest.fixture
def fragmented(spark, lake):
    table = lake.dated_table("mart", "things", COLUMNS, "day")
    for _ in range(4):
        append(
            create_df(
                spark,
                to_ddl(COLUMNS),
                [(row_id, day) for row_id in (1, 1, None) for day in DAYS],
            ),
            table,
        )
    return table


def get_files_expired_by_tomorrow(spark, table):
    expired_df = find_orphan_files(
        spark, table, datetime.now(timezone.utc) + timedelta(days=1)
    )
    return {Path(row.file_path.removeprefix("file:")) for row in expired_df.collect()}


def test_small_partitions_are_compacted_to_one_file_with_same_rows(spark, fragmented):
    files_before = list_data_files(fragmented.folder)
    assert compact(spark, fragmented) == len(DAYS)
    assert len(list_data_files(compacted_table(fragmented).folder)) == len(DAYS)
    assert collect_row_counts(read_compacted(spark, fragmented)) == collect_row_counts(
        read_table(spark, fragmented)
    )
    assert list_data_files(fragmented.folder) == files_before


def test_large_partitions_are_compacted_to_target_file_size(spark, fragmented):
    compact(
        spark,
        fragmented,
        target_bytes=3
        * max(file.stat().st_size for file in list_data_files(fragmented.folder)),
    )
    files_per_partition = Counter(
        file.parent for file in list_data_files(compacted_table(fragmented).folder)
    )
    assert list(files_per_partition.values()) == [2] * len(DAYS)
    assert collect_row_counts(read_compacted(spark, fragmented)) == collect_row_counts(
        read_table(spark, fragmented)
    )


def test_large_file_is_written_without_buffering_rows_in_memory(spark, lake, tmp_path):
    table = lake.table("mart", "large", COLUMNS)
    append(
        spark.range(50_000).selectExpr("int(id) AS id", "DATE '2022-01-01' AS day"),
        table,
    )
    assert get_write_task_metrics(
        spark, tmp_path / "log", lambda: compact(spark, table)
    ) == [(50_000, 0)]
    assert collect_row_counts(read_compacted(spark, table)) == collect_row_counts(
        read_table(spark, table)
    )


def test_partitions_share_a_write_task_only_up_to_size_limit(
    spark, lake, tmp_path, monkeypatch
):
    table = lake.dated_table("mart", "daily", COLUMNS, "day")
    num_days = 4 * spark.sparkContext.defaultParallelism
    append(
        create_df(
            spark,
            to_ddl(COLUMNS),
            [(1, DAYS[0] + timedelta(days=offset)) for offset in range(num_days)],
        ),
        table,
    )
    file_bytes = max(file.stat().st_size for file in list_data_files(table.folder))
    monkeypatch.setattr(
        "cinderlake.storage.upkeep._SHARED_TASK_BYTES", file_bytes * 5 // 2
    )
    task_metrics = get_write_task_metrics(
        spark, tmp_path / "log", lambda: compact(spark, table)
    )
    assert [row_count for row_count, _ in task_metrics] == [2] * (num_days // 2)
    assert len(list_data_files(compacted_table(table).folder)) == num_days


def test_only_partitions_with_new_rows_are_rewritten(spark, fragmented):
    compact(spark, fragmented)
    assert compact(spark, fragmented) == 0
    files_before = list_data_files(compacted_table(fragmented).folder)
    append(create_df(spark, to_ddl(COLUMNS), [(2, DAYS[0]), (3, None)]), fragmented)
    report = run_maintenance(spark, fragmented)
    assert (report.partitions_written, report.expired_count) == (2, 0)
    assert collect_row_counts(read_compacted(spark, fragmented)) == collect_row_counts(
        read_table(spark, fragmented)
    )
    assert [
        file.parent.name
        for file in files_before & list_data_files(compacted_table(fragmented).folder)
    ] == [f"day={DAYS[1]}"]
    assert get_files_expired_by_tomorrow(spark, fragmented) == set()


def test_incremental_compaction_returns_each_row_once_by_name_and_by_path(spark, lake):
    table = lake.table("mart", "growing", COLUMNS)
    expected = []
    compacted = compacted_table(table)
    for row_id in range(4):
        expected.append((row_id, DAYS[0]))
        append(create_df(spark, to_ddl(COLUMNS), expected[-1:]), table)
        assert_rows(read_current(spark, table), expected)
        compact(spark, table)
        for df in (
            read_current(spark, table),
            spark.table(compacted.sql_name),
            spark.read.parquet(compacted.folder),
        ):
            assert_rows(df.select(*COLUMNS), expected)
    assert len(list_data_files(compacted.folder)) == 1


def test_read_current_skips_already_compacted_source_files(spark, fragmented):
    expected = collect_row_counts(read_table(spark, fragmented))
    compact(spark, fragmented)
    for file in list_data_files(fragmented.folder):
        # Corrupt the file but preserve its modification time.
        original_stat = file.stat()
        file.write_bytes(b"not a Parquet file")
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert collect_row_counts(read_current(spark, fragmented)) == expected


def test_interrupted_compaction_does_not_duplicate_rows(spark, fragmented, monkeypatch):
    compact(spark, fragmented)
    append(create_df(spark, to_ddl(COLUMNS), [(2, DAYS[0])]), fragmented)
    expected = collect_row_counts(read_table(spark, fragmented))
    with monkeypatch.context() as patch:
        patch.setattr("cinderlake.storage.filesystem.write_text", lambda *_: None)
        compact(spark, fragmented)
    assert collect_row_counts(read_current(spark, fragmented)) == expected
    assert compact(spark, fragmented) == 1
    assert collect_row_counts(read_compacted(spark, fragmented)) == expected


def test_compacted_table_is_rebuilt_after_source_partitions_are_overwritten(
    spark, fragmented
):
    compact(spark, fragmented)
    replace_partitions(create_df(spark, to_ddl(COLUMNS), [(2, DAYS[0])]), fragmented)
    write_empty_partitions(spark, fragmented, [str(DAYS[1])])
    expected = collect_row_counts(read_table(spark, fragmented))
    assert collect_row_counts(read_current(spark, fragmented)) == expected
    assert compact(spark, fragmented) == 2
    assert collect_row_counts(read_compacted(spark, fragmented)) == expected


def test_staged_files_from_killed_write_expire(spark, fragmented):
    staging_dir = f"{fragmented.folder}/_temporary/7/task_202301010000_0001_m_000000/day={DAYS[0]}"
    create_df(spark, "id int", [(1,)]).coalesce(1).write.parquet(staging_dir)
    assert run_maintenance(spark, fragmented).expired_count == 0
    assert get_files_expired_by_tomorrow(spark, fragmented) == list_data_files(
        staging_dir
    )


def test_uncommitted_stream_file_is_skipped_by_compaction_and_expires(
    spark, lake, fragmented
):
    sink_table = replace(lake, root=f"{lake.root}/_lake/.zone").table(
        "mart", "streamed", COLUMNS
    )
    append_stream(read_table_stream(spark, fragmented), sink_table)
    orphan_file = shutil.copy(
        min(list_data_files(sink_table.folder)),
        Path(sink_table.folder) / "part-uncommitted.parquet",
    )
    compact(spark, sink_table)
    assert collect_row_counts(read_compacted(spark, sink_table)) == collect_row_counts(
        read_table(spark, fragmented)
    )
    assert get_files_expired_by_tomorrow(spark, sink_table) == {orphan_file}
