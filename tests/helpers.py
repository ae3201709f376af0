"""Shared test utilities and assertions."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinderlake.queries import with_shared_ctes
from cinderlake.schemas import RAW_SCHEMA, to_ddl


def supplied(scale: str) -> str:
    """Return the directory of the test dataset with the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that its tasks don't need a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_report_lines(spark: SparkSession, *lines: dict) -> DataFrame:
    """Create raw report lines from partial records. By default they share one file and are numbered from 0."""
    columns = {
        "line_id": "bigint",
        "extraction_date": "date",
        "file_id": "bigint",
        "file_source": "string",
        **RAW_SCHEMA,
    }
    defaults = {"extraction_date": date(2023, 1, 1), "file_id": 1}
    records = (
        {"line_id": line_id, **defaults, **fields}
        for line_id, fields in enumerate(lines)
    )
    return create_df(
        spark, to_ddl(columns), [tuple(map(record.get, columns)) for record in records]
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable, schema_ddl: str, rows
) -> list:
    """Apply a column function to each row of arguments and return the results in order."""
    input_df = create_df(spark, schema_ddl, rows)
    return [row[0] for row in input_df.select(function(*input_df.columns)).collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected) -> None:
    assert collect_row_counts(df) == Counter(expected)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_write_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run a job with event logging and return (rows written, peak execution memory) per task that wrote rows."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    metrics = (event["Task Metrics"] for event in events if "Task Metrics" in event)
    tasks = (
        (task["Output Metrics"]["Records Written"], task["Peak Execution Memory"])
        for task in metrics
    )
    return [
        (rows_written, peak_memory)
        for rows_written, peak_memory in tasks
        if rows_written
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB with the shared CTEs available and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(sql)).fetchall()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result. Doubles may differ slightly due to summation order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(result) == _get_column_types(expected), (
        _get_column_types(result),
        _get_column_types(expected),
    )
    assert result.num_rows == expected.num_rows, (result.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, type_names))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).columns
    normalized = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def simulate_crash_before_commit(checkpoint_dir: str) -> None:
    """Delete a streaming checkpoint's latest commit to simulate a crash just after that batch was written."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
