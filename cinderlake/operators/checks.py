"""Data quality checks. Each is lazy and returns one row with ``expected``, ``actual`` and ``passed``."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import total
from cinderlake.operators.semantic import union_tables


class CheckFailed(Exception):
    """Raised when stored data violates a constraint that a job relies on."""


def check_row_count(df: DataFrame, expected: int | DataFrame) -> DataFrame:
    """Check that the row count equals a given number or another DataFrame's row count."""
    expected_count = (
        expected.agg(F.count("*")).scalar()
        if isinstance(expected, DataFrame)
        else F.lit(expected)
    )
    return _build_check_result(
        df.agg(F.count("*").alias("rows")), expected_count, F.col("rows")
    )


def check_unique(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Check that rows are unique on ``keys`` (all columns by default). Nulls compare as equal."""
    key_counts = df.groupBy(*(keys or df.columns)).agg(F.count("*").alias("_copies"))
    return _build_check_result(key_counts, total("_copies"), F.count("*"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that the given columns contain no nulls."""
    return _build_check_result(
        df, F.count("*"), F.count_if(reduce(and_, map(F.isnotnull, columns)))
    )


def check_grain(parent: DataFrame, child: DataFrame, exploded_col: str) -> DataFrame:
    """Check that the child's distinct row count, ignoring ``exploded_col``, equals the parent's row count."""
    return check_row_count(child.drop(exploded_col).distinct(), parent)


def check_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return every check's result, labelled by ``check_name``, regardless of failures."""
    return union_tables(
        *(
            check.select(F.lit(name).alias("check_name"), "*")
            for name, check in checks.items()
        )
    )


def enforce(checks: Mapping[str, DataFrame]) -> None:
    """Run the checks and, if any fail, raise ``CheckFailed`` listing every failure."""
    if failed := check_report(checks).filter(~F.col("passed")).collect():
        raise CheckFailed(
            "; ".join(
                f"{row.check_name}: expected {row.expected}, got {row.actual}"
                for row in failed
            )
        )


def _build_check_result(df: DataFrame, expected: Column, actual: Column) -> DataFrame:
    counts = df.select(
        expected.cast("bigint").alias("expected"), actual.alias("actual")
    )
    return counts.withColumn("passed", F.col("expected") == F.col("actual"))
