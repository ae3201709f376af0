"""Deduplication within a batch and against existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName
from cinderlake.operators.semantic import union_tables


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key, treating nulls as equal. Omit ``order_by`` when duplicates are identical."""
    return top_per_key(df, keys, order_by or keys, 1, "_rank").drop("_rank")


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return dedupe(df, keys, [F.desc(name) for name in order_by])


def select_new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the rows an insert-only merge would add: the first row of each key missing from the target.

    Existing keys are deduplicated together with the batch and always take precedence. This needs one
    shuffle, which duplicates on either side cannot skew; deduplicating and then joining would need three.
    """
    existing_keys = target.select(*keys, F.lit(False).alias("_is_new"))
    combined = union_tables(batch.withColumn("_is_new", F.lit(True)), existing_keys)
    return (
        dedupe(combined, keys, ["_is_new", *order_by]).filter("_is_new").drop("_is_new")
    )
