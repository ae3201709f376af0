"""Partition pruning for merges. Spark can prune by a list of literals, but cannot derive that list itself."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column


def get_affected_partitions(
    batch: DataFrame, partition_col: ColumnOrName
) -> dict[str | None, int]:
    """Return a batch's row counts keyed by partition value as a string, one entry per partition directory."""
    counts = batch.groupBy(as_column(partition_col).alias("value")).count()
    return dict(counts.select(F.col("value").cast("string"), "count").collect())


def prune_partitions(
    target: DataFrame,
    partition_col: ColumnOrName,
    affected_partitions: Collection[str | None],
) -> DataFrame:
    """Filter the target to the affected partitions. If it is partitioned by that column, other files are skipped."""
    partition_col = as_column(partition_col)
    is_affected = partition_col.cast("string").isin(
        [value for value in affected_partitions if value is not None]
    )
    return target.filter(
        is_affected | partition_col.isNull()
        if None in affected_partitions
        else is_affected
    )
