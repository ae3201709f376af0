"""Exact ranks and percentiles computed from value counts, without collecting a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.ordered import with_preceding_aggregate
from cinderlake.operators.semantic import aggregate
from cinderlake.storage.scratch import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Return one row per key and distinct value, with the value's ascending rank within the key.

    ``copies`` counts the rows with the value, ``before`` the rows with a smaller value and ``known``
    all of the key's non-null rows. Null gets a row but does not affect the ranks. Set ``few_values``
    for low-cardinality columns, such as day counts, to compute the ranks with a single window.
    """
    counts = aggregate(
        df, [*keys, value_col], {"copies": F.count("*"), "_places": F.count(value_col)}
    )
    if few_values:
        key_window = Window.partitionBy(*keys)
        preceding_count = F.sum("_places").over(key_window.orderBy(value_col)) - F.col(
            "_places"
        )
        return counts.withColumns(
            {"before": preceding_count, "known": F.sum("_places").over(key_window)}
        ).drop("_places")
    counts = materialize(counts)
    ranked = (
        with_preceding_aggregate(counts, keys, [value_col], F.sum, "_places", "before")
        .fillna(0, ["before"])
        .drop("_places")
    )
    totals = aggregate(counts, keys, {"known": F.sum("_places")})
    return (
        null_safe_join(ranked, totals, keys)
        if keys
        else ranked.withColumn("known", totals.scalar())
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate the output of ``rank_values`` to the value at a 1-based position."""
    return F.max(F.when(F.col("before") < position, F.col(value_col)))


def interpolated_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate the output of ``rank_values`` to a percentile, interpolating linearly between adjacent values."""
    position = fraction * (F.col("known") - 1)
    low = value_at(value_col, F.floor(position) + 1)
    high = value_at(value_col, F.ceil(position) + 1)
    return low + (high - low) * F.max(position - F.floor(position))
