"""Operators that expand date intervals into daily rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName
from cinderlake.functions.dates import days_between
from cinderlake.operators.semantic import aggregate

DateInterval = tuple[ColumnOrName, ColumnOrName]


def explode_days(
    df: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    date_col: str,
    max_days: int | None = None,
) -> DataFrame:
    """Explode each row's interval into one row per day. A reversed interval yields one row with a null date."""
    return df.withColumn(date_col, F.explode_outer(days_between(start, end, max_days)))


def build_date_spine(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, date_col: str
) -> DataFrame:
    """Return one row per day from the earliest start to the latest end, without gaps."""
    date_range = df.agg(F.min(start).alias("first"), F.max(end).alias("last")).filter(
        "first <= last"
    )
    return explode_days(date_range, "first", "last", date_col).select(date_col)


def covered_days(
    df: DataFrame,
    keys: Sequence[str],
    intervals: Mapping[str, DateInterval],
    date_col: str,
) -> DataFrame:
    """Return one row per key and distinct day covered by its intervals, regardless of overlaps.

    ``intervals`` maps one or more names to (start, end) date pairs. Each name becomes a boolean column
    indicating whether that interval covers the day. Reversed intervals cover no days.

    Days are shuffled as 64-day bitmaps, which are merged before and after the shuffle and exploded
    last. Long intervals therefore cost about as much as short ones, and duplicates add no shuffle cost.
    """
    bounds = {}
    for name, (start, end) in intervals.items():
        bounds |= {
            f"_{name}_start": F.unix_date(start),
            f"_{name}_end": F.unix_date(end),
        }
    blocks = (
        df.withColumns(bounds)
        .withColumn(
            "_first", F.array_min(F.array(*(f"_{name}_start" for name in intervals)))
        )
        .withColumn(
            "_last", F.array_max(F.array(*(f"_{name}_end" for name in intervals)))
        )
        .withColumn(
            "_block",
            F.expr("explode(sequence(_first & -64, greatest(_first, _last), 64))"),
        )
    )
    bitmaps = aggregate(
        blocks,
        [*keys, "_block"],
        {
            "_low": F.expr("greatest(min(_first) - _block, 0)"),
            "_high": F.expr("least(max(greatest(_first, _last)) - _block, 63)"),
            **{
                name: F.bit_or(
                    _range_bitmask(f"_{name}_start - _block", f"_{name}_end - _block")
                )
                for name in intervals
            },
        },
    )
    days = bitmaps.withColumn("_bit", F.explode(F.sequence("_low", "_high"))).select(
        *keys,
        F.expr("date_from_unix_date(_block + _bit)").alias(date_col),
        *(F.expr(f"getbit({name}, _bit) = 1").alias(name) for name in intervals),
    )
    return days.filter(" OR ".join(intervals))


def _range_bitmask(low: str, high: str) -> Column:
    """Return a 64-bit mask with bits ``low`` through ``high`` set, ignoring positions outside 0-63."""
    return F.expr(f"""CASE WHEN {low} <= {high} AND {low} <= 63 AND {high} >= 0
            THEN shiftleft(-1L, greatest({low}, 0)) & shiftrightunsigned(-1L, 63 - least({high}, 63))
            ELSE 0L END""")
