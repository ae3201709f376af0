"""Backfill helpers that replay historical data to a streaming job in batches, oldest first."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.sources.tables import file_stream_options
from cinderlake.storage.scratch import scratch_path


def split_by_date_range(
    history_df: DataFrame, date_col: Column, count: int = 2
) -> list[DataFrame]:
    """Split rows into ``count`` evenly spaced date ranges. ``date_col`` must not contain nulls."""
    date_col = F.unix_date(date_col)
    min_day, max_day = history_df.agg(F.min(date_col), F.max(date_col)).first()
    if min_day is None:
        return [history_df] * count
    bounds = [
        min_day + (max_day + 1 - min_day) * index // count for index in range(count + 1)
    ]
    return [
        history_df.filter((date_col >= start) & (date_col < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    history_df: DataFrame, date_col: Column, count: int = 2
) -> Iterator[DataFrame]:
    """Replay historical rows in ``count`` batches by date, yielding the stream after each batch is written."""
    return replay_as_stream(split_by_date_range(history_df, date_col, count))


def replay_as_stream(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append each batch to one scratch directory, yielding a stream over that directory after each write."""
    spark = batches[0].sparkSession
    replay_dir = scratch_path(spark, "replay")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(replay_dir)
        yield spark.readStream.schema(batch_df.schema).options(
            **file_stream_options()
        ).parquet(replay_dir)
