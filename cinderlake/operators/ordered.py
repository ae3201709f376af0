"""Running aggregates and as-of joins that tolerate key skew, including a single key for the whole table.

A plain window sorts all rows of a key in one task. Here a large key is range-partitioned into
slices. Each slice is one window partition, starting with a carry row that holds the aggregate of
all preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinderlake.functions.keys import decoded, serialize_key
from cinderlake.operators.semantic import union_tables
from cinderlake.storage.scratch import materialize

MIN_TASK_ROWS = 2048
MAX_SLICES = 1 << 14
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``agg_func`` of ``value_col`` over all preceding rows with the same key; null for a key's first row.

    ``agg_func`` must give the same result when applied to its own partial aggregates, as ``F.sum``,
    ``F.min`` and ``F.max`` do. ``order_by`` must be unique within a key. The input is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    row_count = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(shuffle_partitions, row_count // MIN_TASK_ROWS + 1)
    rows_per_slice = max(row_count, MIN_TASK_ROWS) / min(
        num_tasks * _SLICES_PER_TASK, MAX_SLICES
    )
    sliced = _with_slices(df, keys, order_by, rows_per_slice).withColumn(
        "_real", F.lit(True)
    )

    slice_aggregates = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias(value_col))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = slice_aggregates.withColumns(
        {value_col: agg_func(value_col).over(preceding_window), "_real": F.lit(False)}
    )

    # Assign a key's slices to tasks round-robin. Hash partitioning would give some task three times the average load.
    partition_id = F.pmod(
        F.pmod(_key_hash(keys), F.lit(num_tasks)) + F.col("_slice"), F.lit(num_tasks)
    ).cast("int")
    repartitioned = (
        union_tables(sliced, carry_rows)
        .withColumn("_task", partition_id)
        .repartitionById(num_tasks, F.col("_task"))
    )
    slice_window = Window.partitionBy(*keys, "_slice", "_task").orderBy(
        "_real", *order_by
    )
    aggregated = repartitioned.withColumn(
        output_col,
        agg_func(value_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return aggregated.filter("_real").select(*df.columns, output_col)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_order: Sequence[str],
    version_order: Sequence[str],
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Each ordering must start with the time column and be unique within a key. Events and versions
    are sorted into one timeline, so the cost grows with the sum of their sizes, not the product.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (*keys, *version_order)
    ]
    version_rows = versions.select(
        *keys,
        F.col(version_order[0]).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*version_order, *attribute_cols).alias("_version"),
    ).filter("_time IS NOT NULL")
    event_rows = events.withColumnRenamed(event_order[0], "_time").withColumn(
        "_is_event", F.lit(True)
    )
    timeline = materialize(union_tables(event_rows, version_rows))
    order_by = ["_time", "_is_event", *event_order[1:], "_version"]
    matched = with_preceding_aggregate(
        timeline, keys, order_by, F.max, "_version", "_match"
    ).filter("_is_event")
    return matched.withColumnRenamed("_time", event_order[0]).select(
        *events.columns, "_match.*"
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: float
) -> DataFrame:
    """Add ``_is_cut`` to flag rows of large keys, and a ``_slice`` index that increases with the sort order.

    Slice boundaries come from a random sample of bounded size. They only affect load balancing:
    any set of boundaries gives the same final result.
    """
    key_hash = _key_hash(keys)
    sort_key = F.struct(key_hash.alias("_key"), *order_by)

    samples = df.select(sort_key.alias("position")).sample(
        _SAMPLES_PER_SLICE / rows_per_slice, seed=0
    )
    rank = F.row_number().over(Window.partitionBy("position._key").orderBy("position"))
    boundaries = samples.withColumn("rank", rank).filter(
        F.col("rank") % _SAMPLES_PER_SLICE == 0
    )
    boundary_count, large_key_hashes, serialized_boundaries = boundaries.agg(
        F.count("*"),
        F.collect_set("position._key"),
        serialize_key(F.sort_array(F.collect_list("position"))),
    ).first()

    sliced = df.withColumns(
        {"_is_cut": key_hash.isin(large_key_hashes), "_slice": F.lit(0)}
    )
    sorted_boundaries = decoded(
        F.lit(serialized_boundaries), ArrayType(samples.schema["position"].dataType)
    )
    # Binary search over the boundaries, with one projection per step.
    for step in (1 << bit for bit in reversed(range(boundary_count.bit_length()))):
        reaches_boundary = F.col("_is_cut") & (
            F.get(sorted_boundaries, F.col("_slice") + (step - 1)) <= sort_key
        )
        sliced = sliced.withColumn(
            "_slice", F.col("_slice") + F.when(reaches_boundary, step).otherwise(0)
        )
    return sliced
