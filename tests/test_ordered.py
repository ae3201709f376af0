"""Tests comparing partitioned running aggregates, as-of joins and ranks with reference implementations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinderlake.operators.ordered import asof_join, with_preceding_aggregate
from cinderlake.operators.ranks import interpolated_percentile, rank_values
from tests.helpers import assert_rows, create_df, collect_row_counts


@pytest.mark.parametrize(
    ("keys", "fold"), [([], F.sum), (["key"], F.sum), (["key"], F.max)]
)
def test_running_aggregates_match_window_function(spark, keys, fold):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "CASE WHEN id < 2500 THEN NULL WHEN id < 5000 THEN -1 ELSE id div 3 END AS key",
        "nullif(pmod(hash(id), 3), 0) AS tie",
        "id",
        "nullif(pmod(hash(id, 1), 5000), 7) AS value",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("tie", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_preceding_aggregate(
        df, keys, ["tie", "id"], fold, "value", "so_far"
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        df.withColumn("so_far", fold("value").over(preceding_window))
    )


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr(
        "'hot' AS key", "TIMESTAMP '2022-07-01 00:00:00.000123' AS time", "id"
    )
    result_df = with_preceding_aggregate(
        df, ["key"], ["time", "id"], F.sum, "id", "so_far"
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("so_far").alias("rows")
    )
    assert max(partition.rows for partition in partition_counts_df.collect()) < 10_000


def test_asof_join_matches_brute_force_lookup(spark):
    rng = Random(0)
    events = [
        (rng.choice([0, 0, rng.randrange(30)]), rng.randrange(-5, 900), n)
        for n in range(2000)
    ]
    version_keys = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(900)) for _ in range(300)
    }
    versions = [
        (*version_key, rng.choice([None, "a", "b"]))
        for version_key in sorted(version_keys)
    ]

    def get_version_as_of(key, event_time):
        return max(
            (
                (valid_from, note)
                for row_key, valid_from, note in versions
                if row_key == key and valid_from <= event_time
            ),
            default=(None, None),
        )

    joined_df = asof_join(
        create_df(spark, "key int, time int, id int", events),
        create_df(
            spark, "key int, since int, note string", [*versions, (0, None, "never")]
        ),
        ["key"],
        ["time", "id"],
        ["since"],
    )
    assert_rows(
        joined_df, [(*event, *get_version_as_of(*event[:2])) for event in events]
    )


@pytest.mark.parametrize("few_values", [True, False])
def test_percentiles_are_exact(spark, few_values):
    rng = Random(0)
    values = [rng.choice([1.0, rng.random() * 50]) for _ in range(3000)]
    df = create_df(
        spark,
        "key int, value double",
        [(1, None), (2, None), (3, 4.0), *((1, value) for value in values)],
    )
    ranked_df = rank_values(df, ["key"], "value", few_values)
    p90_by_key = dict(
        ranked_df.groupBy("key").agg(interpolated_percentile("value", 0.9)).collect()
    )
    assert p90_by_key == {1: pytest.approx(np.quantile(values, 0.9)), 2: None, 3: 4.0}
