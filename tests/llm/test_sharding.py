import uuid
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinderlake.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import list_data_files, get_executed_plan, create_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
)

ROWS = [
    (doc_id, "a crowd" if doc_id < 400 else f"text {doc_id}") for doc_id in range(1000)
]


def places(docs, **kwargs):
    shuffled_df = shuffle_into_shards(docs, 7, bucket_bytes=20_000, **kwargs)
    return {row.doc_id: (row.shard, row.slot) for row in shuffled_df.collect()}


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2, 3], rng)) for _ in range(12_000)
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


def test_written_shards_are_balanced_contiguous_and_complete(spark, tmp_path):
    rows = ROWS + make_edge_case_rows()
    written_rows = collect_and_check_passthrough(
        write_shards(
            create_corpus_df(spark, rows),
            str(tmp_path / "shards"),
            7,
            bucket_bytes=50_000,
        )
    )
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    shard_sizes = Counter(row.shard for row in written_rows)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    expected_slots = [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in written_rows) == expected_slots
    assert all(
        35 < count < 80
        for count in Counter(
            row.shard for row in written_rows if row.text == "a crowd"
        ).values()
    )
    for file in list_data_files(str(tmp_path)):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


def test_order_depends_on_seed_not_partitioning(spark):
    baseline = places(create_corpus_df(spark, ROWS))
    assert baseline == places(create_corpus_df(spark, ROWS[::-1]).repartition(5))
    assert (
        len(baseline.items() & places(create_corpus_df(spark, ROWS), seed=1).items())
        < 10
    )
    assert (
        abs(np.corrcoef(range(len(ROWS)), sorted(baseline, key=baseline.get))[0, 1])
        < 0.1
    )


def test_supports_more_shards_than_rows(spark):
    assert sorted(places(create_corpus_df(spark, ROWS[:3])).values()) == [
        (0, 0),
        (2, 0),
        (4, 0),
    ]


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    rows = [(*row, "single") for row in ROWS] + [
        (7, "upsampled", f"epoch {i % 3}") for i in range(2800)
    ]

    def shuffle_and_collect(rows, num_partitions):
        docs = create_df(
            spark, "doc_id long, text string, source string", rows
        ).repartition(num_partitions)
        return sorted(shuffle_into_shards(docs, 7, bucket_bytes=20_000).collect())

    baseline = shuffle_and_collect(rows, 3)
    assert [row[:3] for row in baseline] == sorted(rows) and len(
        {row[3:] for row in baseline}
    ) == len(rows)
    duplicates_per_shard = Counter(
        row.shard for row in baseline if row.text == "upsampled"
    )
    assert len(duplicates_per_shard) == 7 and all(
        360 < count < 440 for count in duplicates_per_shard.values()
    )
    assert baseline == shuffle_and_collect(rows[::-1], 5)


def test_bucket_size_accounts_for_wide_columns_of_any_type(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = create_corpus_df(spark, ROWS[:40]).withColumn(
        "pages", F.create_map(F.lit("html"), F.repeat(F.lit("x"), 10_000))
    )
    partition_counts = (
        shuffle_into_shards(docs, 1, bucket_bytes=20_000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 40
    )


def test_full_rows_are_shuffled_once_and_bypass_python_workers(spark):
    plan = get_executed_plan(
        shuffle_into_shards(create_corpus_df(spark, ROWS), 7, bucket_bytes=20_000)
    )
    nodes = plan.partition("== Initial Plan ==")[0].splitlines()
    python_nodes = [node for node in nodes if "InArrow" in node]
    assert len(python_nodes) == 1 and "row#" not in python_nodes[0]
    assert not [
        node
        for node in nodes
        if "draw#" in node and ("Exchange" in node or "Sort" in node)
    ]


def test_partitions_stay_small_and_contiguous_with_many_buckets(spark, configured):
    configured({"spark.sql.shuffle.partitions": "2"})
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'text' AS text")
    # Produces about 600 buckets of 50 rows each.
    shuffled_df = shuffle_into_shards(docs, 1, bucket_bytes=5_400)
    partitions = (
        shuffled_df.groupBy(F.spark_partition_id())
        .agg(F.sort_array(F.collect_list("slot")))
        .collect()
    )
    slot_ranges = sorted(slots for _, slots in partitions)
    assert max(map(len, slot_ranges)) < 300
    assert [slot for slots in slot_ranges for slot in slots] == list(range(30_000))


def test_rejects_corpus_that_changes_between_scans(spark):
    random_text_udf = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    with pytest.raises(PySparkException, match="The corpus changed"):
        shuffle_into_shards(
            create_corpus_df(spark, ROWS[:3]).withColumn("text", random_text_udf()), 2
        ).collect()
