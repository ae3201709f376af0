"""Seeded two-pass external shuffle of a corpus into shards of equal row counts.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniformly random permutation of the
corpus (Sanders, "Random permutations on distributed, external and hierarchical memory", 1998), and the
shards are equal contiguous ranges of it. Work is parallelized by bucket, regardless of the shard count.

Each bucket's permutation is computed from a few key columns. Full rows are never sent to Python: they
are shuffled once, joined to their shard and slot, and sorted once, with a few buckets per task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.documents import sanitized_text
from cinderlake.operators.ordered import with_preceding_aggregate
from cinderlake.schemas import quoted
from cinderlake.session import with_settings
from cinderlake.storage.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize

BUCKET_BYTES = 16 << 20
# Estimated memory overhead per row, in addition to the size of its values as text.
_ROW_BYTES = 96
_BUCKETS_PER_TASK = 4


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The order depends on the rows and the arguments, but not on input order or partitioning. Every row is
    shuffled independently and gets its own slot, including duplicates and rows with no id or text. Other
    columns are preserved and count towards bucket size, except an existing ``shard`` or ``slot``. An empty
    corpus returns no rows. The corpus is read more than once and must not change between reads.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("shard", "slot")
    keyed_rows, keys = _assign_shuffle_keys(docs, seed)
    total_rows, total_bytes = keys.agg(F.count("*"), F.sum("bytes")).first()
    num_buckets = (total_bytes or 0) // bucket_bytes + 1
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    offsets = with_preceding_aggregate(
        materialize(keys.groupBy(bucket).count()),
        [],
        ["bucket"],
        F.sum,
        "count",
        "start",
    )

    def shuffle_bucket(rows: pa.Table, bucket_info: pa.Table) -> pa.Table:
        bucket_id = bucket_info["bucket"][0].as_py()
        start = bucket_info["start"][0].as_py() or 0
        # Rows arrive in arbitrary order, so sort first to keep task retries deterministic.
        sort_indices = np.lexsort((rows["copy"].to_numpy(), rows["draw"].to_numpy()))
        rows = rows.take(
            fisher_yates(
                sort_indices.tolist(), np.random.default_rng([seed, bucket_id])
            )
        )
        positions = start + np.arange(len(rows))
        shard = positions * shards // total_rows
        slot = positions - (shard * total_rows + shards - 1) // shards
        return pa.table(
            {
                "draw": rows["draw"],
                "copy": rows["copy"],
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    by_bucket = (
        keys.select("draw", "copy", bucket)
        .groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
    )
    assignments = by_bucket.applyInArrow(
        shuffle_bucket, "draw long, copy long, shard int, slot long"
    )
    # Co-partition both sides so the join needs no additional shuffle or sort.
    rows, assignments = _partition_by_bucket(
        num_buckets, keyed_rows.drop("bytes"), assignments
    )
    joined = rows.join(
        assignments.hint("shuffle_hash"), ["task", "draw", "copy"], "left"
    )
    shard = F.coalesce(
        "shard", F.raise_error(F.lit("The corpus changed while it was being shuffled"))
    )
    return joined.select("row.*", shard.alias("shard"), "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory, partitioned by shard, and read it back.

    Buckets are written by the tasks that assemble them, and each file holds a sorted, contiguous range of slots.
    """
    shuffled = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    with with_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return (
        docs.sparkSession.read.schema(shuffled.schema)
        .parquet(path)
        .select(*map(quoted, shuffled.columns))
    )


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle a list in place, with every permutation equally likely, and return it."""
    indices = np.arange(len(items))
    for i, j in enumerate(rng.integers(indices, len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _partition_by_bucket(num_buckets: int, *dfs: DataFrame) -> list[DataFrame]:
    """Repartition each DataFrame by a ``task`` id that covers a few adjacent buckets.

    Hashing the buckets into the session's shuffle partitions would give some tasks several times the
    average load, and every partition would grow with the corpus.
    """
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_buckets, cores * -(-num_buckets // (cores * _BUCKETS_PER_TASK)))
    task_id = F.expr(f"pmod(draw, {num_buckets}) * {num_tasks} div {num_buckets}").cast(
        "int"
    )
    return [
        df.withColumn("task", task_id).repartitionById(num_tasks, F.col("task"))
        for df in dfs
    ]


def _assign_shuffle_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``bytes`` and shuffle key ``draw``, plus a materialized copy without ``row``.

    Rows with the same id and text, as in an upsampled corpus, hash to the same key and would skew one
    bucket. To avoid this, they are numbered from 1 in ``copy`` and rehashed. If a new key collides with
    another row's, ``copy`` still distinguishes the two.
    """
    row = F.struct(*map(quoted, docs.columns))
    keyed_rows = docs.select(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), sanitized_text()).alias(
            "draw"
        ),
        F.lit(0).cast("long").alias("copy"),
        (F.octet_length(row.cast("string")) + _ROW_BYTES).alias("bytes"),
        row.alias("row"),
    )
    keys = materialize(keyed_rows.drop("row"))
    duplicate_keys = materialize(
        keys.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_keys.isEmpty():
        return keyed_rows, keys

    sort_cols = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "serial": F.monotonically_increasing_id(),
    }
    duplicates = materialize(
        keyed_rows.join(duplicate_keys, "draw", "left_semi").withColumns(
            {**sort_cols, "one": F.lit(1)}
        )
    )
    numbered = with_preceding_aggregate(
        duplicates, ["draw"], list(sort_cols), F.sum, "one", "earlier"
    )
    copy_number = F.coalesce("earlier", F.lit(0)) + 1
    rehashed = numbered.select(
        F.xxhash64("draw", "earlier").alias("draw"),
        copy_number.alias("copy"),
        "bytes",
        "row",
    )
    unique_rows, unique_keys = (
        df.join(duplicate_keys, "draw", "left_anti") for df in (keyed_rows, keys)
    )
    return unique_rows.union(rehashed), materialize(
        unique_keys.union(rehashed.drop("row"))
    )
