"""Exact top-k search by integer inner product, on a bit-sliced index.

The index and the queries are both partitioned into blocks of rows. A task processes one pair of blocks
at a time, so neither side is broadcast or has to fit in memory. Each index block evaluates a query using
only bitmap arithmetic and emits just its local top-k rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.arrays import parent_indices, concat_ranges
from cinderlake.llm.bit_slices import (
    WORD,
    pack_bitmap,
    to_bit_slices,
    top_rows,
    decode_values,
    weighted_sum,
)
from cinderlake.storage.scratch import materialize

SCALE = 256
INDEX_BLOCK_ROWS = 16_384
QUERY_BLOCK_ROWS = 256
# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# For ranking, scores that overflow int64 are clamped to just outside its range.
_TOO_LOW, _TOO_HIGH = -(2**63) - 1, 2**63
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.decimal128(19))]
)


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the floor of ``scale`` times each component of ``embedding``.

    Components remain doubles because they may overflow int64. Rows are dropped if their id or
    vector is null, or if any component is null or non-finite. Other columns are ignored.
    """

    def safe_floor(value: Column) -> Column:
        return F.when(
            F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(value).cast("double")
        ).otherwise(value)

    components = F.col("embedding").cast("array<double>")
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall(components, lambda value: F.abs(value) < np.inf)
    )
    vector = F.transform(components, lambda value: safe_floor(value * scale))
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = INDEX_BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index of quantized vectors, with one row per ``block``. It can be stored and reused.

    Each block holds its sorted ``ids``, the per-dimension minimums ``lows``, and the bit ``slices`` of the
    offsets from those minimums. Duplicate rows are indexed once, and short vectors are zero-padded.
    """

    def index_block(rows: pa.Table) -> pa.Table:
        block_vectors = rows["vector"].combine_chunks()
        lengths = block_vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(rows), 1 + max(1, lengths.max())), np.int64)
        matrix[:, 0] = rows["vec_id"].to_numpy()
        # Reinterpret components as int64 so they can be deduplicated in one matrix with the ids without rounding.
        matrix[parent_indices(lengths), concat_ranges(1, lengths)] = (
            block_vectors.flatten().to_numpy().astype(float).view(np.int64)
        )
        columns = np.unique(matrix, axis=0).T
        components = columns[1:].view(float)
        mins = components.min(axis=1)
        slices = to_bit_slices(_to_integers(components) - _to_integers(mins)[:, None])
        return pa.table(
            {
                "block": rows["block"][:1],
                "ids": [columns[0]],
                "lows": [mins],
                "slices": [slices.tobytes()],
            }
        )

    # Deduplicate before the shuffle, or a heavily duplicated row would skew its block.
    distinct = vectors.select("vec_id", "vector").distinct()
    blocks = distinct.withColumn(
        "block", _block_id(vectors.count() // block_rows + 1)
    ).groupBy("block")
    return blocks.applyInArrow(
        index_block, "block int, ids array<long>, lows array<double>, slices binary"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches for each quantized query.

    Rows with the query's own id are excluded, and ties go to the smaller id. A query gets fewer than ``k``
    rows only if the index has no more. Queries are deduplicated, and distinct queries with the same id
    share one ranking. An empty index or query set returns no rows. Scores are exact, and the search
    fails if a score in the result overflows int64.
    """
    index = materialize(index)
    queries = materialize(queries.select("vec_id", "vector").distinct())
    last_block = index.agg(F.max("block")).first()[0] or 0
    num_query_blocks = queries.count() // block_rows + 1
    index_side = index.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    query_side = queries.withColumn("query_block", _block_id(num_query_blocks))
    query_side = query_side.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(last_block)))
    )

    # Block pairs are small but compute-heavy, so AQE must not coalesce these partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ("block", "query_block")
    index_side, query_side = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (index_side, query_side)
    )
    matches = index_side.cogroup(query_side).applyInArrow(
        lambda block, query_block: _top_k_in_block(block, query_block, k),
        "query_id long, vec_id long, score decimal(19, 0)",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    overflow_message = F.format_string(
        "The score of query %d and vector %d does not fit 64 bits", "query_id", "vec_id"
    )
    return top_k.withColumn(
        "score",
        F.coalesce(F.col("score").try_cast("long"), F.raise_error(overflow_message)),
    )


def _block_id(num_blocks: int) -> Column:
    """Hash each row to a block. Vectors with the same id are spread out too, unless equal after zero-padding."""
    return F.pmod(
        F.xxhash64("vec_id", F.array_remove("vector", 0)), F.lit(num_blocks)
    ).cast("int")


def _to_integers(values: np.ndarray) -> np.ndarray:
    """Convert integral values to int64, or to Python ints if their differences could overflow."""
    return (
        values.astype(np.int64)
        if np.abs(values).max() < 2**62
        else np.frompyfunc(int, 1, 1)(values)
    )


def _top_k_in_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(block):
        return _MATCH_SCHEMA.empty_table()
    ids = block["ids"][0].values.to_numpy()
    mins = _to_integers(block["lows"][0].values.to_numpy()).tolist()
    slices = np.frombuffer(block["slices"][0].as_py(), WORD).reshape(
        -1, len(mins), -(-len(ids) // 64)
    )
    matches = []
    for query_id, vector in zip(
        queries["vec_id"].to_pylist(), queries["vector"].to_pylist()
    ):
        weights = _to_integers(np.array((vector + [0] * len(mins))[: len(mins)]))
        sums, offset = weighted_sum(slices, weights)
        offset += sum(
            weight * minimum for weight, minimum in zip(weights.tolist(), mins)
        )
        rows = top_rows(sums, pack_bitmap(ids != query_id), k)
        for vec_id, value in zip(ids[rows].tolist(), decode_values(sums, rows)):
            score = min(max(value + offset, _TOO_LOW), _TOO_HIGH)
            matches.append({"query_id": query_id, "vec_id": vec_id, "score": score})
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)
