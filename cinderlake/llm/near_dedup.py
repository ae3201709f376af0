"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each distinct text is indexed by every (coordinate, value) pair in its signature. Signatures with enough
collisions must also collide in their *prefixes* (their rarest values), so only those posting lists are
joined. Posting lists with the same smallest document id form a *neighbourhood*, so a text is shuffled once
per neighbourhood rather than once per list. Within a neighbourhood, collisions are counted and candidates
are verified against the full shingle sets (``minhash.find_tile_edges``).

Candidate pairs are never materialized. An oversized neighbourhood is split into blocks and first matched
within each block, which connects a large cluster of near duplicates in linear time. Only documents outside
its largest component are then compared with the rest, one pair of blocks (a *tile*) per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.keys import digest
from cinderlake.llm.arrays import split_batches
from cinderlake.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    select_keyed_documents,
    temp_column_name,
)
from cinderlake.llm.minhash import (
    NUM_PERMUTATIONS,
    Shingles,
    SimilarityConfig,
    find_tile_edges,
    signature,
)
from cinderlake.operators.graphs import connected_components
from cinderlake.operators.joins import null_safe_join
from cinderlake.storage.scratch import materialize

BLOCK_ROWS = 192
_BLOCK_BYTES = 4 << 20


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` (true for that id).

    Text is split on ASCII whitespace and ASCII letters are lowercased. Null or blank texts never match.
    Only one copy of a duplicate row is kept, and different texts with the same id share a component.
    Rows with a null id are kept, with nulls in the other two columns. See ``documents`` for other edge
    cases. ``block_rows`` bounds per-task memory and does not affect the result.
    """
    components = _find_components(docs, similarity, block_rows)
    return annotate(
        docs,
        components,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component_id"),
        kept=_is_kept(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` flags as ``kept``, with only the input columns."""
    kept_col = temp_column_name(docs)
    return (
        annotate(
            docs,
            _find_components(docs, similarity, BLOCK_ROWS),
            **{kept_col: _is_kept()}
        )
        .filter(kept_col)
        .drop(kept_col)
    )


def _is_kept() -> Column:
    return F.expr("doc_id IS NULL OR doc_id = component_id AND is_first_row")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    texts = select_keyed_documents(docs)
    signatures = materialize(_compute_signatures(texts, similarity.shingle_words))
    non_empty = signatures.filter("n_shingles > 0")
    neighbourhoods = _build_neighbourhoods(
        materialize(_prefix_postings(non_empty, similarity.min_collisions))
    )
    members = materialize(
        texts.join(neighbourhoods, DOCUMENT_KEY).dropDuplicates(
            [*DOCUMENT_KEY, "leader"]
        )
    )
    block_fraction = F.greatest(
        F.lit(1 / block_rows), F.octet_length("text") / _BLOCK_BYTES
    ).cast("decimal(20, 9)")
    members = members.withColumns(
        {"load": block_fraction, "component": F.col("doc_id")}
    )

    initial_merges = connected_components(
        _exact_duplicate_edges(non_empty).union(
            _find_edges(_single_block_tiles(members), similarity)
        )
    )
    cross_block_merges = connected_components(
        _find_edges(_cross_block_tiles(members, initial_merges), similarity)
    )

    documents = signatures.select(
        *DOCUMENT_KEY, "n_shingles", F.col("doc_id").alias("component")
    ).distinct()
    labelled = _relabel_components(
        _relabel_components(documents, initial_merges), cross_block_merges
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return null_safe_join(labelled, component_ids, ["component"])


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            shingle_sets = Shingles(chunk["text"], shingle_words).hashed_sets()
            offsets = (
                np.arange(len(shingle_sets) + 1, dtype=np.int32) * NUM_PERMUTATIONS
            )
            signatures = pa.ListArray.from_arrays(
                offsets, np.concatenate(list(map(signature, shingle_sets)))
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield with_counts.append_column("signature", signatures)

    schema = "doc_id long, variant int, digest binary, n_shingles long, signature array<long>"
    return texts.withColumn("digest", digest("text")).mapInArrow(
        minhash_batches, schema
    )


def _exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the smallest id with the same text, its representative in the join."""
    representatives = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return null_safe_join(signatures, representatives, ["digest"]).select(
        F.col("doc_id").alias("a"), "b"
    )


def _prefix_postings(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return a row per distinct text and shared signature ``value``, excluding its ``min_collisions - 1`` most frequent."""
    deduplicated = (
        signatures.groupBy("digest")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "signature")).alias("first"))
        .select("first.*")
    )
    postings = deduplicated.select(*DOCUMENT_KEY, F.explode("signature").alias("value"))
    shared_postings = null_safe_join(
        postings, postings.groupBy("value").count().filter("count > 1"), ["value"]
    )
    values_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "value"))
    ).getField("value")
    candidates = (
        shared_postings.groupBy(*DOCUMENT_KEY)
        .agg(values_by_frequency.alias("shared"))
        .filter(F.size("shared") >= min_collisions)
    )
    return candidates.select(
        *DOCUMENT_KEY,
        F.explode(F.slice("shared", 1, F.size("shared") - min_collisions + 1)).alias(
            "value"
        )
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Group each document's prefix ``coordinates`` by ``leader``, the smallest id in the coordinate's posting list."""
    posting_stats = postings.groupBy("value").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("entries")
    )
    with_leader = null_safe_join(
        postings, posting_stats.filter("entries > 1"), ["value"]
    )
    coordinate = F.pmod("value", F.lit(NUM_PERMUTATIONS)).cast("short")
    return with_leader.groupBy(*DOCUMENT_KEY, "leader").agg(
        F.collect_list(coordinate).alias("coordinates")
    )


def _single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Each member is hashed to up to two blocks so that large clusters connect across blocks."""
    with_block_counts = null_safe_join(
        members,
        members.groupBy("leader").agg(_block_count(F.col("load")).alias("blocks")),
        ["leader"],
    )
    block_ids = F.array(
        *(
            F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), "blocks")
            for seed in range(2)
        )
    )
    return with_block_counts.withColumn(
        "block", F.explode(F.array_distinct(block_ids))
    ).withColumn("other_block", F.col("block"))


def _cross_block_tiles(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Build tiles for the remaining comparisons in neighbourhoods that span multiple blocks.

    Blocks of the largest component (``core``) are numbered down from -1 and are never paired with each other.
    """
    oversized = (
        members.groupBy("leader")
        .agg(_block_count(F.col("load")).alias("blocks"))
        .filter("blocks > 1")
    )
    members = materialize(
        _relabel_components(
            null_safe_join(members, oversized, ["leader"], "left_semi"), merges
        )
    )
    component_loads = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    block_layouts = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "component")).getField("component").alias("core"),
        F.ceil(F.max("load")).cast("long").alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).cast("long").alias("outer_blocks"),
    )
    is_core = F.col("component") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_core, -1 - F.pmod(doc_hash, "core_blocks")).otherwise(
        F.pmod(doc_hash, "outer_blocks")
    )
    other_blocks = F.sequence(
        F.when(is_core, 0).otherwise(-F.col("core_blocks")), F.col("outer_blocks") - 1
    )
    block_assignments = null_safe_join(
        members, block_layouts.filter("outer_blocks > 0"), ["leader"]
    ).withColumn("block", block)
    return block_assignments.withColumn("other_block", F.explode(other_blocks))


def _block_count(load: Column) -> Column:
    return F.ceil(F.sum(load)).cast("long")


def _find_edges(
    block_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the edges in each tile, using the lower block as the build side and the higher as the probe side."""
    tiles = block_assignments.withColumns(
        {
            "low": F.least("block", "other_block"),
            "high": F.greatest("block", "other_block"),
        }
    )
    tile_key = ("leader", "low", "high")
    join_side_exprs = ("block = low AS posted", "block = high AS probing")
    tile_rows = tiles.selectExpr(
        *tile_key, *DOCUMENT_KEY, "component", "coordinates", "text", *join_side_exprs
    )
    return tile_rows.groupBy(*tile_key).applyInArrow(
        lambda tile: find_tile_edges(tile, similarity), "a long, b long"
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = null_safe_join(
        df, merges.toDF("component", "merged_into"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged_into", "component")).drop(
        "merged_into"
    )
