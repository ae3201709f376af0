"""Bin packing of tokenized documents into fixed-length training sequences, heuristically minimizing their number.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns the pieces to sequences,
and ``assemble_sequences`` concatenates their token ids. One packing plan is computed for the whole corpus
from a length histogram with at most ``capacity`` entries. Each piece is then assigned a slot by its rank
among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.arrays import (
    from_buffers,
    split_batches,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from cinderlake.llm.byte_bpe import ByteLevelEncoder
from cinderlake.llm.documents import sanitized_text
from cinderlake.llm.packing_plan import Pattern, plan_patterns
from cinderlake.llm.word_cache import broadcast_encoder
from cinderlake.operators.ordered import with_preceding_aggregate
from cinderlake.schemas import quoted
from cinderlake.storage.scratch import materialize

CAPACITY = 2048
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, ByteLevelEncoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            token_ids, offsets = get_encoder().encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": from_buffers(
                        np.insert(token_ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(lengths),
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Every row, including duplicates, gets its own slot,
    and ties on length are broken by id. Other columns are preserved. Empty input produces no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_struct = F.struct(*map(quoted, pieces.columns)).alias("row")
    keyed_pieces = materialize(
        pieces.select("length", "doc_id", "piece", F.lit(1).alias("one"), row_struct)
    )
    patterns = plan_patterns(
        dict(keyed_pieces.groupBy("length").count().collect()), capacity
    )
    slots = pieces.sparkSession.createDataFrame(_build_slots(patterns))

    ranked_pieces = with_preceding_aggregate(
        keyed_pieces, ["length"], ["doc_id", "piece"], F.sum, "one", "rank"
    ).fillna(0, ["rank"])
    packed_pieces = ranked_pieces.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return packed_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_tokens: F.concat(acc, piece_tokens)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_slots(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with the piece rank range and starting sequence and offset for each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in patterns:
        offset = 0
        for length, repeats in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_sequences * repeats
            offset += length * repeats
        sequence_id += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
