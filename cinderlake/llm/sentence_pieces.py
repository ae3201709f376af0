"""SentencePiece encoding and decoding, without a shuffle.

The ``sentencepiece`` library loads the model and applies its normalization rules. The ``viterbi`` module does
the segmentation, producing the same ids as the library for BPE and unigram models with byte fallback.
"""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinderlake.llm.arrays import (
    from_buffers,
    chunk_slices,
    to_buffers,
    lengths_to_offsets,
)
from cinderlake.llm.documents import temp_column_name, sanitized_text
from cinderlake.llm.viterbi import Memo, Segmenter
from cinderlake.llm.word_cache import TOKEN_ID, WordCache, broadcast_encoder

SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
_DECODED_ROWS = 512


def encode_documents(
    docs: DataFrame, model_path: str, and_decode: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each document's full text, using a local model file.

    ``and_decode`` also adds the output of ``decode_documents`` without sending the ids to Python again.

    Null or empty text produces no ids, and out-of-vocabulary characters fall back to bytes. Rows are
    encoded independently, so missing document ids and duplicate rows have no effect. Other columns are
    preserved, and an empty corpus returns no rows.
    """
    get_codec = broadcast_encoder(docs.sparkSession, model_path, PieceCodec)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                ids = get_codec().encode(texts[chunk])
                decoded = (
                    get_codec().decode(ids)
                    if and_decode
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    temp_col = temp_column_name(docs)
    columns = {
        "ids": F.col(temp_col).ids,
        **({"decoded": _as_text(F.col(temp_col).decoded)} if and_decode else {}),
    }
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to its result.
    return (
        docs.withColumn(temp_col, encode.asNondeterministic()(sanitized_text()))
        .withColumns(columns)
        .drop(temp_col)
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``.

    Null or empty arrays decode to an empty string. Control, null and out-of-range ids are skipped, and
    invalid UTF-8 becomes U+FFFD. U+2581 is SentencePiece's whitespace marker, so it decodes to a space.
    """
    get_codec = broadcast_encoder(encoded.sparkSession, model_path, PieceCodec)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), _DECODED_ROWS)
        return pa.concat_arrays(
            [get_codec().decode(ids[start : start + _DECODED_ROWS]) for start in starts]
        )

    return encoded.withColumn("decoded", _as_text(decode("ids")))


def _as_text(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        sp = self._library = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(sp.vocab_size()))
        pieces = sp.id_to_piece(piece_ids)
        byte_ids = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in compress(piece_ids, sp.is_byte(piece_ids))
        }
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        normal_pieces = {
            pieces[piece_id]: piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        if len(byte_ids) < 256 or any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal_pieces
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece that spans two words"
            )

        scores = {
            piece: sp.get_score(piece_id) for piece, piece_id in normal_pieces.items()
        }
        # BPE models store merge ranks as scores, whereas unigram models store log-probabilities.
        self._segmenter = Segmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )
        self._ids = Memo(
            lambda unknown: np.array(
                [byte_ids[byte] for byte in unknown.encode()], TOKEN_ID
            ).tobytes()
        )
        self._ids |= {
            piece: piece_id.to_bytes(TOKEN_ID.itemsize, "little")
            for piece, piece_id in normal_pieces.items()
        }
        self._words = WordCache()
        self._cuts_lines = not any("\n" in piece for piece in normal_pieces)

        id_to_bytes = {
            piece_id: piece.replace(SPACE, " ").encode()
            for piece, piece_id in normal_pieces.items()
        }
        id_to_bytes |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        id_to_bytes[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(piece_ids) + 1)],
            pa.large_binary(),
        )
        self._added_prefix = b" " if sp.normalize("a").startswith(SPACE) else b""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = to_buffers(
            pa.array(map(self._library.normalize, texts.to_pylist()), pa.large_string())
        )
        ids, id_offsets = self._words.encode(
            data, offsets, self._word_starts(data), self._encode_words
        )
        self._segmenter.limit_memory()
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        sentinel_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        data, offsets = to_buffers(
            self._spellings.take(
                np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
            )
        )
        texts = from_buffers(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in texts.to_pylist()],
            pa.binary(),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        segment = self._segmenter.segment
        get_ids = self._ids.__getitem__
        return [b"".join(map(get_ids, segment(word))) for word in words]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets where space runs start and lines end. No piece spans them, so splitting is safe."""
        spaces = np.flatnonzero(data[:-2] == _SPACE_BYTES[0])
        spaces = spaces[
            (data[spaces + 1] == _SPACE_BYTES[1])
            & (data[spaces + 2] == _SPACE_BYTES[2])
        ]
        newlines = np.flatnonzero((data == ord("\n")) & self._cuts_lines)
        return np.concatenate(
            [
                spaces[np.diff(spaces, prepend=-1) != len(_SPACE_BYTES)],
                newlines,
                newlines + 1,
            ]
        )
