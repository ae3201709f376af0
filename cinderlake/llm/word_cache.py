"""Word-level tokenization cache. A small set of distinct words accounts for most of a corpus."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from cinderlake.llm.arrays import from_buffers, to_buffers, lengths_to_offsets

Encoder = TypeVar("Encoder")

TOKEN_ID = np.dtype("<u4")
_MAX_WORDS = 400_000
_MAX_WORD_LENGTH = 32


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, path: str, build_encoder: Callable[[bytes], Encoder]
) -> Callable[[], Encoder]:
    """Broadcast a local vocabulary file and return a function that tasks call to get its lazily built encoder.

    Python workers cache broadcasts between tasks, so the encoder and its word cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build_encoder(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


class WordCache:
    """A bounded cache of token ids for short words. Frequent words appear early, so entries are never evicted."""

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_points: np.ndarray,
        encode_words: Callable[[list[str]], list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a flat buffer of UTF-8 texts, returning flat token ids and the offsets of each text's ids.

        ``split_points`` are byte positions where a text can be split without changing its token ids.
        ``encode_words`` tokenizes cache misses, returning each word's ids as packed ``TOKEN_ID`` bytes.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_buffers(data, boundaries).dictionary_encode()
        distinct_words = (
            words.dictionary.cast("large_string")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        encoded = list(map(self._known.get, distinct_words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = [distinct_words[i] for i in miss_indices]
        for i, word, ids in zip(
            miss_indices, uncached_words, encode_words(uncached_words), strict=True
        ):
            encoded[i] = ids
            if len(self._known) < _MAX_WORDS and len(word) <= _MAX_WORD_LENGTH:
                self._known[word] = ids

        lookup = from_buffers(
            np.frombuffer(b"".join(encoded), np.uint8),
            lengths_to_offsets(list(map(len, encoded))),
        )
        ids, byte_offsets = to_buffers(lookup.take(words.indices))
        return (
            ids.view(TOKEN_ID),
            byte_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )
