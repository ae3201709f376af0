"""Byte-level BPE encoding with the ``tokenizers`` library, cached so each distinct word is tokenized once."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cinderlake.llm.arrays import from_buffers, to_buffers, lengths_to_offsets
from cinderlake.llm.word_cache import TOKEN_ID, WordCache

_WORDS_PER_CALL = 256


class ByteLevelEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, given the tokenizer's JSON."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        consumes_spaces = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        if (
            not splits_at_spaces
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or consumes_spaces
        ):
            raise ValueError(
                "Only a byte-level tokenizer that keeps its text as it is can be used"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # The vocabulary represents each byte of a token as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._words = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = to_buffers(texts)
        return self._words.encode(data, offsets, _word_ends(data), self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, concatenating them at safe token boundaries to reduce the tokenizer's per-string overhead."""
        data, word_offsets = to_buffers(pa.array(words, pa.large_string()))
        is_group_boundary = ~np.isin(word_offsets, _word_ends(data))
        is_group_boundary[::_WORDS_PER_CALL] = True
        groups = (
            from_buffers(data, word_offsets[is_group_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([group], add_special_tokens=False)[0]
            for group in groups
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        bounds = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
            * TOKEN_ID.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and newlines that follow non-whitespace. No token spans these boundaries.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    ends = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    lead_byte = data[ends - 3]
    return ends[
        (data[ends - 1] > ord(" "))
        & (data[ends - 2] != 0xC2)
        & ((lead_byte < 0xE1) | (lead_byte > 0xE3))
    ]
