"""Sentence splitting, word tokenization and extraction of the cues (words and stems) used to score sentences."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinderlake.llm.arrays import from_buffers, to_buffers

STEM_LENGTHS = (4, 5, 6, 7)
_IN_WORD = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_ENDS_SENTENCE = np.array([chr(byte) in ".!?" for byte in range(256)])
_PUNCTUATION = string.punctuation + string.whitespace + "«»‘’“”„¡¿–—…\xa0"


class Sentences:
    """A batch of texts split into sentences at line breaks and at whitespace after ``.``, ``!`` or ``?``.

    ``text_of`` maps each sentence to its text index. ``words`` holds each word's index in the lowercase
    ``vocabulary``, and ``sentence_of`` maps each word to its sentence index.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = self._data, self._offsets = to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = data == ord("\n")
        is_boundary[2:] |= _ENDS_SENTENCE[data[:-1]] & (data[1:] <= ord(" "))
        is_boundary[offsets] = True
        self._bounds = np.flatnonzero(is_boundary)
        self.text_of = np.searchsorted(offsets, self._bounds[:-1], "right") - 1

        in_word = _IN_WORD[data]
        word_starts = np.flatnonzero(
            in_word & (is_boundary[:-1] | ~np.roll(in_word, 1))
        )
        tokens = from_buffers(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        self.vocabulary = pc.utf8_lower(
            pc.utf8_trim(tokens.dictionary.cast(pa.large_string()), _PUNCTUATION)
        )
        self.words = tokens.indices.to_numpy()
        self.sentence_of = np.repeat(
            np.arange(len(self.text_of)),
            np.diff(np.searchsorted(word_starts, self._bounds)),
        )

    def cues(self) -> list[pa.Array]:
        """Return arrays aligned with the vocabulary: the words, then their stems of each length suffixed with ``*``.

        A stem is null if the word is too short. Stems let a model generalize to inflections and compounds.
        """
        lengths, wildcard, separator = pc.utf8_length(self.vocabulary), *pa.array(
            ["*", ""], pa.large_string()
        )
        stems = (
            pc.if_else(
                pc.greater_equal(lengths, length),
                pc.utf8_slice_codeunits(self.vocabulary, 0, length),
                None,
            )
            for length in STEM_LENGTHS
        )
        return [
            self.vocabulary,
            *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
        ]

    def occurrences(self, known_cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``known_cues`` index of every occurrence of a known cue, in text order."""
        cue_indices = np.column_stack(
            [
                pc.index_in(cues, known_cues).fill_null(-1).to_numpy()
                for cues in self.cues()
            ]
        )
        matched_words = np.flatnonzero((cue_indices >= 0).any(axis=1)[self.words])
        matched_cues = cue_indices[self.words[matched_words]]
        return (
            self.sentence_of[matched_words[np.nonzero(matched_cues >= 0)[0]]],
            matched_cues[matched_cues >= 0],
        )

    def words_before(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Count the words that precede each given sentence within its text."""
        first_sentence_ids = np.searchsorted(self.text_of, self.text_of[sentence_ids])
        return np.searchsorted(self.sentence_of, sentence_ids) - np.searchsorted(
            self.sentence_of, first_sentence_ids
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each given sentence within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts = self._offsets[self.text_of[sentence_ids]]
        byte_offsets = np.stack(
            [text_starts, self._bounds[sentence_ids], self._bounds[sentence_ids + 1]]
        )
        origin, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - origin, end - origin
