import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinderlake.llm.byte_bpe import ByteLevelEncoder
from cinderlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from cinderlake.llm.packing_plan import best_fit, plan_patterns
from cinderlake.llm.word_cache import tokenizer_file
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　\0aZ9.'é中😀",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ByteLevelEncoder(Path(path).read_bytes())


def count_sequences(plan):
    return sum(count for _, count in plan)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(Path(tokenizer_file("word_bpe_49k.json")).read_bytes())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_within_capacity(length_counts):
    packed_counts = Counter()
    for pattern, count in plan_patterns(length_counts, 40):
        assert sum(pattern) <= 40 and count > 0
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == length_counts


def test_exact_complements_use_fewer_sequences_than_best_fit():
    length_counts = {5: 1, 4: 2, 3: 1, 2: 2}
    assert plan_patterns(length_counts, 10) == [((5, 3, 2), 1), ((4, 4, 2), 1)]
    assert count_sequences(best_fit(length_counts, 10)) == 3


@pytest.mark.parametrize("mean", [4.5, 6.0, 6.5])
def test_sequence_count_is_close_to_lower_bound(mean):
    rng = random.Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(mean, 1)) % 2048 + 1 for _ in range(20_000)
    )
    assert (
        count_sequences(plan_patterns(length_counts, 2048))
        <= 1.002 * sum(length_counts.elements()) / 2048 + 1
    )


def test_packed_sequences_preserve_document_token_ids(spark, path, library_ids):
    texts = [
        *(generate_text(i, i % 25) for i in range(200)),
        " a" * 63,
        " a" * 64,
        *["crowd"] * 300,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -64))])
        ):
            expected[
                doc_id,
                piece,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(create_corpus_df(spark, rows), path, capacity=64),
        capacity=64,
    )
    pieces = packed_df.orderBy("offset").collect()
    pieces_by_sequence = defaultdict(list)
    assert Counter(piece[:5] for piece in pieces) == expected
    for piece in pieces:
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(pieces_by_sequence))
    )
    for sequence in sequences:
        parts = pieces_by_sequence[sequence.sequence_id]
        *offsets, total_length = accumulate((part.length for part in parts), initial=0)
        assert total_length <= 64 and sequence.offsets == offsets == [
            part.offset for part in parts
        ]
        assert sequence.ids == b"".join(part.ids for part in parts)
