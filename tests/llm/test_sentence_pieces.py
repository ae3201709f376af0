import random
from collections import Counter
from functools import cache
from itertools import cycle, islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cinderlake.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from cinderlake.llm.viterbi import Segmenter
from cinderlake.llm.word_cache import tokenizer_file
from tests.helpers import get_executed_plan, create_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\0▁aeinst=-.9é中😀🦩",
    "   ",
    " " * 17,
    "the",
    "ation",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join) | st.text()


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(Path(path).read_bytes())


@pytest.fixture(scope="module")
def log_probabilities():
    rng = random.Random(0)
    pieces = (
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    )
    return {
        piece: -rng.uniform(1, 6)
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.5
    }


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_bpe_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@settings(deadline=None, database=None)
@given(text=st.text("abc", min_size=20, max_size=120))
def test_unigram_segmentation_score_matches_exhaustive_search(log_probabilities, text):
    @cache
    def get_best_score(suffix):
        candidates = filter(suffix.startswith, log_probabilities)
        return max(
            (
                log_probabilities[piece] + get_best_score(suffix[len(piece) :])
                for piece in candidates
            ),
            default=0,
        )

    pieces = list(Segmenter(log_probabilities, by_merges=False).segment(text))
    assert "".join(pieces) == text
    assert sum(map(log_probabilities.get, pieces)) == pytest.approx(
        get_best_score(text)
    )


def test_segmenter_emits_pieces_incrementally_from_unbounded_stream(log_probabilities):
    pieces = islice(
        Segmenter(log_probabilities, by_merges=False).segment(cycle("abcabbacc?")), 1000
    )
    assert ("abcabbacc?" * 400).startswith("".join(pieces))


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_edge_cases_round_trip(spark, path, library, in_one_pass):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 3000).replace(" ", "")),
        (2, "=" * 5000),
        (3, "  two\n\nlines "),
    ]
    encoded_df = encode_documents(
        create_corpus_df(spark, rows), path, and_decode=in_one_pass
    )
    result = encoded_df if in_one_pass else decode_documents(encoded_df, path)
    decoded_rows = collect_and_check_passthrough(result)
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(rows)
    assert all(
        row.ids == library.encode(row.text or "") and row.decoded == (row.text or "")
        for row in decoded_rows
    )
    assert get_executed_plan(result).partition("Initial Plan")[0].count("encode(") == 1


def test_decode_skips_null_control_and_out_of_range_ids(spark, path, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    encoded_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, *word_ids, None, -5, 10**6, 2],), ([lead_byte_id],)],
    )
    assert [row.decoded for row in decode_documents(encoded_df, path).collect()] == [
        "",
        "",
        "word",
        "�",
    ]
