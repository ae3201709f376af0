import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinderlake.llm.arrays import to_buffers
from cinderlake.llm.bwt import START, build_suffix_index
from cinderlake.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def expected_removals(rows, window):
    seen, removals = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    ):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        removals[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return removals


def assert_removals(spark, rows, window, collection):
    expected = expected_removals(rows, window)
    result = collect_and_check_passthrough(
        remove_repeated_spans(create_corpus_df(spark, rows), window, collection)
    )
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        assert (row.removed, row.kept_bytes) == expected.get(
            (row.doc_id, text), ([], text.encode())
        ), row.doc_id


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é", min_size=1, max_size=12), min_size=1, max_size=8))
def test_bwt_and_lcp_match_naive_suffix_sort(texts):
    strings = [text.encode() for text in texts]
    data, offsets = to_buffers(pa.array(strings))
    suffixes = sorted(
        (string[start:], offset + start, string[start - 1] if start else START)
        for string, offset in zip(strings, offsets)
        for start in range(len(string))
    )
    sorted_suffixes, starts, preceding_bytes = map(list, zip(*suffixes))
    index = build_suffix_index(data, offsets)
    assert (index.suffixes.tolist(), index.bwt.tolist()) == (starts, preceding_bytes)
    assert index.lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


def test_removals_match_brute_force_for_edge_cases_and_frequent_passage(spark):
    passage = generate_text("passage", 30)
    digits = str(7**200)
    long_text = generate_text("long", 45_000)
    texts = [
        *(
            f"{generate_text(i, 12)} {passage} {generate_text(-i - 0.5, 12)}"
            for i in range(150)
        ),
        *(
            f"<{digits[:100]}>",
            f"[{digits[:99]}]",
            f"({digits[:100]})",
            digits[:50],
            digits[50:100],
        ),
        *("a" * 100, "b" * 101, "xy" * 300, generate_text("twice", 20) * 2),
        long_text.encode()[130_000:132_000].decode(errors="ignore"),
    ]
    assert_removals(
        spark, [*enumerate(texts), *make_edge_case_rows()], window=100, collection=32
    )


def test_anchor_splitting_preserves_all_matches_with_binary_alphabet(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)] + [
        "a" * 2500
    ]
    assert_removals(spark, list(enumerate(texts)), window=12, collection=3)


def test_rejects_single_byte_window(spark):
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeated_spans(create_corpus_df(spark, []), window=1)
