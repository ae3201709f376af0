import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from cinderlake.llm.bit_slices import (
    pack_bitmap,
    to_bit_slices,
    top_rows,
    decode_values,
    weighted_sum,
)
from cinderlake.llm.search import build_index, quantize, search
from tests.helpers import assert_rows, create_df


def nearest(spark, rows, **block_options):
    embeddings = create_df(spark, "vec_id long, embedding array<double>", rows)
    vectors = quantize(
        embeddings.withColumns(
            {"vector": F.lit(1), "block": F.lit(2), "score": F.lit(3)}
        )
    )
    return search(
        build_index(vectors, **block_options),
        vectors.filter("vec_id % 5 = 0"),
        5,
        **block_options
    )


def brute_force_search(rows):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[query_id], candidate))
            for vec_id, candidate in quantized.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.just(4), st.integers(1, 130)),
        elements=st.integers(0, 700),
    ),
    arrays(np.int64, 4, elements=st.integers(-300, 300)),
)
def test_bitmap_arithmetic_matches_integer_arithmetic(attributes, weights):
    rows = np.arange(attributes.shape[1])
    scores = weights @ attributes
    sum_slices, offset = weighted_sum(to_bit_slices(attributes), weights)
    assert [
        value + offset for value in decode_values(sum_slices, rows)
    ] == scores.tolist()
    top_k = sorted(rows[1:], key=lambda row: (-scores[row], row))[:5]
    assert sorted(top_rows(sum_slices, pack_bitmap(rows > 0), 5)) == sorted(top_k)


def test_edge_cases_and_ties_match_brute_force(spark):
    rng = random.Random(0)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(200)] + [
        [0.9] * 6
    ] * 100
    valid_rows = list(
        enumerate(
            [*vectors, [], [0.0] * 6, [1.0], [-0.001] * 9, [-3e5] * 6, [2.0] * 9],
            start=-20,
        )
    )
    invalid_rows = [
        (500, None),
        (505, [1.0, None]),
        (510, [math.nan]),
        (515, [-math.inf]),
        (None, [9.0]),
    ]
    assert_rows(
        nearest(spark, valid_rows + valid_rows[:30] + invalid_rows, block_rows=40),
        brute_force_search(valid_rows),
    )


def test_supports_large_magnitude_vectors_as_queries_and_candidates(spark):
    rng = random.Random(0)
    rows = [(vec_id, [rng.uniform(-1, 1) for _ in range(3)]) for vec_id in range(40)]
    rows += [
        (50, [1e7, 0.5]),
        (51, [0.0, -3e13]),
        (55, [0.5, 0.0, 0.5, 1e30]),
        (60, [0.0] * 4 + [-1.7e16] * 3),
    ]
    assert_rows(nearest(spark, rows, block_rows=10), brute_force_search(rows))


def test_score_overflow_outside_top_k_is_ignored(spark):
    rows = [(vec_id, [vec_id + 1.0]) for vec_id in range(6)] + [(6, [-1e30])]
    assert_rows(nearest(spark, rows, block_rows=2), brute_force_search(rows))


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_score_overflow_in_top_k_raises(spark, component):
    with pytest.raises(Exception, match="query 520 and vector 1 does not fit 64 bits"):
        nearest(spark, [(520, [component]), (1, [1.0])]).collect()


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert_rows(
        nearest(spark, [(0, [1.0]), (1, [-0.5]), (2, [0.0])]),
        [(0, 1, 2, 0), (0, 2, 1, -32768)],
    )


def test_empty_table_returns_no_matches(spark):
    assert_rows(nearest(spark, []), [])


def test_block_size_is_bounded_with_duplicate_rows_and_skewed_ids(spark):
    rows = [(1, [0.5, 0.25])] * 300 + [(2, [i / 256, 1.0]) for i in range(300)]
    index = build_index(
        quantize(create_df(spark, "vec_id long, embedding array<double>", rows)),
        block_rows=50,
    )
    block_sizes = [len(block.ids) for block in index.collect()]
    assert sum(block_sizes) == 301 and max(block_sizes) <= 50
