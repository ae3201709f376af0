import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from cinderlake.llm.minhash import (
    NUM_PERMUTATIONS,
    Shingles,
    SimilarityConfig,
    find_tile_edges,
    signature,
)
from cinderlake.llm.near_dedup import mark_near_duplicates
from tests.llm.corpora import (
    ascii_lower,
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def expected_components(rows, threshold_pct):
    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components


def mutate_text(text, seed, num_edits):
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_edge_cases_large_clusters_and_transitive_chains_match_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [
        *[generate_text("copy", 20)] * 80,
        *(mutate_text(generate_text("close", 300), seed, 1) for seed in range(60)),
        # Only a few pairs in this group reach the similarity threshold, which forces cross-block comparisons.
        *(
            mutate_text(generate_text("borderline", 50), seed, 1 + seed % 2)
            for seed in range(70)
        ),
        *(" ".join(words[start : start + 104]) for start in range(0, 60, 6)),
        *(
            " ".join(words[start : start + length])
            for start, length in ((200, 24), (200, 21), (300, 23), (300, 20))
        ),
        *(
            "Few Words",
            "few\twords\n",
            "few\xa0words",
            "ÉTÉ",
            "été",
            "a a a a a a a",
            "a a a a a",
            "a a a a",
        ),
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    marked = collect_and_check_passthrough(
        mark_near_duplicates(
            create_corpus_df(spark, rows), SimilarityConfig(percent=85), block_rows=4
        )
    )

    components = expected_components(rows, 85)
    expected = [
        (
            doc_id,
            None if doc_id is None else len(get_shingles(text)),
            components.get(doc_id),
        )
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in marked
    ) == Counter(expected)
    expected_kept = {
        (doc_id, text) for doc_id, text in rows if components.get(doc_id) == doc_id
    }
    assert Counter((row.doc_id, row.text) for row in marked if row.kept) == Counter(
        expected_kept
    )


def test_signature_collisions_behave_like_independent_trials():
    texts = [
        text
        for seed in range(400)
        for text in (generate_text(seed, 104), generate_text(seed, 84))
    ]
    signatures = np.stack(
        [signature(hashes) for hashes in Shingles(pa.array(texts), 5).hashed_sets()]
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(collisions.mean() - 0.8 * NUM_PERMUTATIONS) < 1
    assert collisions.var() < 1.25 * 0.8 * 0.2 * NUM_PERMUTATIONS
    assert collisions.min() > SimilarityConfig(percent=80).min_collisions


def test_large_cluster_emits_only_spanning_tree_edges():
    texts = [mutate_text(generate_text("crowd", 300), seed, 1) for seed in range(100)]
    common_fields = {
        "variant": 0,
        "coordinates": list(range(50)),
        "posted": True,
        "probing": True,
    }
    rows = [
        {"doc_id": doc_id, "component": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts)
    ]
    assert (
        len(find_tile_edges(pa.Table.from_pylist(rows), SimilarityConfig()))
        == len(texts) - 1
    )


def test_counts_collisions_in_prefix_of_only_one_row():
    common_fields = {
        "variant": 0,
        "text": generate_text("same", 30),
        "posted": True,
        "probing": True,
    }
    rows = [
        {
            "doc_id": size,
            "component": size,
            "coordinates": list(range(size)),
            **common_fields,
        }
        for size in (1, 100)
    ]
    assert find_tile_edges(
        pa.Table.from_pylist(rows), SimilarityConfig()
    ).to_pylist() == [{"a": 100, "b": 1}]
