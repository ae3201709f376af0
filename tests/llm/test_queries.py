"""Tests for the LLM queries against a supplied dataset and an empty one."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from cinderlake.llm import queries
from cinderlake.queries import get_expected_sql, find_queries
from tests.helpers import assert_matches_sql, supplied
from tests.llm.test_near_dedup import expected_components
from tests.llm.test_pii import expected_base_spans
from tests.llm.test_substring_dedup import expected_removals

QUERIES = find_queries("cinderlake.llm")
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def run_all_queries(spark, data_dir):
    """Run all queries and return their futures by name. Jobs this small finish faster when run concurrently."""

    def run_query(query):
        result = query(spark.newSession(), data_dir)
        assert not [
            node
            for node in UNSCALABLE_NODES
            if node in result._jdf.queryExecution().executedPlan().toString()
        ]
        return result.toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.fixture(scope="module")
def results(spark):
    return run_all_queries(spark, supplied("sf0.001"))


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no documents")
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{supplied('sf0.001')}/{name}")[:0], data_dir / name
        )
    return run_all_queries(spark, str(data_dir))


@pytest.fixture(scope="module")
def texts():
    documents = pq.read_table(f"{supplied('sf0.001')}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in documents.to_pylist()}


def by_id(results, name, *columns):
    return {
        row["doc_id"]: tuple(row[column] for column in columns)
        for row in results[name].result().to_pylist()
    }


@pytest.mark.parametrize("name", QUERIES)
def test_empty_dataset_returns_same_schema_and_no_rows(results, empty_results, name):
    non_empty = results[name].result()
    empty = empty_results[name].result()
    assert non_empty.num_rows > 0 == empty.num_rows
    assert (empty.schema.names, empty.schema.types) == (
        non_empty.schema.names,
        non_empty.schema.types,
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_expected_sql(query)]
)
def test_query_matches_reference_sql(results, name):
    assert_matches_sql(
        results[name].result(), get_expected_sql(QUERIES[name]), supplied("sf0.001")
    )


def test_pii_counts_and_hashes_match_brute_force(results, texts):
    actual = by_id(
        results,
        "personal_data",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    )
    for doc_id, text in texts.items():
        spans = [
            f"{kind}:{start}:{end}" for start, end, kind in expected_base_spans(text)
        ]
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert actual[doc_id][:5] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id][5].split(","))


def test_repeated_substrings_match_brute_force(results, texts):
    assert by_id(
        results, "repeated_substrings", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in expected_removals(
            texts.items(), 100
        ).items()
    }


def test_near_duplicates_match_brute_force(results, texts):
    expected = {
        doc_id: (component_id, doc_id == component_id)
        for doc_id, component_id in expected_components(texts.items(), 85).items()
    }
    assert by_id(results, "near_duplicates", "component_id", "kept") == expected


def test_texts_round_trip_through_tokenization_and_sharding(results, texts):
    assert by_id(results, "sentence_piece_ids", "round_trip") == dict.fromkeys(
        texts, (True,)
    )
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert by_id(results, "shuffled_shards", "size", "text_crc32") == expected


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    scores = queries.toxicity_scores(spark, supplied("sf0.1")).toArrow()
    rows = scores.join(
        pq.read_table(f"{supplied('sf0.1')}/labels.parquet"),
        "doc_id",
        join_type="inner",
    ).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    toxic_ids, predicted_ids = (
        {row["doc_id"] for row in held_out if row[name]}
        for name in ("toxic", "predicted")
    )
    assert len(toxic_ids & predicted_ids) >= 0.9 * len(predicted_ids)
    assert len(toxic_ids & predicted_ids) >= 0.85 * len(toxic_ids)
