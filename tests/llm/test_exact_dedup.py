from collections import Counter, defaultdict

from cinderlake.llm import exact_dedup
from cinderlake.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpora import (
    ascii_lower,
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def expected_marks(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for index, (doc_id, text) in enumerate(rows):
        ids = [None] if doc_id is None else ids_by_text[ascii_lower(text)]
        yield doc_id, max(ids), len(ids), doc_id is None or (
            doc_id == max(ids) and rows.index((doc_id, text)) == index
        )


def assert_marks(spark, rows, block_bytes):
    marked = collect_and_check_passthrough(
        mark_exact_duplicates(create_corpus_df(spark, rows), block_bytes)
    )
    actual = Counter(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in marked
    )
    assert actual == Counter(expected_marks(rows))


def test_edge_cases_and_large_duplicate_group_match_brute_force(spark):
    long_text = generate_text("long", 45_000)
    texts = [
        long_text,
        long_text[:-1] + "x",
        long_text + " ",
        "Case",
        "cASE",
        "Été",
        "été",
        *["a crowd"] * 300,
    ]
    assert_marks(
        spark, [*enumerate(texts), *make_edge_case_rows()], block_bytes=1 << 17
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    texts = [f"{i:b}"[1:] for i in range(1, 256)]
    assert_marks(spark, list(enumerate(texts + texts[::7])), block_bytes=2)
