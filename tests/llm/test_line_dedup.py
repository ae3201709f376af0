from collections import Counter, defaultdict

from cinderlake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    ascii_lower,
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "All rights reserved by the publisher"


def expected_texts(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        return (
            doc_id is None
            or len(normalize(line)) < 20
            or len(ids_by_line[normalize(line)]) < 3
            or doc_id == max(ids_by_line[normalize(line)])
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_edge_cases_and_high_frequency_line_match_brute_force(spark):
    texts = [
        *(
            f"{generate_text(i, 8)}\n{FOOTER}\n\n{generate_text(i % 90, 9)}"
            for i in range(200)
        ),
        FOOTER,
        f"\t{FOOTER.upper()} \r\n\xa0{FOOTER}\n",
        *["😀" * 19 + "\n" + "é" * 20] * 3,
        "É" * 20,
        *["only two documents hold this\n" * 3] * 2,
        "\n".join([FOOTER, "x"] * 3000),
        f"{FOOTER}\nlast holder\n{FOOTER}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, FOOTER)]
    docs = create_corpus_df(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    actual = Counter(
        (row.doc_id, row.n_lines, row.n_dropped, row.kept_text)
        for row in collect_and_check_passthrough(result)
    )
    assert actual == Counter(expected_texts(rows))
    plan = get_executed_plan(result)
    assert "rangepartitioning" in plan and "Python" not in plan


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = create_corpus_df(
        spark, [(1, f"a\nb\n{FOOTER}\n{FOOTER}\nc"), (2, FOOTER), (3, FOOTER), (4, "d")]
    )
    assert {row.doc_id: row.keep for row in build_keep_bitmaps(docs).collect()} == {
        1: [(0, 2), (4, 1)],
        2: [],
    }
