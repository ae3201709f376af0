"""End-to-end tests for the corpus pipeline. All texts, including the insults and addresses, are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cinderlake.storage.scratch import materialize
from tests.helpers import create_df, supplied
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "All rights reserved by the publisher"


def test_each_stage_changes_only_targeted_rows(spark):
    rows = [
        (
            1,
            f"{generate_text(1, 20)}. You stupid idiot, you worthless loser. Trash and scum.",
        ),
        *((doc_id, f"{generate_text(doc_id, 30)}\n{FOOTER}") for doc_id in (2, 3, 4)),
        (5, generate_text(5, 200)),
        (6, generate_text(5, 190)),
        (7, f"{generate_text(7, 9)} jo@example.org"),
        *make_edge_case_rows(),
    ]
    changes = {
        "toxicity": (rows[:1], []),
        "line_dedup": (
            rows[1:3],
            [(doc_id, generate_text(doc_id, 30)) for doc_id in (2, 3)],
        ),
        "near_dedup": ([rows[5], (-6, generate_text("repeated", 40))], []),
        "pii": ([rows[6]], [(7, f"{generate_text(7, 9)} <EMAIL>")]),
    }
    docs, expected = create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ), Counter(rows)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, supplied("sf0.01")))
        expected, actual = expected - Counter(changes[name][0]) + Counter(
            changes[name][1]
        ), collect_and_check_passthrough(docs)
        assert (
            docs.dtypes == input_dtypes
            and Counter(row[:2] for row in actual) == expected
        ), name
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in actual
        )
    first_pieces = pack(spark, docs, supplied("sf0.01")).filter("piece = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in expected.elements()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_df(spark, "doc_id long, text string", []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
