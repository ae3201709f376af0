import random
from math import log

import numpy as np
import pyarrow as pa
import pytest

from cinderlake.llm.noisy_or import NEAR_WORDS, SentenceFeatures
from cinderlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import create_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobnak", "snurfle", "wibbet")


def document(number):
    """Return a synthetic text and its toxic sentence (None if the text is clean)."""
    rng = random.Random(number)
    sentences = [
        f"{generate_text(rng.random(), rng.randint(3, 9))}."
        for _ in range(rng.randint(1, 12))
    ]
    if number % 5:
        return " ".join(sentences), None
    toxic_sentence = f"{generate_text(number, 2)} {rng.choice(INSULTS).title()}{rng.choice(['', 's', 'ish'])}!"
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return " ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_corpus_df(
        spark,
        [(doc_id, document(doc_id)[0]) for doc_id in range(300)]
        + make_edge_case_rows(),
    )
    # Flip two labels, then add null, duplicate and unmatched labels.
    labels = [
        (doc_id, int(doc_id % 5 == 0) ^ (doc_id in (7, 10))) for doc_id in range(300)
    ]
    labels += [(5, 1), (6, None), (None, 1), (-1, 0), (-6, 0), (9999, 1)]
    return fit_toxicity(docs_df, create_df(spark, "doc_id long, toxic int", labels))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    expected = {doc_id: document(doc_id) for doc_id in range(1000, 1300)}
    scored = collect_and_check_passthrough(
        score_toxicity(
            create_corpus_df(
                spark, [(doc_id, text) for doc_id, (text, _) in expected.items()]
            ),
            model,
        )
    )
    assert sum(
        (row.score >= THRESHOLD) == bool(expected[row.doc_id][1]) for row in scored
    ) >= 0.99 * len(expected)
    for row in scored:
        if sentence := expected[row.doc_id][1]:
            assert [
                row.text[span.start : span.end].strip() for span in row.offending
            ] == [sentence]


def fit_model(spark, extra_rows, **fit_kwargs):
    """Fit a model on 300 base documents plus extra (doc_id, text, toxic) rows."""
    base_rows = [
        (doc_id, document(doc_id)[0], int(doc_id % 5 == 0)) for doc_id in range(300)
    ]
    labelled_df = create_df(
        spark, "doc_id long, text string, toxic int", base_rows + extra_rows
    )
    return fit_toxicity(
        labelled_df.drop("toxic"), labelled_df.drop("text"), **fit_kwargs
    )


@pytest.mark.parametrize(
    "ids", [range(300, 450), [300] * 150], ids=["own ids", "one id"]
)
def test_held_out_recall_is_robust_to_heavily_duplicated_long_text(spark, ids):
    long_text = (
        " ".join(f"{generate_text(f'long {i}', 8)}." for i in range(600)) + " Grobnak!"
    )
    # Each insult also appears in a non-toxic text, so it is predictive only through its much higher frequency in toxic texts.
    benign_rows = [
        (
            500,
            " ".join(
                f"{insult}{suffix}."
                for insult in INSULTS
                for suffix in ("", "s", "ish")
            ),
            0,
        )
    ]
    model = fit_model(spark, benign_rows + [(doc_id, long_text, 1) for doc_id in ids])
    texts, toxic_sentences = zip(*map(document, range(1000, 1300)))
    predicted_toxic = (
        model.judge(pa.array(texts)).field("score").to_numpy() >= THRESHOLD
    )
    is_toxic = np.array([sentence is not None for sentence in toxic_sentences])
    assert (
        predicted_toxic[is_toxic].mean() >= 0.95
        and not predicted_toxic[~is_toxic].any()
    )
    assert model == fit_model(spark, benign_rows + [(300, long_text, 1)])


def test_duplicates_are_sampled_once_with_majority_label(spark):
    duplicates = [
        (1000 + i, document(i % 20 * 5 + 1)[0], int(i < 20)) for i in range(2000)
    ]
    model = fit_model(spark, duplicates, max_documents=200)
    assert model.weights and model == fit_model(spark, [], max_documents=200)


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    clean_rows = [row for row in make_edge_case_rows() if row[0] != -5] + [
        (1, "plain words. " * 2000)
    ]
    docs_df = create_corpus_df(
        spark, [*clean_rows, (2, "plain words " * 40_000 + "“snurfle”")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        map(repr, (row[:2] for row in collect_and_check_passthrough(filtered_df)))
    ) == sorted(map(repr, clean_rows))


def test_sentence_scores_combine_by_noisy_or():
    model = ToxicityModel({"half": log(9)}, bias=-log(9))
    results = model.judge(pa.array(["Half. Half?\tother", "half half", "", "..."]))
    assert results.field("score").to_pylist() == pytest.approx(
        [1 - 0.5 * 0.5, 0.9, 0, 0]
    )


def test_borderline_words_need_nearby_support_and_low_weight_words_are_not_flagged():
    model = ToxicityModel(
        {"doubtful": 7, "faint": 0.5, "blatant": 40}, bias=-9, support=0.5
    )
    far_apart_text = f"Doubtful. {'plain ' * NEAR_WORDS}. Doubtful."
    texts = [
        "Doubtful.",
        "Doubtful.",
        far_apart_text,
        "Doubtful. Plain. Doubtful.",
        "Faint. Blatant.",
    ]
    results = model.judge(pa.array(texts)).to_pylist()
    assert [result["score"] >= THRESHOLD for result in results] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert [[span["start"] for span in result["offending"]] for result in results] == [
        [],
        [],
        [],
        [0, 17],
        [7],
    ]


def test_scores_are_independent_of_batching(model):
    texts = [
        " ".join(document(i + offset)[0] for offset in range(12)) for i in range(40)
    ]
    assert model.judge(pa.array(texts)).to_pylist() == [
        model.judge(pa.array([text]))[0].as_py() for text in texts
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = SentenceFeatures(
        rng.integers(5, size=90),
        rng.integers(60, size=90) * 9,
        rng.integers(8, size=90),
        0.5,
    )
    weights = rng.exponential(size=8)
    upstream_grad = rng.normal(size=len(features.text_of))
    differences = [
        upstream_grad @ (features.evidence(weights + step) - features.evidence(weights))
        for step in np.eye(8) * 1e-7
    ]
    assert features.gradient(weights, upstream_grad) * 1e-7 == pytest.approx(
        differences, rel=1e-4
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)], [(1, 1), (2, 0)]]
)
def test_scores_are_zero_without_informative_training_examples(spark, labels):
    model = fit_toxicity(
        create_corpus_df(spark, [(1, None), (2, "")]),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    assert (
        model.judge(pa.array(["Some words.", ""])).to_pylist()
        == [{"score": 0, "offending": []}] * 2
    )
