"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinderlake.llm.boosting import BoostedTrees
from cinderlake.llm.pii import default_span_model, find_personal_data, redact_pii
from cinderlake.llm.pii_candidates import PII_KINDS
from cinderlake.llm.pii_examples import generate_synthetic_examples
from tests.helpers import evaluate_column_function, get_executed_plan, create_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    make_edge_case_rows,
)

FRAGMENTS = [
    *"@@..--  +()_%\na1709é😀",
    "x@y.z",
    "10.0.0.",
    "255",
    "256",
    "0000",
    "+44 20",
]
FRAGMENTS += ["4111", " 1111", "4111111111111111"]

# PII that the base rules miss. Guillemets mark the expected spans.
OBFUSCATED_PII_CASES = [
    "Write to «maria.k [at] mailhost [dot] org» today.",
    "She is «pat at example dot com», I think",
    "The desk answers on «(415) 555-0132» until five.",
    "Try «212-555-0147».",
    "London office: «020 7946 0958»",
    "phone: «6175550119»",
    "seen from «2001:db8:85a3::8a2e:370:7334» twice",
    "blocked «203[.]0[.]113[.]77» yesterday",
    "used «4111.1111.1111.1111» for it",
    "both «4111111111111111» «5500005555555559» failed",
    "(«+1 (202) 555-0173» «198.51.100.204»)",
]
NON_PII_TEXTS = [
    "We met at noon. Then we left.",
    "Look at this.It is fine",
    "Released 2021-03-04 at 10:15:30, priced 1 250 000,00",
    "order no. 6175550119",
    "tracking 4111111111111112",
    "checksum 9f6175550119ab34c0",
    "pi is 3.14159265358979",
    "ISBN 978-0-306-40615-7",
]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def expected_base_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (*match.span(), kind) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: (span[0], PII_KINDS.index(span[2])))


def test_base_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "+4111111111111111", "0000255.0.0.1"]
    texts += ["1 " * 20_000, "é a@b.c" * 700, "a@b" + ".c" * 20_000]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_and_check_passthrough(
        find_personal_data(create_corpus_df(spark, rows), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert [span[:3] for span in row.spans if span.is_base] == expected_base_spans(
            row.text
        ), row.text
        assert row.spans == sorted(
            set(row.spans),
            key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
        )


def test_model_detects_pii_missed_by_rules_without_false_positives(spark, model):
    annotated_texts = OBFUSCATED_PII_CASES + NON_PII_TEXTS + ["a" * 300_000 + " @ 1"]
    docs = create_df(
        spark, "text string", [(re.sub("[«»]", "", text),) for text in annotated_texts]
    )
    rows = find_personal_data(docs, model).collect()
    actual = [[row.text[span.start : span.end] for span in row.spans] for row in rows]
    assert actual == [re.findall("«(.*?)»", text) for text in annotated_texts]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples, model).collect()
    ground_truth, predicted = (
        {(row.text, span[:3]) for row in rows for span in row[name]}
        for name in ("truth", "spans")
    )
    model_spans = {
        (row.text, span[:3]) for row in rows for span in row.spans if not span.is_base
    }
    assert len(predicted & ground_truth) >= 0.93 * len(ground_truth)
    assert len(model_spans & ground_truth) >= 0.97 * len(model_spans) > 200


def test_redaction_replaces_spans_with_tags_and_preserves_other_data(spark, model):
    redactions = {
        "😀 jo@example.org, or 10.1.2.3!": "😀 <EMAIL>, or <IP>!",
        "a 4111111111111111@example.org b": "a <EMAIL> b",
        "call (415) 555-0132": "call <PHONE>",
        "nothing in 2021": "nothing in 2021",
        "": "",
        None: None,
    }
    docs = create_corpus_df(spark, list(enumerate(redactions))).withColumn(
        "n_chars", F.lit(-1)
    )
    redacted_df = redact_pii(docs, model)
    assert redacted_df.dtypes == docs.dtypes and "Python" not in get_executed_plan(
        redacted_df
    )
    expected = [
        (after, -1 if after == before else len(after))
        for before, after in redactions.items()
    ]
    assert [
        (row.text, row.n_chars)
        for row in sorted(collect_and_check_passthrough(redacted_df))
    ] == expected


def test_redaction_of_long_texts_with_many_spans_matches_brute_force(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(1500))) for _ in range(40)]
    texts += [
        "😀" * length + " a@b.org" + suffix
        for length in range(1014, 1026)
        for suffix in ("", "\r\n")
    ]
    docs = create_corpus_df(spark, list(enumerate([*texts, "é a@b.c\n" * 1000])))
    spans_by_id = {
        row.doc_id: row.spans for row in find_personal_data(docs, model).collect()
    }
    for row in redact_pii(docs.withColumn("original", F.col("text")), model).collect():
        expected, max_end = "", 0
        for span in spans_by_id[row.doc_id]:
            if span.start >= max_end:
                expected += f"{row.original[max_end : span.start]}<{span.kind.upper()}>"
            max_end = max(max_end, span.end)
        assert row.text == expected + row.original[max_end:]


def test_boosted_trees_learn_feature_interaction_and_spark_scores_match(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (6000, 3))
    probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(len(features)) < probabilities
    trees = BoostedTrees.fit(
        features[:4000], labels[:4000], rounds=10, depth=3, rate=0.4
    )
    trees = trees.calibrated(features[4000:], labels[4000:])
    assert np.abs(trees.predict(features) - probabilities).mean() < 0.03
    spark_scores = evaluate_column_function(
        spark,
        lambda name: trees.probability(F.col(name)),
        "x array<int>",
        zip(features[:50].tolist()),
    )
    assert spark_scores == pytest.approx(trees.predict(features[:50]))
