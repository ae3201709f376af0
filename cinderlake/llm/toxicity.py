"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its own and nearby cues (lexical features), and ``noisy_or``
combines the scores. Labels are document-level, so training must infer which sentences are toxic, and
the fitted model can identify them. Scoring is a single pass over the texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.arrays import (
    chunk_slices,
    split_batches,
    lengths_to_offsets,
    parent_indices,
)
from cinderlake.llm.boosting import sigmoid
from cinderlake.llm.documents import (
    select_keyed_documents,
    temp_column_name,
    sanitized_text,
)
from cinderlake.llm.noisy_or import BIAS, SUPPORT, SentenceFeatures, fit_weights
from cinderlake.llm.sentences import Sentences
from cinderlake.storage.scratch import materialize

THRESHOLD = 0.7
MAX_DOCUMENTS = 20_000
MAX_CUES = 4096

_SENTENCE_THRESHOLD = 0.5
# Cue selection thresholds: the toxic-to-clean frequency ratio and the log-likelihood ratio.
_MIN_LIFT, _MIN_EVIDENCE = 8, 3.0
_COUNT_COLUMNS = ("toxic", "clean", "toxic_texts")
_PREDICTION_TYPE = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose sentence log-odds sum ``bias``, cue weights, and ``support`` times nearby cue weights.

    Sentences without cues score 0, so length alone cannot make a text toxic.
    """

    weights: dict[str, float]
    bias: float = BIAS
    support: float = 0.0

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity ``score`` and the ``offending`` sentences for each text."""
        sentences = Sentences(texts)
        sentence_ids, cue_ids = sentences.occurrences(
            pa.array(list(self.weights), pa.large_string())
        )
        features = SentenceFeatures(
            sentences.text_of[sentence_ids],
            sentences.words_before(sentence_ids),
            cue_ids,
            self.support,
        )
        log_odds = self.bias + features.evidence(
            np.fromiter(self.weights.values(), float)
        )

        toxic_indices = np.flatnonzero(sigmoid(log_odds) >= _SENTENCE_THRESHOLD)
        starts, ends = sentences.spans(sentence_ids[features.first_hit[toxic_indices]])
        spans = pa.StructArray.from_arrays(
            [starts, ends, sigmoid(log_odds[toxic_indices])], ["start", "end", "score"]
        )
        offending = _group_by_text(spans, features.text_of[toxic_indices], len(texts))
        return pa.StructArray.from_arrays(
            [features.noisy_or(log_odds, len(texts)), offending], ["score", "offending"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model with at most ``max_cues`` cues on a sample of at most ``max_documents`` distinct labelled texts.

    ``labels`` has columns ``doc_id`` and ``toxic``. Null labels are ignored, and an id with both labels is toxic.
    Duplicate texts count as one example, which is toxic if at least half of its labelled ids are.
    If either class has no examples, the model has no cues and scores every text 0.
    """
    examples = materialize(_sample_examples(docs, labels, max_documents))
    cue_scores = _select_cues(_count_cues(examples), max_cues)
    if not cue_scores:
        return ToxicityModel({})
    bags = _extract_features(examples, list(cue_scores))
    hits = bags["hits"].combine_chunks()
    word_offsets, cue_ids = (field.to_numpy() for field in hits.flatten().flatten())
    features = SentenceFeatures(
        parent_indices(hits.value_lengths().to_numpy()), word_offsets, cue_ids, SUPPORT
    )
    weights = fit_weights(
        features, bags["toxic"].to_numpy(), np.fromiter(cue_scores.values(), float)
    )
    return ToxicityModel(
        dict(compress(zip(cue_scores, weights.tolist()), weights)), BIAS, SUPPORT
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's ``score`` from 0 to 1, and its ``offending`` sentences with ``start``, ``end`` and ``score``.

    Scores depend only on the text, so missing ids and duplicate rows have no effect. A null or empty text
    has no sentences and scores 0. Other columns are preserved, and empty input produces empty output.
    """
    prediction_col = temp_column_name(docs)
    scored = docs.withColumn(prediction_col, _predict(model))
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in ("score", "offending")}
    ).drop(prediction_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving the input schema."""
    return docs.filter(_predict(model)["score"] < threshold)


def _predict(model: ToxicityModel) -> Column:
    @F.arrow_udf(_PREDICTION_TYPE)
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[rows]) for rows in chunk_slices(texts)]
        )

    return predict_batch(sanitized_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample distinct labelled texts, returning ``digest``, ``toxic`` and the full ``text``.

    Without deduplication, copies of one text could dominate the sample and make all other cues look rare.
    Sampling is done on digests, so only the sampled texts are shuffled.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = labels_by_id.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = select_keyed_documents(docs)
    digest = F.unhex(F.sha2("text", 256))
    by_digest = (
        texts.select("doc_id", digest.alias("digest"))
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("digest")
    )
    deduped = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        (2 * F.count_if("toxic") >= F.count("*")).alias("toxic"),
    )
    sample_keys = deduped.orderBy("digest").limit(max_documents)
    # An id may have multiple texts or duplicate rows, so match on the digest and deduplicate.
    sampled = texts.join(F.broadcast(sample_keys), "doc_id").filter(
        F.col("digest") == digest
    )
    return sampled.select("digest", "toxic", "text").distinct()


def _count_cues(examples: DataFrame) -> DataFrame:
    """For each ``cue``, count the matching words in ``toxic`` and ``clean`` texts, and the ``toxic_texts`` containing it.

    Each word counts once per text, so distinct forms of a stem raise its count but repetition does not.
    """

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sentences = Sentences(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            if not len(sentences.words):
                continue
            encoded_cues = pa.concat_arrays(sentences.cues()).dictionary_encode()
            cue_names = encoded_cues.dictionary.cast(pa.string())
            vocab_cue_ids = (
                encoded_cues.indices.fill_null(-1)
                .to_numpy()
                .reshape(-1, len(sentences.vocabulary))
            )
            # The vocabulary has a separate entry for each case and punctuation variant of a word.
            _, first_variants, vocab_to_word = np.unique(
                vocab_cue_ids[0], return_index=True, return_inverse=True
            )
            word_ids, rows = _distinct_pairs(
                vocab_to_word[sentences.words], sentences.text_of[sentences.sentence_of]
            )
            cue_ids = vocab_cue_ids[:, first_variants[word_ids]]
            cue_ids, rows = (
                cue_ids[cue_ids >= 0],
                np.broadcast_to(rows, cue_ids.shape)[cue_ids >= 0],
            )
            toxic_mask = is_toxic[rows]
            subsets = (
                cue_ids[toxic_mask],
                cue_ids[~toxic_mask],
                _distinct_pairs(cue_ids[toxic_mask], rows[toxic_mask])[0],
            )
            counts = (
                np.bincount(subset, minlength=len(cue_names)) for subset in subsets
            )
            yield pa.record_batch([cue_names, *counts], names=["cue", *_COUNT_COLUMNS])

    counts = examples.mapInArrow(
        count_cues,
        ", ".join(["cue string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    return counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _select_cues(counts: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the cues that are much more frequent in toxic than in clean texts, with their log-likelihood ratios."""
    counts = materialize(counts)
    toxic = F.col("toxic")
    clean = F.col("clean")
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not (total_toxic and total_clean):
        return {}

    def llr_term(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return F.coalesce(count * F.log(count / expected), F.lit(0.0))

    candidates = counts.filter(
        (F.col("toxic_texts") >= 2)
        & (toxic / total_toxic > _MIN_LIFT * clean / total_clean)
    )
    scored = candidates.select(
        "cue",
        (llr_term(toxic, total_toxic) + llr_term(clean, total_clean)).alias("evidence"),
    )
    return dict(
        scored.filter(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "cue")
        .head(max_cues)
    )


def _extract_features(examples: DataFrame, cues: list[str]) -> pa.Table:
    """Collect each example's label and per-sentence cue hits, without the text."""

    def extract_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sentences = Sentences(chunk["text"])
            sentence_ids, cue_ids = sentences.occurrences(
                pa.array(cues, pa.large_string())
            )
            word_offsets = sentences.words_before(sentence_ids).astype(np.int32)
            hits = pa.StructArray.from_arrays(
                [word_offsets, cue_ids], ["words_before", "cue"]
            )
            hits_by_text = _group_by_text(
                hits, sentences.text_of[sentence_ids], len(chunk)
            )
            yield chunk.drop_columns("text").append_column("hits", hits_by_text)

    schema = (
        "digest binary, toxic boolean, hits array<struct<words_before: int, cue: int>>"
    )
    return examples.mapInArrow(extract_hits, schema).toArrow().sort_by("digest")


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)


def _group_by_text(items: pa.Array, rows: np.ndarray, num_texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=num_texts)).astype(np.int32),
        items,
    )
