"""PII detection and redaction using only column expressions, with no shuffle.

Spans validated by the base rules are always included. More permissive generators produce extra candidates,
such as spelled-out addresses, national phone numbers, IPv6 addresses and concatenated values. Boosted trees
score each candidate on its format and context, and it is accepted if its calibrated probability meets the
threshold for its PII kind.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.boosting import BoostedTrees
from cinderlake.llm.documents import temp_column_name, sanitized_text, apply_text_edits
from cinderlake.llm.pii_candidates import (
    PII_KINDS,
    find_base_spans,
    find_candidates,
    features,
    let,
)
from cinderlake.llm.pii_examples import generate_synthetic_examples

MAX_CANDIDATES = 20_000
SYNTHETIC_EXAMPLES = 6_000
PRECISION = 0.99
_PAGE_LENGTH = 1024


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted-tree classifier with a probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def detect_pii(
    labelled_docs: DataFrame,
    precision: float = PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Fit a span model on rows of ``text`` and ground-truth ``spans``, sampling at most ``max_candidates`` candidates.

    A third of the texts are held out to calibrate the trees and to select, for each kind, the lowest threshold
    of at least 0.5 that achieves ``precision``. If there is none, all candidates of that kind are rejected.
    """
    exploded_candidates = F.explode(find_candidates(F.col("text"))).alias("candidate")
    candidates_df = labelled_docs.select(
        "spans", F.xxhash64("text").alias("draw"), exploded_candidates
    )
    candidate = F.col("candidate")
    label = F.exists(
        "spans", lambda span: _span_struct(span) == _span_struct(candidate)
    ).eqNullSafe(True)
    features_df = candidates_df.select(
        "draw",
        "candidate.start",
        "candidate.kind",
        features(candidate).alias("features"),
        label.alias("label"),
    )
    sample = features_df.orderBy(*features_df.columns).head(max_candidates)
    if not sample:
        raise ValueError("The annotated texts have no candidates to learn from")
    text_hashes, _, kinds, feature_matrix, labels = map(np.array, zip(*sample))

    is_holdout = text_hashes % 3 == 0
    trees = BoostedTrees.fit(
        feature_matrix[~is_holdout], labels[~is_holdout], rounds=60, depth=5, rate=0.4
    )
    trees = trees.calibrated(feature_matrix[is_holdout], labels[is_holdout])
    probabilities = trees.predict(feature_matrix)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_KINDS}
    return SpanModel(
        trees,
        {
            kind: _threshold_for_precision(probabilities[mask], labels[mask], precision)
            for kind, mask in holdout_masks.items()
        },
    )


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on ``generate_synthetic_examples``. It is corpus-independent, so it is cached for the session."""
    return detect_pii(generate_synthetic_examples(spark, SYNTHETIC_EXAMPLES))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` array of detected PII (``start``, ``end``, ``kind``, ``is_base``), sorted by start and then kind.

    Base spans of different kinds may overlap; candidates contained in another span are dropped. Null or
    empty text has no spans. Rows are processed independently, so null ids and duplicate rows need no
    special handling. Other columns are preserved, and empty input produces empty output.
    """
    return docs.withColumn(
        "spans", let(sanitized_text(), lambda text: _detect_spans(text, model))
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one tag. Texts with no spans, including nulls, are unchanged.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
        )

    edited_col = temp_column_name(docs)
    return apply_text_edits(
        docs.withColumn(edited_col, let(sanitized_text(), redact_text)), edited_col
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    thresholds = F.create_map(
        *(F.lit(item) for entry in model.thresholds.items() for item in entry)
    )

    def is_accepted(candidate: Column) -> Column:
        return (
            let(features(candidate), model.trees.probability)
            >= thresholds[candidate.kind]
        )

    def add_sort_keys(spans: Column, is_base: bool) -> Column:
        return F.transform(
            spans,
            lambda span: _with_sort_key(
                span, F.lit(is_base), span.start, -span.end, F.lit(not is_base)
            ),
        )

    def accumulate_span(acc: Column, keyed_span: Column) -> Column:
        span = keyed_span.span
        output_span = _with_sort_key(
            span,
            span.is_base,
            span.start,
            F.array_position(F.lit([*PII_KINDS]), span.kind),
            span.end,
        )
        appended = F.when(
            span.is_base | (span.end > acc.reach),
            F.array_append(acc.taken, output_span),
        )
        return F.struct(
            appended.otherwise(acc.taken).alias("taken"),
            F.greatest(acc.reach, span.end).alias("reach"),
        )

    keyed_spans = F.concat(
        add_sort_keys(find_base_spans(text), True),
        add_sort_keys(F.filter(find_candidates(text), is_accepted), False),
    )
    span_type = "struct<start: int, end: int, kind: string, is_base: boolean>"
    empty_spans = F.array().cast(f"array<struct<key: array<long>, span: {span_type}>>")
    selected_spans = F.aggregate(
        F.sort_array(keyed_spans),
        F.struct(empty_spans.alias("taken"), F.lit(0).alias("reach")),
        accumulate_span,
    ).taken
    return F.sort_array(selected_spans).getField("span")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one tag. ``spans`` must be sorted by start offset.

    End offsets are sorted separately, so span i begins a new group if it starts at or after end i - 1.
    Spark scans from the start of a string to locate a code point, so the text is first split into pages.
    """

    def build_redacted_text(pages: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_LENGTH).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.transform(
                    F.sequence(first_page, last_page), lambda page: F.get(pages, page)
                ),
                "",
            )
            return F.substring(page_text, start % _PAGE_LENGTH + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= ends[index],
                F.concat(slice_text(ends[index], span.start), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(ends), F.length(text)),
        )

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}+"), 0)
    ends = F.array_prepend(F.sort_array(spans.getField("end")), 0)
    return let(
        pages, lambda pages: let(ends, lambda ends: build_redacted_text(pages, ends))
    )


def _span_struct(span: Column) -> Column:
    return F.struct(
        span.start.cast("int").alias("start"),
        span.end.cast("int").alias("end"),
        span.kind.alias("kind"),
    )


def _with_sort_key(span: Column, is_base: Column, *sort_cols: Column) -> Column:
    """Wrap a span in a struct whose first field is its sort key."""
    sort_key = F.array(*(col.cast("long") for col in sort_cols))
    return F.struct(
        sort_key.alias("key"),
        _span_struct(span).withField("is_base", is_base).alias("span"),
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        if (
            accepted_labels := labels[probabilities >= threshold]
        ).size and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf
