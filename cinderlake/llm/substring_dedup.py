"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus, using suffix arrays.

A corpus does not fit in one suffix array, so the work is split into collections without losing any match. A
*window* is a substring of the minimum match length, and its *anchor* is its minimizer (minimum-hash substring).
Consecutive windows that share an anchor form a *passage*. Equal windows have equal anchors, so passages are
shuffled by anchor, skipping anchors that occur only once. Tasks read Spark's sorted files sequentially and build
the Burrows-Wheeler transform and LCP array (``bwt``) for one bounded collection of passages at a time.

An anchor with too many passages for one collection or task is split. Windows with no earlier match in their
split are reprocessed with longer anchors, and finally with the whole window as the anchor.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.arrays import (
    from_buffers,
    split_batches,
    to_buffers,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from cinderlake.llm.bwt import build_suffix_index
from cinderlake.llm.documents import DOCUMENT_KEY, annotate, select_keyed_documents
from cinderlake.llm.skew import add_salt, estimate_salt_counts
from cinderlake.storage.scratch import materialize

WINDOW_BYTES = 100
COLLECTION_PASSAGES = 512
_SEGMENT_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
_ANCHOR_SCHEMA = (
    "doc_id long, variant int, offset int, start int, size int, anchor long, salt int"
)
_RESULT_SCHEMA = "doc_id long, variant int, start int, size int, data binary"


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, collection: int = COLLECTION_PASSAGES
) -> DataFrame:
    """Add ``removed``, the spans from ``find_repeated_spans``, and ``kept_bytes``, the UTF-8 text without them.

    A span boundary may fall inside a multi-byte character. Nothing is removed from null, empty or short
    texts, or from rows without an id. Duplicate rows of a document are not matched against each other.
    See ``documents`` for other edge cases.
    """
    removed = F.coalesce("spans", F.array())
    gaps = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.start"), F.octet_length("text")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

    def concat_gaps(data: Column) -> Column:
        parts = F.transform(
            gaps,
            lambda gap: F.substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    deduped_text = F.coalesce(
        F.transform(F.array(F.col("text").cast("binary")), concat_gaps)[0], "text"
    )
    spans = find_repeated_spans(docs, window, collection)
    return annotate(
        docs, spans, removed=removed, kept_bytes=deduped_text.cast("binary")
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, collection: int = COLLECTION_PASSAGES
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``spans`` for documents with a ``window``-byte substring that occurs earlier.

    Earlier means under a smaller id or at a lower offset in the same text; overlapping matches count. Spans
    are the sorted, maximal byte ranges covered by repeated windows, from ``start`` to ``end`` (exclusive).
    ``collection`` bounds memory use per task and does not affect the result.
    """
    if window < 2:
        raise ValueError("A window must be at least two bytes long")
    segments = _split_into_segments(select_keyed_documents(docs), window)
    repeats = []
    for anchor_bytes in sorted({-(-window // 3), -(-window * 4 // 5), window}):
        anchors = _find_repeated_anchors(segments, window, anchor_bytes)
        passages = _passage_bytes(segments, anchors)
        if anchor_bytes < window:
            parts = _partition_by_anchor(
                add_salt(
                    passages, estimate_salt_counts(anchors, "anchor"), "doc_id", "start"
                ),
                collection,
            )
        else:
            parts = _partition_by_anchor(
                passages.withColumn("share", F.lit(0)), sys.maxsize
            )
        results = materialize(
            parts.mapInArrow(
                partial(_compare_passages, window=window, collection=collection),
                _RESULT_SCHEMA,
            )
        )
        repeats.append(results.filter("data IS NULL"))
        segments = results.filter("data IS NOT NULL").select(
            *DOCUMENT_KEY, F.col("start").alias("offset"), "data"
        )
        if segments.isEmpty():
            break
    return _merge_spans(reduce(DataFrame.union, repeats))


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded segments (``offset``, ``data``) that overlap so each window fits in one segment."""
    encoded = texts.select(*DOCUMENT_KEY, F.col("text").cast("binary").alias("data"))
    last_start = F.length("data") - window
    offsets = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_SEGMENT_BYTES))
    )
    data = F.substring("data", F.col("offset") + 1, _SEGMENT_BYTES + window - 1)
    return encoded.withColumn("offset", F.explode(offsets)).select(
        *DOCUMENT_KEY, "offset", data.alias("data")
    )


def _find_repeated_anchors(
    segments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Locate the passages whose anchor occurs more than once, without shuffling any text."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = split_batches([batch], "data", _SEGMENT_BYTES)
            passages = pa.concat_batches(
                [_extract_passages(chunk, window, anchor_bytes) for chunk in chunks]
            )
            # Two rows per batch are enough to show that an anchor repeats. Salt the rest to avoid skew on hot anchors.
            anchors = passages["anchor"].to_numpy()
            salt = np.zeros(len(passages), np.int32)
            order = np.argsort(anchors)
            rows_to_salt = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
            salt[rows_to_salt] = rows_to_salt + 1
            yield passages.append_column("salt", pa.array(salt))

    is_shared = (F.count("*").over(Window.partitionBy("anchor", "salt")) > 1) | (
        F.col("salt") > 0
    )
    anchored = segments.mapInArrow(extract_anchors, _ANCHOR_SCHEMA).withColumn(
        "is_shared", is_shared
    )
    return materialize(anchored.filter("is_shared").drop("is_shared", "salt"))


def _extract_passages(
    segments: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, offsets = to_buffers(segments["data"])
    hashes = _rolling_hashes(data, anchor_bytes)
    # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost one.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - anchor_bytes + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_segment = boundaries[:-1] + window <= offsets[rows + 1]
    starts, sizes, rows = (
        boundaries[:-1][in_segment],
        np.diff(boundaries)[in_segment] + window - 1,
        rows[in_segment],
    )
    segment_keys = {
        name: segments[name].to_numpy()[rows] for name in (*DOCUMENT_KEY, "offset")
    }
    ranges = {
        "start": (segment_keys["offset"] + starts - offsets[rows]).astype(np.int32),
        "size": sizes.astype(np.int32),
    }
    return pa.record_batch(
        {
            **segment_keys,
            **ranges,
            "anchor": hashes[minimizers[starts].astype(np.uint32)].view(np.int64),
        }
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every ``width``-byte substring. Collisions only make a collection larger."""
    powers, inverses = (
        np.full(len(data), pow(_HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data, out=prefix_sums[1:])
    return (
        (prefix_sums[width:] - prefix_sums[:-width])
        * inverses[: len(data) - width + 1]
        * np.uint64(_HASH_BASE)
    )


def _passage_bytes(segments: DataFrame, anchors: DataFrame) -> DataFrame:
    segment_key = [*DOCUMENT_KEY, "offset"]
    ranges = anchors.groupBy(*segment_key).agg(
        F.collect_set(F.struct("start", "size", "anchor")).alias("wanted")
    )
    joined = segments.join(ranges, segment_key).select(
        *segments.columns, F.inline("wanted")
    )
    data = F.substring("data", F.col("start") - F.col("offset") + 1, F.col("size"))
    return joined.select(*DOCUMENT_KEY, "start", "anchor", data.alias("data"))


def _partition_by_anchor(passages: DataFrame, part_size: int) -> DataFrame:
    """Sort salted passages by anchor and split them into parts, each compared within a single collection.

    Among identical passages only the earliest keeps its ``data``, since the others are full duplicates.
    A passage that is then the only one for its anchor cannot match anything and is dropped.
    """
    bucket_window = Window.partitionBy("anchor", "share")
    running = bucket_window.orderBy("data", *DOCUMENT_KEY, "start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    location = F.struct(*DOCUMENT_KEY, "start")

    def has_changed(value: Column) -> Column:
        return ~value.eqNullSafe(
            F.lag(value).over(bucket_window.orderBy("data", *DOCUMENT_KEY, "start"))
        )

    flagged = passages.withColumns(
        {"is_first": has_changed(F.col("data")), "is_elsewhere": has_changed(location)}
    )
    numbered = flagged.withColumns(
        {
            "number": F.count_if("is_first").over(running) - 1,
            "firsts": F.count_if("is_first").over(bucket_window),
        }
    )
    return numbered.filter(
        "if(is_first, firsts > 1 OR share > 0, is_elsewhere)"
    ).select(
        *DOCUMENT_KEY,
        "start",
        F.length("data").alias("size"),
        F.when(F.col("is_first"), F.col("data")).alias("data"),
        (F.col("number") % part_size == 0).alias("opens_part"),
        ((F.col("firsts") > part_size) | (F.col("share") > 0)).alias("is_split"),
    )


def _compare_passages(
    batches: Iterator[pa.RecordBatch], window: int, collection: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans (with null ``data``) and the segments that need another pass."""
    pending = []
    for batch in batches:
        duplicates = batch.filter(batch["data"].is_null())
        yield pa.record_batch(
            {
                name: duplicates[name]
                for name in (*DOCUMENT_KEY, "start", "size", "data")
            }
        )
        passages = pa.concat_batches([*pending, batch.filter(batch["data"].is_valid())])
        collection_start = 0
        for part_start in np.flatnonzero(
            passages["opens_part"].to_numpy(zero_copy_only=False)
        ).tolist():
            if part_start - collection_start >= collection:
                yield from _compare_collection(
                    passages[collection_start:part_start], window
                )
                collection_start = part_start
        pending = [passages[collection_start:]]
    for passages in filter(len, pending):
        yield from _compare_collection(passages, window)


def _compare_collection(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    # Sort so that windows earlier in the corpus start at lower offsets in the flat buffer.
    passages = passages.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    data, offsets = to_buffers(passages["data"])
    index = build_suffix_index(data, offsets)
    is_repeat = np.ones(len(data), bool)
    is_repeat[
        np.minimum.reduceat(index.suffixes, np.flatnonzero(index.lcp < window))
    ] = False

    is_split = passages["is_split"].to_numpy(zero_copy_only=False)
    is_unresolved = np.zeros(len(data), bool)
    is_unresolved[
        concat_ranges(offsets[:-1][is_split], np.diff(offsets)[is_split] - window + 1)
    ] = True

    for mask, has_data in ((is_repeat, False), (is_unresolved & ~is_repeat, True)):
        starts, ends = runs(mask)
        rows, sizes = (
            np.searchsorted(offsets, starts, "right") - 1,
            ends - starts + window - 1,
        )
        content = (
            from_buffers(data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))
            if has_data
            else pa.nulls(len(rows))
        )
        yield pa.record_batch(
            {
                **{name: passages[name].take(rows) for name in DOCUMENT_KEY},
                "start": pc.add(
                    passages["start"].take(rows),
                    (starts - offsets[rows]).astype(np.int32),
                ),
                "size": sizes.astype(np.int32),
                "data": content.cast(pa.binary()),
            }
        )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans: sort starts and ends separately, and split where the next start exceeds an end."""
    endpoints = repeats.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list(F.col("start") + F.col("size"))).alias("ends"),
    )
    starts = F.expr(
        "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true))"
    )
    ends = F.expr(
        "filter(ends, (stop, i) -> coalesce(stop < get(starts, i + 1), true))"
    )
    return endpoints.select(
        *DOCUMENT_KEY,
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
    )
