"""Cross-document line deduplication using only built-in DataFrame functions.

Lines are shuffled as hashes, not text. The hashes are range-partitioned and sorted by document and
position, so a single streaming pass sees the document that retains a line first. The result is a
run-length encoded bitmap per document, which is small enough to store and apply to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    ascii_lower,
    select_keyed_documents,
    temp_column_name,
    apply_text_edits,
)
from cinderlake.llm.skew import replicate_for_salts, add_salt, estimate_salt_counts
from cinderlake.storage.scratch import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line of at
    least ``min_length`` code points that appears under at least ``min_documents`` ids is retained only
    for the largest id, which keeps all of its occurrences. The bitmap stores each run of retained lines
    as a zero-based start (``first``) and a length (``lines``).
    """
    line_hashes = materialize(_hash_lines(select_keyed_documents(docs), min_length))
    duplicates = _find_duplicate_lines(line_hashes, min_documents)
    dropped_positions = duplicates.groupBy(*DOCUMENT_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("zeros")
    )
    keep_runs = F.zip_with(
        F.array_prepend("zeros", -1),
        F.array_append("zeros", F.col("n_lines")),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("first"), (next_pos - prev_pos - 1).alias("lines")
        ),
    )
    return dropped_positions.select(
        *DOCUMENT_KEY, F.filter(keep_runs, lambda run: run.lines > 0).alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``. Rows without a bitmap keep all their lines.

    Null or empty text counts as one empty line, and dropping every line yields an empty string. Duplicate
    rows drop the same lines, and rows with a null id drop none. See ``documents`` for other edge cases.
    """
    kept_line_count = F.aggregate("keep", F.lit(0), lambda acc, run: acc + run.lines)
    return annotate(
        docs,
        bitmaps,
        n_lines=F.size(_lines()).cast("long"),
        n_dropped=F.coalesce(F.size(_lines()) - kept_line_count, F.lit(0)).cast("long"),
        kept_text=F.coalesce(_kept_text(), "text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps``, preserving all rows and columns.

    Texts with no lines to drop, including nulls, are unchanged.
    """
    edited_col = temp_column_name(docs)
    return apply_text_edits(
        annotate(
            docs,
            build_keep_bitmaps(docs, min_length, min_documents),
            **{edited_col: _kept_text()}
        ),
        edited_col,
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _kept_text() -> Column:
    """Join the lines selected by ``keep``, or return null if there is no bitmap.

    The outer ``transform`` ensures that Spark splits the text only once.
    """

    def select_kept_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform("keep", lambda run: F.slice(lines, run.first + 1, run.lines))
        )

    return F.when(
        F.col("keep").isNotNull(),
        F.array_join(F.transform(F.array(_lines()), select_kept_lines)[0], "\n"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    split_texts = texts.select(*DOCUMENT_KEY, _lines().alias("lines")).withColumn(
        "n_lines", F.size("lines")
    )
    lines = split_texts.select(
        *DOCUMENT_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    eligible_lines = lines.withColumn(
        "line", F.btrim("line", F.lit(_WHITE_SPACE))
    ).filter(F.length("line") >= min_length)
    digest = F.substring(
        F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, _HASH_BYTES
    )
    return eligible_lines.select(
        digest.alias("hash"), *DOCUMENT_KEY, "n_lines", "position"
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return lines whose hash appears under at least ``min_documents`` ids, excluding each hash's largest id.

    Skewed hashes are salted. Their largest ids are replicated to every salt, so each salted partition
    produces the same result as it would without salting.
    """
    salt_counts = estimate_salt_counts(lines, "hash")
    hot_key_docs = (
        lines.filter(salt_counts.isNotNull()).select("hash", "doc_id").distinct()
    )
    ranked_docs = hot_key_docs.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("hash").orderBy(F.desc("doc_id"))),
    )
    top_docs = replicate_for_salts(
        ranked_docs.filter(F.col("rank") <= min_documents).drop("rank"), salt_counts
    )
    salted_lines = add_salt(lines, salt_counts, "doc_id", "position").unionByName(
        top_docs, allowMissingColumns=True
    )

    partition_cols = ("hash", "share")
    window = Window.partitionBy(*partition_cols)
    sorted_lines = salted_lines.repartitionByRange(
        *partition_cols
    ).sortWithinPartitions(*partition_cols, F.desc("doc_id"), "position")
    ranked_lines = sorted_lines.withColumn(
        "holder", F.dense_rank().over(window.orderBy(F.desc("doc_id")))
    )
    with_doc_counts = ranked_lines.withColumn("holders", F.max("holder").over(window))
    return with_doc_counts.filter(F.col("holders") >= min_documents).filter(
        "holder > 1 AND position IS NOT NULL"
    )
