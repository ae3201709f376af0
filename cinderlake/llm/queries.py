"""Queries that run each corpus operator on a full dataset table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.documents import ascii_lower, sanitized_text
from cinderlake.llm.exact_dedup import mark_exact_duplicates
from cinderlake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from cinderlake.llm.minhash import SimilarityConfig
from cinderlake.llm.near_dedup import mark_near_duplicates
from cinderlake.llm.packing import tokenize_into_pieces, pack_pieces
from cinderlake.llm.pii import default_span_model, find_personal_data
from cinderlake.llm.pii_candidates import PII_KINDS
from cinderlake.llm.search import build_index, quantize, search
from cinderlake.llm.sentence_pieces import encode_documents
from cinderlake.llm.sharding import write_shards
from cinderlake.llm.substring_dedup import remove_repeated_spans
from cinderlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from cinderlake.llm.word_cache import tokenizer_file
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    docs = load(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(ascii_lower(sanitized_text()), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return build_packing_manifest(load(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each ``vec_id`` divisible by 50."""
    vectors = quantize(load(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans found by the base rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(
        load(spark, data_dir, "documents"), default_span_model(spark)
    ).select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that appear in three or more documents."""
    docs = load(spark, data_dir, "documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all previously seen 100-byte substrings."""
    n_bytes = F.octet_length(sanitized_text()).cast("long")
    return remove_repeated_spans(
        load(spark, data_dir, "documents").withColumn("n_bytes", n_bytes)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = tokenizer_file(SENTENCE_PIECE_MODEL)
    return encode_documents(
        load(spark, data_dir, "documents"), model_path, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_ids"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == sanitized_text()).alias("round_trip"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of texts linked by a similarity of at least 0.85."""
    marked = mark_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fit on the labels, listing offending sentences as ``start:end``."""
    offending = F.transform(
        "offending", lambda sentence: F.concat_ws(":", sentence.start, sentence.end)
    )
    return score_toxicity(
        load(spark, data_dir, "documents"), fit_dataset_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offending, ",").alias("offending"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shuffled shards of equal row counts and read back each document's shard and slot."""
    shards = write_shards(
        load(spark, data_dir, "documents"), scratch_path(spark, "shards"), shards=24
    )
    return shards.select(
        "doc_id",
        (F.octet_length(sanitized_text()).cast("long") + 8).alias("size"),
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each piece of a corpus, replacing its ids with the checksum ``ids_crc32``."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def fit_dataset_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on a dataset's labels, holding out a third of the documents for testing."""
    return fit_toxicity(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
