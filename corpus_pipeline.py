"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the dataset directory. Every stage except the last preserves the columns of ``docs`` and recomputes ``n_chars``
where the text changed. Null or empty text passes through every stage unchanged and is packed as one token.
Duplicate rows are dropped during near-deduplication, and rows without an ID are never deduplicated. An empty
corpus produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cinderlake.llm.line_dedup import drop_duplicate_lines
from cinderlake.llm.near_dedup import drop_near_duplicates
from cinderlake.llm.pii import default_span_model, redact_pii
from cinderlake.llm.queries import fit_dataset_toxicity_model, build_packing_manifest
from cinderlake.llm.toxicity import drop_toxic
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on the dataset's labels."""
    return drop_toxic(docs, fit_dataset_toxicity_model(spark, sf_dir))


def without_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one. No documents are dropped."""
    return drop_duplicate_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of 0.8 or more)."""
    return drop_near_duplicates(docs)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact addresses, card numbers and phone numbers with placeholder tags. No documents are dropped."""
    return redact_pii(docs, default_span_model(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing manifest, which maps each document chunk to its position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("pii", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
