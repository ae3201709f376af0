"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted to give equal blocks the same integer id. Adjacent ids are
then paired and assigned new ids in the same way, until each document has a single id. Hashes are used
only for bucketing, so two documents have the same identity if and only if their texts are equal.

The text is shuffled once, in fixed-size rows. Each subsequent level has half as many rows as the
previous one and contains only integers.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    ascii_lower,
    select_keyed_documents,
)
from cinderlake.llm.skew import replicate_for_salts, add_salt, estimate_salt_counts
from cinderlake.operators.joins import null_safe_join
from cinderlake.storage.scratch import materialize

BLOCK_BYTES = 1024
_BUCKETS = 1 << 32
_MAX_LEVELS = 32


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to mark texts that are equal after ASCII lowercasing.

    The document with the largest id in each group is kept. Null and empty texts form one group.
    Duplicate rows count once, and only one copy is kept. A row with a null id is kept as a
    singleton group, with a null ``keep_id``. See ``documents`` for other edge cases.
    """
    identities = document_identities(docs, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return annotate(
        docs,
        null_safe_join(identities, groups, ["identity"]),
        keep_id=F.col("keep_id"),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=F.expr("doc_id IS NULL OR doc_id = keep_id AND is_first_row"),
    )


def document_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``variant`` and an integer ``identity`` for each document's lowercased text.

    Identities depend on the corpus contents, but not on row order or partitioning.
    """
    symbols = _split_into_blocks(select_keyed_documents(docs), block_bytes)
    finished = []
    for level in count():
        pairs = materialize(_pair_symbols(_assign_symbol_ids(symbols, level)))
        finished.append(
            pairs.filter("is_whole").select(
                *DOCUMENT_KEY, F.col("content.left").alias("identity")
            )
        )
        symbols = pairs.filter("NOT is_whole").drop("is_whole")
        if symbols.isEmpty():
            return reduce(DataFrame.union, finished)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks with ``content``, index ``place`` and final index ``last``. Empty text has one block."""
    encoded = texts.select(
        *DOCUMENT_KEY, ascii_lower(F.col("text")).cast("binary").alias("data")
    )
    with_last_index = encoded.withColumn(
        "last", F.expr(f"int((length(data) - 1) div {block_bytes})")
    )
    exploded = with_last_index.withColumn(
        "place", F.explode(F.sequence(F.lit(0), "last"))
    )
    content = F.substring("data", F.col("place") * block_bytes + 1, block_bytes)
    return exploded.select(*DOCUMENT_KEY, "last", "place", content.alias("content"))


def _assign_symbol_ids(symbols: DataFrame, level: int) -> DataFrame:
    """Replace ``content`` with an id (``name``) that encodes its bucket, its rank within the bucket and the level.

    Skewed buckets are salted. Their distinct values are replicated to every salt to keep ranks consistent.
    """
    symbols = symbols.withColumn(
        "bucket", F.pmod(F.xxhash64("content"), F.lit(_BUCKETS))
    )
    num_salts = estimate_salt_counts(symbols, "bucket")
    replicas = replicate_for_salts(
        symbols.filter(num_salts.isNotNull()).select("bucket", "content").distinct(),
        num_salts,
    )
    salted = add_salt(symbols, num_salts, "doc_id", "place").unionByName(
        replicas, allowMissingColumns=True
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket", "share").orderBy("content"))
        .cast("long")
    )
    symbol_id = (rank * _MAX_LEVELS + level) * _BUCKETS + F.col("bucket")
    return salted.select(
        *DOCUMENT_KEY, "last", "place", symbol_id.alias("name")
    ).filter("place IS NOT NULL")


def _pair_symbols(names: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. ``is_whole`` marks documents already reduced to one id."""

    def child_id(parity: int) -> Column:
        return F.max(F.when(F.col("place") % 2 == parity, F.col("name")))

    parent_positions = (
        F.shiftright(column, 1).alias(column) for column in ("last", "place")
    )
    pairs = names.groupBy(
        *DOCUMENT_KEY, (F.col("last") == 0).alias("is_whole"), *parent_positions
    )
    return pairs.agg(
        F.struct(child_id(0).alias("left"), child_id(1).alias("right")).alias("content")
    )
