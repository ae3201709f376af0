"""Shared helpers for reading a corpus and joining operator results back to its rows.

All operators handle edge cases as follows, unless their docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- A document is identified by its ``doc_id`` and text. Rows that match on both share one result.
- A row with a null ``doc_id`` is never compared with other rows, so deduplication leaves it unchanged.
- Other columns pass through regardless of name. A result column replaces an input column of the same name.
- An empty corpus produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.schemas import quoted

# ``variant`` is a text hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave other characters unchanged, with a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text`` for rows with a non-null id."""
    return docs.select(*_document_columns()).filter("doc_id IS NOT NULL")


def annotate(docs: DataFrame, annotations: DataFrame, **results: Column) -> DataFrame:
    """Add result columns to a corpus by left-joining ``annotations``, which has at most one row per document.

    Result expressions may reference ``doc_id``, the full ``text``, the annotation columns (null for
    unmatched documents) and ``is_first_row``, which is true for exactly one row per document.
    """
    passthrough = {
        name: f"_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in results
    }
    keyed = docs.select(
        *_document_columns(),
        *(F.col(quoted(name)).alias(alias) for name, alias in passthrough.items()),
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(F.lit(0))) == 1
    )
    joined = keyed.join(annotations, DOCUMENT_KEY, "left").withColumn(
        "is_first_row", is_first_row
    )
    output_names = dict.fromkeys(
        [
            *(name if name in passthrough else name.lower() for name in docs.columns),
            *results,
        ]
    )
    # Rename last, or a result could resolve an annotation column to a passthrough alias in the same select.
    exprs = (
        F.col(passthrough[name]) if name in passthrough else results[name]
        for name in output_names
    )
    return joined.select(
        *(expr.alias(f"_column{i}") for i, expr in enumerate(exprs))
    ).toDF(*output_names)


def temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any corpus column."""
    return "_" * (max(map(len, docs.columns)) + 1)


def apply_text_edits(docs: DataFrame, edited_col: str) -> DataFrame:
    """Overwrite ``text`` and any existing ``n_chars`` where ``edited_col`` is not null, then drop ``edited_col``."""
    updates = {"text": F.coalesce(edited_col, "text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = F.coalesce(
            F.length(edited_col).cast("long" if dtype == "void" else dtype), "n_chars"
        )
    return docs.withColumns(updates).drop(edited_col)


def _document_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long"),
        F.hash(sanitized_text()).alias("variant"),
        sanitized_text().alias("text"),
    ]
