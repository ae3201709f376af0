"""Small synthetic corpora that cover edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "variant",
    "_0",
    "_",
    "count",
    "data",
    "share",
    "bucket",
    "keep",
    "row",
    "draw",
    "component",
    "a.b",
    "c`d",
)

_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SYLLABLES = (
    "ka",
    "lo",
    "Mi",
    "ne",
    "pu",
    "ré",
    "sö",
    "ti",
    "vu",
    "za",
    "中",
    "bo",
    "de",
    "fi",
    "gu",
    "😀",
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed, num_words: int) -> str:
    """Generate seeded random text that is unlikely to contain accidental duplicate passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, duplicate rows, duplicate IDs and null IDs."""
    duplicate_text = generate_text("repeated", 40)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "\x00"),
        (-5, generate_text("long", 45_000)),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-7, generate_text("one", 30)),
        (-7, generate_text("other", 30)),
        (None, duplicate_text),
        (None, None),
        (2**62, "word"),
    ]


def create_corpus_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus a column for each conflicting name."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that the conflicting columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
