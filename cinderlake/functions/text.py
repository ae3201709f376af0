"""Parsing and normalization of raw text fields. Unparseable text becomes null, regardless of ANSI mode."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column

# A plain cast is too permissive: it also accepts "NaN", "1d" and hexadecimal floats.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INTEGER_PATTERN = r"[+-]?+\d++\.?+\d*+"


def name_array(names: Sequence[str]) -> Column:
    """Return column names as a constant array. One literal is much faster to build than one per name."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. A whitespace-only string is not blank."""
    text = as_column(text)
    return text.isNull() | (text == "")


def fill_blank(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null or empty strings with ``fallback``."""
    text = as_column(text)
    return F.when(text != "", text).otherwise(as_column(fallback))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Normalize a code or name for comparison: trim, uppercase and replace empty strings with null."""
    return F.upper(blank_to_null(F.trim(text)))


def number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"^\s*+{NUMBER_PATTERN}\s*+\z") & (F.abs(value) < float("inf")),
        value,
    )


def integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, truncating any fraction because exports often write 12 as ``12.0``."""
    text = as_column(text)
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(rf"^\s*+{INTEGER_PATTERN}\s*+\z"), integer_part)


def parse_non_negative(text: ColumnOrName) -> Column:
    """Parse a non-negative number, such as an area. Negative values become null."""
    value = number(text)
    return F.when(value >= 0, value)
