"""Parsers for whole TSV files stored as rows of ``file_path`` and ``file_text``.

Lines end in LF or CRLF, and lines containing only spaces and tabs are skipped. The first remaining
line is the header. All functions work on batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.text import blank_to_null, name_array
from cinderlake.operators.columns import compute_once
from cinderlake.schemas import quoted

_FIRST_LINE = r"\A(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)([^\n]*?)(?:\r?\n|\z)"
# Matches one field and its trailing tab. Quotes are stripped only if they enclose the whole field.
_FIELD = r'(?:"(?=[^"]*+"\t))?+((?<=")[^"]*+|[^\t]*+)"?\t'


def is_delivered_file() -> Column:
    """Return true for files in an ``in`` directory that are not hidden by a leading ``_`` or ``.``."""
    return F.col("file_path").rlike(r"/in/[^/_.][^/]*\z")


def header_line() -> Column:
    """Return a file's header line, or null if the file is blank."""
    return blank_to_null(F.regexp_extract("file_text", _FIRST_LINE, 1))


def normalize_header_names(fields: Column) -> Column:
    """Trim and lowercase header fields for use as column names."""
    return F.transform(fields, lambda name: F.lower(F.trim(name)))


def split_fields(line: Column) -> Column:
    """Split a line on tabs. Fields enclosed in double quotes may contain tabs and have their quotes stripped."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, "\t"))


def parse_by_position(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each data line into a row with its file's columns, ``line_no`` and ``fields`` mapped by position.

    Short lines are padded with null, extra fields are dropped and empty ones are null.
    """
    return _array_to_columns(_explode_data_lines(files_df), F.col("_values"), fields)


def parse_by_name(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse like ``parse_by_position``, but map each field to the first column with a matching header name.

    Non-empty values of unmapped columns are preserved in ``other_fields``, each with its header
    ``name``, which is null for columns beyond the end of the header.
    """
    with_header_df = compute_once(
        files_df, {"_names": normalize_header_names(split_fields(header_line()))}
    )
    positions = F.transform(
        name_array(fields),
        lambda name: (F.array_position("_names", name) - 1).cast("int"),
    )
    lines_df = _explode_data_lines(with_header_df.withColumn("_positions", positions))
    values = F.transform("_positions", lambda position: F.get("_values", position))

    def extract_unmapped_field(value: Column, position: Column) -> Column:
        is_unmapped = (value != "") & ~F.array_contains("_positions", position)
        return F.when(
            is_unmapped,
            F.struct(F.get("_names", position).alias("name"), value.alias("value")),
        )

    unmapped_fields = F.array_compact(F.transform("_values", extract_unmapped_field))
    lines_df = lines_df.withColumn(
        "other_fields", F.when(F.size(unmapped_fields) > 0, unmapped_fields)
    )
    return _array_to_columns(lines_df, values, fields).drop("_names", "_positions")


def _array_to_columns(
    lines_df: DataFrame, values: Column, fields: Sequence[str]
) -> DataFrame:
    """Expand an array into one column per field and drop ``_values``."""
    exprs = (
        f"get(_values, {index}) AS {quoted(name)}" for index, name in enumerate(fields)
    )
    return (
        lines_df.withColumn("_values", F.transform(values, blank_to_null))
        .selectExpr("*", *exprs)
        .drop("_values")
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line after the header, with a 1-based ``line_no`` and its fields in ``_values``."""
    lines = F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"[^ \t]"))
    lines_df = files_df.select(
        "*", F.posexplode(non_blank_lines).alias("line_no", "_line")
    ).filter("line_no > 0")
    return compute_once(lines_df, {"_values": split_fields(F.col("_line"))}).drop(
        "file_text", "_line"
    )
