"""Lineage columns that record each row's source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName


def with_source_file(df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's source file URI to a file-backed DataFrame."""
    return df.withColumn(output_col, F.col("_metadata.file_path"))


def with_path_part(
    df: DataFrame,
    output_col: str,
    index_from_end: int,
    path: ColumnOrName = "_metadata.file_path",
) -> DataFrame:
    """Add one path segment: 0 is the file name, 1 its directory, and so on. Null if the path is too short."""
    return df.withColumn(
        output_col, F.try_element_at(F.split(path, "/"), F.lit(-1 - index_from_end))
    )


def decode_path(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
