"""Projections and filters."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column
from cinderlake.functions.text import integer, number

_TEXT_PARSERS = {"double": number, "int": integer}


def drop_null_or_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given string columns is null or empty. Values are not trimmed."""
    return df.filter(reduce(and_, (F.col(name) != "" for name in columns), F.lit(True)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null, and no rows are dropped."""
    return df.withColumns(
        {
            name: (
                _TEXT_PARSERS[data_type](name)
                if data_type in _TEXT_PARSERS
                else F.col(name).try_cast(data_type)
            )
            for name, data_type in types.items()
        }
    )


def project(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the mapping's values in order, each aliased to its key."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions that a later filter or lambda references.

    Spark inlines projected expressions into filters and lambdas, re-evaluating them for every reference
    or array element. Generator output is never inlined.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values))).drop(
        *(df[name] for name in columns if name in df.columns)
    )
