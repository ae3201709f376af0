"""Building blocks of the semantic layer, which splits, combines and aggregates at query time."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column
from cinderlake.functions.keys import serialize_key


def split_open_closed(df: DataFrame, is_closed: Column) -> tuple[DataFrame, DataFrame]:
    """Split records into open and closed. Each row is in exactly one; a null condition counts as open."""
    closed_condition = is_closed.eqNullSafe(True)
    return df.filter(~closed_condition), df.filter(closed_condition)


def split_by_type(
    df: DataFrame,
    type_col: ColumnOrName,
    values: Sequence[str],
    default_key: str = "other",
) -> dict[str, DataFrame]:
    """Return one DataFrame per listed value, plus one under ``default_key`` for all other values and null."""
    type_col = as_column(type_col)
    dfs_by_type = {value: df.filter(type_col == value) for value in values}
    return {
        **dfs_by_type,
        default_key: df.filter(type_col.isNull() | ~type_col.isin(list(values))),
    }


def aggregate(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sum_by_key(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Sum all non-key columns per key across the tables. A missing key or column counts as zero."""
    combined = union_tables(*tables)
    sums = {
        name: F.expr(f"coalesce(sum(`{name}`), 0)")
        for name in combined.columns
        if name not in keys
    }
    return aggregate(combined, keys, sums)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: ColumnOrName,
    measures: Mapping[str, Column],
    frame: tuple[int, int] = (Window.unboundedPreceding, 0),
) -> DataFrame:
    """Add window aggregates over the range ``frame``, partitioned by ``keys`` and ordered by ``order_by``.

    All rows of a key are processed in one task, so pre-aggregate to days or months. For raw rows,
    see ``operators.ordered``.
    """
    window = Window.partitionBy(*keys).orderBy(order_by).rangeBetween(*frame)
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def with_surrogate_key(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a deterministic surrogate key hashed from the natural key's values, so no lookup is needed."""
    dtypes = dict(df.dtypes)
    # Adding zero normalises -0.0 to 0.0, so equal values get the same hash.
    values = [
        F.col(key) + 0 if dtypes[key] in ("double", "float") else F.col(key)
        for key in keys
    ]
    natural_key = F.struct(
        *(value.alias(str(position)) for position, value in enumerate(values))
    )
    return df.withColumn(output_col, F.sha2(serialize_key(natural_key), 256))


def create_star_views(
    df: DataFrame, fact_name: str, dimensions: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Expose a flat table as temporary views of a star schema, and return them by name.

    Each dimension ``d`` becomes ``dim_d``, with its distinct attributes and a 16-byte ``d_key``.
    In ``fact_<fact_name>`` those keys replace the attributes. Calling this again on a
    dimension produces a snowflake schema.
    """

    def with_dimension_key(
        source_df: DataFrame, attributes: Sequence[str], key: str
    ) -> DataFrame:
        return with_surrogate_key(source_df, attributes, key).withColumn(
            key, F.unhex(F.substring(key, 1, 32))
        )

    views, facts = {}, df
    for dimension, attributes in dimensions.items():
        key = f"{dimension}_key"
        views[f"dim_{dimension}"] = with_dimension_key(
            df.select(*attributes).distinct(), attributes, key
        )
        facts = with_dimension_key(facts, attributes, key)
    views[f"fact_{fact_name}"] = facts.drop(
        *(name for attributes in dimensions.values() for name in attributes)
    )
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
