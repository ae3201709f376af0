"""Equi-joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.storage.scratch import materialize

_SAMPLES_PER_SALT = 8


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key.

    No broadcast is forced; Spark chooses one when runtime statistics show that a side is small. Otherwise
    the null-safe keys force a separate shuffle on each side, even one that was just grouped by those
    keys. That is the plan shape adaptive query execution (AQE) needs to split a hot key across tasks.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    predicates = [
        F.expr(f"`{name}` <=> `{alias}`") for name, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        reduce(and_, predicates if condition is None else [*predicates, condition]),
        how,
    )
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    unequal: tuple[Column, Column] | None = None,
    share_rows: int = 1024,
) -> DataFrame:
    """Perform a salted inner or left join on keys that may be skewed on both sides.

    Such a key becomes slow long before it is large enough in bytes for AQE to detect the skew.
    Its left rows are hashed into salt buckets of about ``share_rows`` rows, and its right rows are
    replicated to every bucket. The bucket count per key is estimated from a random sample of the
    left side and does not affect the result.

    ``unequal`` is a (left, right) pair of expressions that must differ for rows to match. A hot key's
    most frequent value gets dedicated buckets, so rows with that value are not compared with each other.
    """
    left_value, right_value = unequal or (F.lit(None).cast("int"),) * 2
    if unequal:
        condition = (F.lit(True) if condition is None else condition) & (
            left_value != right_value
        )
    sampled = left.select(*on, left_value.alias("_value")).sample(
        min(1.0, _SAMPLES_PER_SALT / share_rows), seed=0
    )
    value_counts = sampled.groupBy(*on, "_value").count()
    hot_keys = value_counts.groupBy(*on).agg(
        (F.sum("count") / _SAMPLES_PER_SALT).cast("int").alias("_shares"),
        F.max_by("_value", "count").alias("_common"),
    )
    hot_keys = materialize(hot_keys.filter("_shares > 1"))
    if hot_keys.isEmpty():
        return null_safe_join(left, right, on, how, condition)

    # The most frequent value uses salts from -1 downwards; all other values use salts from 0 upwards.
    num_salts = F.coalesce("_shares", F.lit(1))
    top_value = F.col("_common")
    salt = F.pmod(F.hash(*left.columns), num_salts) - F.when(
        left_value == top_value, num_salts
    ).otherwise(0)
    salts = F.sequence(
        F.when(right_value != top_value, -num_salts).otherwise(0), num_salts - 1
    )
    salted = (
        null_safe_join(left, hot_keys, on, "left")
        .withColumn("_share", salt)
        .drop("_shares", "_common")
    )
    replicated = (
        null_safe_join(right, hot_keys, on, "left")
        .withColumn("_share", F.explode(salts))
        .drop("_shares", "_common")
    )
    return null_safe_join(salted, replicated, [*on, "_share"], how, condition).drop(
        "_share"
    )
