"""Key salting, which spreads the rows of skewed keys evenly across tasks.

Salting only balances load. An operator must return the same result however its keys are salted.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS_PER_SALT = 64
_SALTS_PER_TASK = 2


def estimate_salt_counts(df: DataFrame, key: str) -> Column:
    """Return an expression giving the number of salts for each skewed value of ``key``, and null for other values.

    A value is skewed if it has more than half an average task's rows, so the expression never lists more
    than twice as many values as there are shuffle partitions.
    """
    total_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    frequent_value = F.when(F.col("count") > MIN_ROWS_PER_SALT, F.col(key)).alias(
        "value"
    )
    counts = (
        df.groupBy(key)
        .count()
        .select(frequent_value, "count")
        .rollup("value")
        .agg(F.sum("count").alias("rows"))
    )
    # The grand total sorts first. Both it and the subtotal of infrequent keys have a null value.
    top_counts = counts.orderBy(F.desc("rows")).head(total_salts + 2)
    values_by_salt_count = defaultdict(list)
    for value, count in top_counts:
        salt_count = -(
            -count // max(top_counts[0].rows // total_salts + 1, MIN_ROWS_PER_SALT)
        )
        if value is not None and salt_count > 1:
            values_by_salt_count[salt_count].append(value)
    cases = (
        F.when(F.col(key).isin(values), salt_count)
        for salt_count, values in values_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("int"))


def add_salt(df: DataFrame, salt_count: Column, *hash_cols: str) -> DataFrame:
    """Add the salt column ``share``: a one-based salt hashed from ``hash_cols`` for skewed keys, and 0 otherwise."""
    return df.withColumn(
        "share",
        F.coalesce(
            F.pmod(F.xxhash64(*hash_cols), salt_count).cast("int") + 1, F.lit(0)
        ),
    )


def replicate_for_salts(df: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row of a skewed key once per salt, storing the salt in ``share``."""
    return df.withColumn("share", F.explode(F.sequence(F.lit(1), salt_count)))
