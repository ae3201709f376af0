"""Idempotent table merges that read and rewrite only the affected partitions.

Each merge compares its input with the existing rows, so rerunning it, even after a partial
failure, produces the same table.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName
from cinderlake.operators.dedupe import dedupe, select_new_rows
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.pruning import prune_partitions, get_affected_partitions
from cinderlake.sources.tables import has_data, read_partitions, scan_table
from cinderlake.storage.catalog import add_partitions
from cinderlake.storage.layout import Table
from cinderlake.storage.scratch import materialize
from cinderlake.storage.writes import append, replace_partitions, write_empty_partitions

# A hash table of this many 64-bit keys takes about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000


def insert_new_keys(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
) -> dict[str | None, int]:
    """Insert the first row for each new key, and return the input's row count per affected partition.

    Existing rows are never updated, and rows with equal keys must map to the same partition. The input
    is read several times, so persist it first if it is expensive to compute.
    """
    if partition_counts := get_affected_partitions(df, table.partitioning.value):
        append(
            select_new_rows(
                df,
                read_match_candidates(df, table, keys, partition_counts),
                keys,
                order_by,
            ),
            table,
        )
        add_partitions(df.sparkSession, table, partition_counts)
    return partition_counts


def insert_rows(df: DataFrame, table: Table) -> None:
    """Append rows that are known to be new, and register their partitions in the catalog."""
    partitions = get_affected_partitions(df, table.partitioning.value)
    append(df, table)
    add_partitions(df.sparkSession, table, partitions)


def read_match_candidates(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_counts: Mapping[str | None, int],
) -> DataFrame:
    """Read the existing rows that may match a batch's keys, given its counts from ``get_affected_partitions``.

    A few late-arriving rows can affect many historical partitions. If the batch is small, its key
    hashes are broadcast so that those partitions are scanned without a shuffle.
    """
    existing_df = read_partitions(df.sparkSession, table, partition_counts)
    if sum(partition_counts.values()) > MAX_BROADCAST_KEYS:
        return existing_df
    key_hash = F.xxhash64(*(F.col(key).cast(table.columns[key]) for key in keys))
    return existing_df.join(
        F.broadcast(df.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def read_rows_by_keys(keys_df: DataFrame, table: Table) -> DataFrame:
    """Read the existing rows that match ``keys_df`` in a null-safe join on all of its columns.

    Only partitions with a match are read in full. If the keys do not include the partitioning column,
    those partitions are found by scanning only the table's key columns.
    """
    spark = keys_df.sparkSession
    partitioning = table.partitioning
    if partitioning.column in keys_df.columns:
        partitions = get_affected_partitions(keys_df, partitioning.value)
    else:
        partitions = get_affected_partitions(
            null_safe_join(
                scan_table(spark, table), keys_df, keys_df.columns, "left_semi"
            ),
            partitioning.name,
        )
    return null_safe_join(
        read_partitions(spark, table, partitions), keys_df, keys_df.columns, "left_semi"
    )


def upsert_archive(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Upsert rows by key, including updates that move a row to another partition.

    With ``order_by``, the first row per key is used; without it, keys must already be unique.
    Returns the keys whose row changed, with ``outcome`` 'inserted' or 'updated'.
    """
    updates_df = dedupe(df, keys, order_by) if order_by else df
    changes_df = replace_groups(updates_df.select(*keys), updates_df, table)
    is_update = F.bool_or(F.col("outcome") == "removed")
    return changes_df.groupBy(*keys).agg(
        F.when(is_update, "updated").otherwise("inserted").alias("outcome")
    )


def replace_groups(keys_df: DataFrame, df: DataFrame, table: Table) -> DataFrame:
    """Replace all rows for each key in ``keys_df`` with its rows in ``df``, deleting keys that have none.

    Neither input may contain duplicates. Returns the net changes, with ``outcome`` 'added' or 'removed'.
    """
    spark = df.sparkSession
    columns = list(table.columns)
    if not has_data(spark, table):
        insert_rows(df, table)
        return df.select(*columns, F.lit("added").alias("outcome"))
    existing_df = read_rows_by_keys(keys_df, table)
    combined_df = df.select(*columns, F.lit(1).alias("_side")).unionByName(
        existing_df.withColumn("_side", F.lit(-1))
    )
    diff_df = combined_df.groupBy(*columns).agg(
        (F.min("_side") + F.max("_side")).alias("_gain")
    )
    changes_df = materialize(diff_df.filter("_gain != 0"))
    apply_changes(
        table, changes_df.filter("_gain < 0"), changes_df.filter("_gain > 0"), columns
    )
    return changes_df.select(
        *columns, F.expr("if(_gain > 0, 'added', 'removed') AS outcome")
    )


def apply_changes(
    table: Table, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
) -> None:
    """Apply deletes and inserts. Only partitions with deletes are rewritten; others are appended to."""
    spark = inserts_df.sparkSession
    partition_expr = table.partitioning.value
    delete_partitions = get_affected_partitions(deletes_df, partition_expr)
    insert_partitions = get_affected_partitions(inserts_df, partition_expr)
    inserts_df = inserts_df.select(*table.columns)
    if delete_partitions:
        retained_df = null_safe_join(
            read_partitions(spark, table, delete_partitions),
            deletes_df,
            keys,
            "left_anti",
        )
        delete_only = [
            value for value in delete_partitions if value not in insert_partitions
        ]
        non_empty = (
            get_affected_partitions(
                prune_partitions(retained_df, partition_expr, delete_only),
                partition_expr,
            )
            if delete_only
            else []
        )
        replace_partitions(
            retained_df.unionByName(
                prune_partitions(inserts_df, partition_expr, delete_partitions)
            ),
            table,
        )
        write_empty_partitions(spark, table, set(delete_only) - set(non_empty))
    if insert_only := [
        value for value in insert_partitions if value not in delete_partitions
    ]:
        append(prune_partitions(inserts_df, partition_expr, insert_only), table)
    add_partitions(spark, table, {*delete_partitions, *insert_partitions})


def write_snapshot(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    as_of: date | str,
    order_by: Sequence[ColumnOrName] = (),
) -> None:
    """Write a daily snapshot with one row per key, overwriting any existing snapshot for ``as_of``."""
    if table.partitioning is None or table.partitioning.grain != "day":
        raise ValueError(f"{table.sql_name} needs one partition per snapshot date")
    snapshot_date = date.fromisoformat(str(as_of)).isoformat()
    if df.isEmpty():
        write_empty_partitions(df.sparkSession, table, [snapshot_date])
    else:
        snapshot_df = dedupe(df, keys, order_by).withColumn(
            table.partitioning.column, F.lit(snapshot_date).cast("date")
        )
        replace_partitions(snapshot_df, table)
        add_partitions(df.sparkSession, table, [snapshot_date])
