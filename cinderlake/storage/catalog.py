"""Catalog registration of external tables, so that they can be queried with SQL."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from cinderlake.schemas import to_ddl, quoted
from cinderlake.storage import filesystem
from cinderlake.storage.layout import Table


def register_table(spark: SparkSession, table: Table) -> None:
    """Create the database and table if they are missing, and register all existing partitions.

    The directory may be new or already contain data. Registering again only picks up new files.
    """
    if not create_table(spark, table):
        refresh_table(spark, table.sql_name, partitioned=table.partitioning is not None)


def create_table(spark: SparkSession, table: Table) -> bool:
    """Create the database, table and directory if they are missing. Return whether the table was created."""
    create_database(spark, table)
    return create_external_table(
        spark, table.sql_name, table.folder, table.stored_columns, table.partition_by
    )


def add_partitions(
    spark: SparkSession, table: Table, partitions: Collection[str | None]
) -> None:
    """Add the given partitions to the catalog if the table is registered, without listing other partitions."""
    if partitions and spark.catalog.tableExists(table.sql_name):
        specs = (
            f"PARTITION ({quoted(table.partitioning.name)} = {to_sql_literal(value)})"
            for value in partitions
        )
        spark.sql(f"ALTER TABLE {table.sql_name} ADD IF NOT EXISTS {' '.join(specs)}")


def create_database(spark: SparkSession, table: Table) -> None:
    """Create a table's database if it is missing."""
    location = to_sql_literal(filesystem.qualify_path(spark, table.database_folder))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(table.database)} LOCATION {location}"
    )


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> bool:
    """Register a Parquet directory and its partitions as an external table. Return whether it was created.

    Raises ValueError if the table exists at another location or the directory is partitioned differently.
    """
    path = filesystem.qualify_path(spark, path)
    if has_partitions := filesystem.exists(spark, f"{path}/*=*"):
        if not (
            partition_by and filesystem.exists(spark, f"{path}/{partition_by[0]}=*")
        ):
            raise ValueError(f"{path} is not partitioned by {list(partition_by)}")
    if spark.catalog.tableExists(name):
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if filesystem.qualify_path(spark, metadata["Location"]) != path:
            raise ValueError(f"{name} already names {metadata['Location']}, not {path}")
        return False
    filesystem.make_folder(spark, path)
    partition_ddl = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {partition_ddl} LOCATION {to_sql_literal(path)}"
    )
    if has_partitions:
        spark.catalog.recoverPartitions(name)
    return True


def refresh_table(spark: SparkSession, name: str, partitioned: bool) -> None:
    """Refresh a table's catalog metadata so that readers see new files and partitions."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)


def add_columns(spark: SparkSession, table: Table, columns: Mapping[str, str]) -> Table:
    """Add columns to a registered table without rewriting it. The new columns are null for existing files."""
    existing_columns = spark.table(table.sql_name).columns
    missing_columns = {
        name: data_type
        for name, data_type in columns.items()
        if name not in existing_columns
    }
    if missing_columns:
        spark.sql(
            f"ALTER TABLE {table.sql_name} ADD COLUMNS ({to_ddl(missing_columns)})"
        )
    return replace(table, columns={**table.columns, **columns})


def to_sql_literal(value: str | None) -> str:
    """Format a string as an escaped SQL literal, or None as ``NULL``."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
