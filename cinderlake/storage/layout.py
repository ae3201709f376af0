"""Table definitions: name, location, schema and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.schemas import quoted

GRAINS = ("day", "month", "year")
DEFAULT_GRAIN = "month"
GIB = 1 << 30
# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by column value or, for a date column, by month or year."""

    column: str
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"The grain must be one of {GRAINS}, not {self.grain!r}")

    @property
    def name(self) -> str:
        """The partition column name, such as ``discovery_month``."""
        return (
            self.column
            if self.grain == "day"
            else f"{self.column.removesuffix('_date')}_{self.grain}"
        )

    @property
    def value(self) -> Column:
        """The expression that computes a row's partition value."""
        return (
            F.col(self.column)
            if self.grain == "day"
            else F.trunc(self.column, self.grain)
        )


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table stored under ``<root>/<database>.db/<name>``."""

    root: str
    database: str
    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None

    @property
    def sql_name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    @property
    def database_folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.database}.db"

    @property
    def folder(self) -> str:
        return f"{self.database_folder}/{self.name}/data"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes this table."""
        return f"{self.database_folder}/{self.name}/checkpoint"

    @property
    def commit_log(self) -> str:
        """The location of the streaming file sink's log of committed files."""
        return f"{self.folder}/_spark_metadata"

    @property
    def partition_by(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    @property
    def stored_columns(self) -> dict[str, str]:
        """The schema in scan order: data columns followed by the partition column."""
        data_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.partition_by
        }
        return data_columns | {
            name: self.columns.get(name, "date") for name in self.partition_by
        }


@dataclass(frozen=True)
class Lakehouse:
    """A root directory for curated data, with one database per zone or mart.

    ``grain`` sets the granularity of event date partitions, and must not change once data has been
    written. ``prefix`` avoids database name collisions between lakehouses that share a catalog.
    """

    root: str
    grain: str = DEFAULT_GRAIN
    prefix: str = ""

    def table(
        self,
        database: str,
        name: str,
        columns: Mapping[str, str],
        partition_by: str | None = None,
    ) -> Table:
        """Define a table, optionally partitioned by a column."""
        partitioning = Partitioning(partition_by) if partition_by else None
        return Table(self.root, self.prefix + database, name, columns, partitioning)

    def dated_table(
        self, database: str, name: str, columns: Mapping[str, str], date_col: str
    ) -> Table:
        """Define a table partitioned by an event date column at this lakehouse's grain."""
        return Table(
            self.root,
            self.prefix + database,
            name,
            columns,
            Partitioning(date_col, self.grain),
        )
