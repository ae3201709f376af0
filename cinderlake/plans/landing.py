"""Pre-load validation of partner files and ingestion into dedicated bronze tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.keys import digest
from cinderlake.functions.text import name_array
from cinderlake.operators.joins import null_safe_join
from cinderlake.operators.lineage import with_path_part
from cinderlake.operators.semantic import aggregate
from cinderlake.schemas import RAW_SCHEMA, SOURCE_FIELDS, quoted
from cinderlake.sources.dataset import load, load_stream, create_scratch_lakehouse
from cinderlake.sources.landing import (
    header_line,
    normalize_header_names,
    is_delivered_file,
    parse_by_name,
    parse_by_position,
)
from cinderlake.sources.tables import read_table
from cinderlake.storage.catalog import add_columns, add_partitions
from cinderlake.storage.layout import Lakehouse, Table
from cinderlake.storage.scratch import materialize, persisted
from cinderlake.storage.writes import replace_partitions
from cinderlake.streaming.sinks import append_stream, run_batches

# Columns added by partners and approved for the bronze schema.
ADDED_FIELDS = ("fuel_type",)
_LINE_KEY = {"file_path": "string", "line_no": "int"}


def ingest_by_position(files: DataFrame, lake: Lakehouse) -> Table:
    """Ingest all available files from a whole-file stream into a bronze table, mapping fields by position."""
    schema = {**RAW_SCHEMA, "extraction_date": "string", "file_path": "string"}
    table = lake.table(
        "bronze", "partner_fires", schema, partition_by="extraction_date"
    )
    dated_files = with_path_part(files, "extraction_date", 2, path="file_path")
    delivered_files = dated_files.filter(
        is_delivered_file() & F.col("file_path").rlike(r"/[^/]+/in/[^/]+\z")
    )
    append_stream(parse_by_position(delivered_files, SOURCE_FIELDS), table)
    return table


def ingest_by_name(
    files: DataFrame, lake: Lakehouse, added_fields: Sequence[str] = ADDED_FIELDS
) -> Table:
    """Ingest all available files, mapping fields by header name to handle added, dropped or reordered columns.

    Each micro-batch first writes the rows that fit the base schema, then evolves the schema without
    rewriting data and writes the remaining rows. The approved ``added_fields`` become columns. Unapproved
    columns are kept in ``other_fields``, so that a corrupt header cannot change the table schema.
    Each of the two writes has its own partition, which is overwritten if the batch is replayed.
    """
    base_table = lake.table(
        "bronze",
        "evolving_fires",
        {**_LINE_KEY, **RAW_SCHEMA, "load_no": "bigint"},
        partition_by="load_no",
    )
    new_columns = {
        **dict.fromkeys(added_fields, "string"),
        "other_fields": "array<struct<name: string, value: string>>",
    }

    def write_partition(records: DataFrame, table: Table, load_no: int) -> None:
        replace_partitions(records.withColumn("load_no", F.lit(load_no)), table)
        add_partitions(records.sparkSession, table, [str(load_no)])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        fits_base_schema = F.expr(
            " AND ".join(f"{quoted(name)} IS NULL" for name in new_columns)
        )
        with persisted(
            parse_by_name(batch, [*SOURCE_FIELDS, *added_fields])
        ) as records:
            write_partition(records.filter(fits_base_schema), base_table, 2 * batch_id)
            write_partition(
                records.filter(~fits_base_schema),
                add_columns(batch.sparkSession, base_table, new_columns),
                2 * batch_id + 1,
            )

    run_batches(
        files.filter(is_delivered_file()).select("file_path", "file_text"),
        load_batch,
        base_table,
    )
    return add_columns(files.sparkSession, base_table, new_columns)


def check_headers(files: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Compare each file's header with the expected fields to detect schema drift that positional parsing ignores."""
    expected_names = name_array(fields)
    actual_names = F.col("names")
    status = (
        F.when(actual_names.isNull(), "empty")
        .when(actual_names == expected_names, "ok")
        .when(F.sort_array(actual_names) == F.sort_array(expected_names), "reordered")
        .otherwise("changed")
    )
    return files.withColumn(
        "names", normalize_header_names(F.split(header_line(), "\t"))
    ).select(
        "file_path",
        status.alias("status"),
        F.coalesce(F.array_size(actual_names), F.lit(0)).alias("field_count"),
        F.array_join(
            F.sort_array(F.array_except(expected_names, actual_names)), ","
        ).alias("missing_fields"),
        F.array_join(
            F.sort_array(F.array_except(actual_names, expected_names)), ","
        ).alias("extra_fields"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file at another path. Contents are hashed once and never shuffled."""
    non_empty_files = files.filter(F.col("file_text") != "")
    file_hashes = materialize(
        non_empty_files.select(
            "file_path", "modified_at", digest("file_text").alias("content")
        )
    )
    originals = aggregate(
        file_hashes,
        ["content"],
        {
            "original_path": F.min(F.struct("modified_at", "file_path"))["file_path"],
            "copies": F.count("*"),
        },
    )
    duplicates = null_safe_join(
        file_hashes, originals.filter("copies > 1"), ["content"]
    ).filter("file_path != original_path")
    return duplicates.select("file_path", "original_path", "copies")


def bronze_ingest_ragged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner files twice and return the bronze rows. The second run is a no-op."""
    lake = create_scratch_lakehouse(spark)
    files = load_stream(spark, data_dir, "landing_files")
    ingest_by_position(files, lake)
    return read_table(spark, ingest_by_position(files, lake))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with schema evolution and return the fields silver needs, the last source field and the added fields."""
    lake = create_scratch_lakehouse(spark)
    table = ingest_by_name(load_stream(spark, data_dir, "landing_files"), lake)
    fields = (
        "fod_id",
        "fire_year",
        "discovery_doy",
        "cont_doy",
        "latitude",
        "longitude",
        "shape",
        *ADDED_FIELDS,
    )
    return spark.table(table.sql_name).select(*_LINE_KEY, *fields)


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landing file's header differs from the source schema."""
    return check_headers(load(spark, data_dir, "landing_files"))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files that duplicate an earlier file."""
    return find_duplicate_files(load(spark, data_dir, "landing_files"))
