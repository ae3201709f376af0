"""Dataset readers. A dataset is a directory with one Parquet file or subdirectory per input table."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinderlake.sources.tables import file_stream_options
from cinderlake.storage.filesystem import is_folder
from cinderlake.storage.layout import DEFAULT_GRAIN, Lakehouse
from cinderlake.storage.scratch import scratch_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a dataset."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a dataset as a file stream."""
    reader = spark.readStream.schema(load(spark, data_dir, table_name).schema).options(
        **file_stream_options()
    )
    path = f"{data_dir}/{table_name}.parquet"
    # The file stream source accepts a single file only if its path is a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{table_name}.parquet}}"
    )


def create_scratch_lakehouse(
    spark: SparkSession, grain: str = DEFAULT_GRAIN
) -> Lakehouse:
    """Create an empty lakehouse with a unique scratch path and database prefix."""
    return Lakehouse(
        scratch_path(spark, "lakehouse"), grain, prefix=f"run_{uuid.uuid4().hex[:12]}_"
    )
