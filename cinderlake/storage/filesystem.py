"""File operations through the Hadoop FileSystem API, so that paths work on HDFS and object stores."""

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the JVM ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = _path(spark, path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getFileStatus(jvm_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they are missing."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return ""
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path)) as stream:
        stream.write(text.encode())


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
