"""Table maintenance checks on file listings with ``file_path``, ``size_bytes`` and ``modified_at``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import ceil_div
from cinderlake.operators.semantic import aggregate


def find_expired_files(
    stored_files: DataFrame, live_files: DataFrame, older_than: datetime, root: str = ""
) -> DataFrame:
    """Return stored files that are not live and were last modified before ``older_than``. Nothing is deleted.

    Files and directories with a leading ``_`` or ``.`` hold metadata and are always excluded. If all
    paths share a ``root`` prefix, that prefix is ignored when checking for hidden names.
    """
    is_hidden = F.substr("file_path", F.lit(len(root) + 1)).rlike("(^|/)[_.]")
    old_files = stored_files.filter(
        (F.col("modified_at") < F.lit(older_than)) & ~is_hidden
    )
    return old_files.join(
        live_files.select("file_path").distinct(), "file_path", "left_anti"
    )


def find_fragmented_partitions(
    stored_files: DataFrame,
    live_files: DataFrame,
    partition_keys: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Return partitions with multiple live files below the target size, and how many files those compact into."""
    is_small = F.col("size_bytes") < target_bytes
    partitions = aggregate(
        stored_files.join(
            live_files.select("file_path").distinct(), "file_path", "left_semi"
        ),
        partition_keys,
        {
            "live_count": F.count("*"),
            "small_count": F.count_if(is_small),
            "small_bytes": F.sum(F.when(is_small, F.col("size_bytes"))),
        },
    )
    files_after = F.greatest(ceil_div(F.col("small_bytes"), target_bytes), F.lit(1))
    return partitions.filter("small_count >= 2").withColumn("files_after", files_after)
