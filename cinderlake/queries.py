"""Discovery of dataset queries and the reference SQL that defines their expected results.

Reference SQL uses the DuckDB dialect and is stored as ``sql/<query name>.sql`` in the query's
package. It reads the dataset's tables by name, and may use the shared CTEs in
``plans/sql/common.sql``. The tests compare every query with its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries(*packages: str) -> dict[str, Query]:
    """Find all ``(spark, data_dir) -> DataFrame`` functions in ``packages``, by default this library's."""
    queries = {}
    for package in packages or ("cinderlake.plans", "cinderlake.streaming"):
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: func
                for name, func in functions
                if func.__module__ == module.name and _is_query(func)
            }
    return queries


def get_expected_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none because SQL cannot express its result."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to make a SQL statement self-contained."""
    ctes_path = files("cinderlake.plans") / "sql" / "common.sql"
    return f"{ctes_path.read_text()}\nSELECT * FROM (\n{sql})"


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
