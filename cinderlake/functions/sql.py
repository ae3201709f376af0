"""Date helpers exposed as SQL functions for analysts.

The bodies are SQL, so Spark inlines them into the calling query: they need neither a JAR nor a
Python worker.
"""

from pyspark.sql import SparkSession

_DEFINITIONS = (
    """
    date_from_ordinal(calendar_year INT, day_number INT) RETURNS DATE
    COMMENT 'The given day of a year, counting 1 January as 1. Fails if there is no such day.'
    RETURN coalesce(
        CASE WHEN calendar_year >= 1 AND calendar_year <= 9999 AND day_number >= 1 THEN
            CASE WHEN day_number <= 365 OR day_number = dayofyear(make_date(calendar_year, 12, 31))
                THEN date_add(make_date(calendar_year, 1, 1), day_number - 1)
            END
        END,
        raise_error(format_string('There is no day %s in year %s', day_number, calendar_year)))
    """,
    """
    iso_date(date_text STRING) RETURNS DATE
    COMMENT 'A date written as yyyy-MM-dd. Fails on anything else, null included.'
    RETURN coalesce(
        CASE WHEN date_text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND length(date_text) = 10
            THEN try_cast(date_text AS DATE)
        END,
        raise_error(format_string('Not a readable date: %s', date_text)))
    """,
    """
    days_between(first_day STRING, last_day STRING) RETURNS ARRAY<DATE>
    COMMENT 'Every day of an interval, both ends included. Empty if it ends before it starts.'
    RETURN CASE
        WHEN iso_date(first_day) <= iso_date(last_day) THEN sequence(iso_date(first_day), iso_date(last_day))
        ELSE CAST(array() AS ARRAY<DATE>)
    END
    """,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``date_from_ordinal``, ``iso_date`` and ``days_between`` as temporary SQL functions."""
    for definition in _DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
