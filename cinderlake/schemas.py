"""Schemas shared by several jobs, as mappings from column name to SQL type."""

from collections.abc import Mapping

# The fields of a source fire report, in file order. All of them arrive as strings.
SOURCE_FIELDS = tuple("""
    objectid fod_id fpa_id source_system_type source_system nwcg_reporting_agency
    nwcg_reporting_unit_id nwcg_reporting_unit_name source_reporting_unit source_reporting_unit_name
    local_fire_report_id local_incident_id fire_code fire_name ics_209_incident_number ics_209_name
    mtbs_id mtbs_fire_name complex_name fire_year discovery_date discovery_doy discovery_time
    stat_cause_code stat_cause_descr cont_date cont_doy cont_time fire_size fire_size_class
    latitude longitude owner_code owner_descr state county fips_code fips_name shape
    """.split())

RAW_SCHEMA = dict.fromkeys(SOURCE_FIELDS, "string")

BRONZE_SCHEMA = {**RAW_SCHEMA, "extraction_date": "string", "file_source": "string"}

SILVER_SCHEMA = {
    "discovery_date": "date",
    "cont_date": "date",
    "latitude": "double",
    "longitude": "double",
    "fod_id": "string",
}

# Silver deduplicates on dates and location, so a fire reported under two IDs is stored once.
SILVER_KEY = ("discovery_date", "cont_date", "latitude", "longitude")

GOLD_SCHEMA = {
    "fire_id": "string",
    "discovery_date": "date",
    "cont_date": "date",
    "fire_date": "date",
    "latitude": "double",
    "longitude": "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
