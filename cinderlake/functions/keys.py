"""Hashing and serialization for wide or composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cinderlake.functions import ColumnOrName

# Serialize timestamps with microsecond precision, independent of the session time zone.
_KEY_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of the full text, which can be shuffled instead of the text."""
    return F.unhex(F.sha2(text, 256))


def serialize_key(key: Column) -> Column:
    """Serialize a struct or array to JSON so that distinct values, including nulls, stay distinct."""
    return F.to_json(key, _KEY_JSON_OPTIONS)


def decoded(serialized_key: Column, schema: ArrayType | StructType) -> Column:
    """Deserialize a key produced by ``serialize_key``."""
    return F.from_json(serialized_key, schema, _KEY_JSON_OPTIONS)
