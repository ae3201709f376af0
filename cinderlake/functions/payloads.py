"""Strict, type-aware parsing of JSON payloads.

By default, ``from_json`` ignores text after the first value and parses ``12`` and ``"12"``
into the same string. Two preprocessing steps fix that in a single parse. Every JSON string is
tagged with a leading ``=``, so a member's text identifies its type. The payload is then wrapped
in an array ending with a sentinel, which is reached only if the payload is exactly one value.

``parse_json_object`` returns members in that tagged form; the other functions decode them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_object(payload: ColumnOrName, members: Sequence[str]) -> Column:
    """Parse the named members into a struct, or return null unless the payload is one well-formed object."""
    tagged = F.regexp_replace(payload, _STRING_TOKEN, '"=$1')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"last":true}]}'))
    fields = ", ".join(["last boolean", *_tagged_fields(members)])
    parsed = F.from_json(
        wrapped, f"items array<struct<{fields}>>, error string", _STRICT_JSON_OPTIONS
    )

    def unwrap(envelope: Column) -> Column:
        body = F.get(envelope["items"], 0)
        sentinel = F.get(envelope["items"], 1)
        return F.when(
            envelope["error"].isNull() & body.isNotNull() & sentinel["last"],
            _untag_names(body, members),
        )

    # Transforming a single-element array makes Spark parse once, however often the result is referenced.
    return F.transform(F.array(parsed), unwrap)[0]


def parse_nested_object(member: Column, members: Sequence[str]) -> Column:
    """Parse the named members of a nested object. All are null if ``member`` is not an object."""
    object_json = F.when(member.startswith("{"), member)
    return _untag_names(
        F.from_json(
            object_json, ", ".join(_tagged_fields(members)), _STRICT_JSON_OPTIONS
        ),
        members,
    )


def parse_json_array(member: Column) -> Column:
    """Return the member's elements if it is a JSON array, otherwise null."""
    return F.from_json(F.when(member.startswith("["), member), "array<string>")


def json_string(member: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.when(member.startswith("="), F.substr(member, F.lit(2)))


def json_number(member: Column) -> Column:
    """Return the member's value if it is a JSON number, otherwise null."""
    return F.when(member.rlike(r"^-?\d"), member.try_cast("double"))


def json_integer(member: Column) -> Column:
    """Return the member's value if it is an integer literal that fits in 32 bits, otherwise null."""
    return F.when(member.rlike(r"^-?\d++\z"), member.try_cast("int"))


def _tagged_fields(members: Sequence[str]) -> list[str]:
    return [f"`={name}` string" for name in members]


def _untag_names(parsed: Column, members: Sequence[str]) -> Column:
    return F.struct(*(parsed[f"={name}"].alias(name) for name in members))
