"""Strict JSON object parsing, and serialization in the producers' format."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructType

from tillhouse.functions.binding import let

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "faulty_text",
}
# The key is random so that a crafted payload can't close or reopen its envelope.
_SENTINEL_KEY = f"sent{secrets.token_hex(12)}"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one complete JSON object.

    A type mismatch nulls only the affected field. `from_json` can't distinguish that from malformed
    JSON and ignores trailing content, so the text is wrapped in an envelope whose last field is
    only reached if the text terminates correctly. The envelope's array must contain exactly two
    elements: the payload and a sentinel.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":""}}],"whole":true}}'
    envelope = concat(lit(prefix), text, lit(suffix))
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema]).add(_SENTINEL_KEY, StringType()) if is_struct else schema
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_type))
        .add("whole", BooleanType())
    )
    envelope_schema = envelope_schema.add("faulty_text", StringType())

    def extract_payload(parsed: Column) -> Column:
        # The parser recovers from type mismatches, but also from syntax errors inside a field.
        # Reparse the few corrupt records without the payload fields to catch those syntax errors.
        reparsed = from_json(parsed["faulty_text"], "whole boolean", _JSON_OPTIONS)
        is_complete = when(parsed["faulty_text"].isNull(), parsed["whole"]).otherwise(
            reparsed["whole"]
        )
        payload = get(parsed[_SENTINEL_KEY], 0)
        sentinel = get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        is_envelope_valid = (size(parsed[_SENTINEL_KEY]) == 2) & sentinel.isNotNull()
        return when(
            is_complete & is_envelope_valid,
            payload.dropFields(_SENTINEL_KEY) if is_struct else payload,
        )

    return let(from_json(envelope, envelope_schema, _JSON_OPTIONS), extract_payload)


def parse_top_level_fields(text: Column) -> Column:
    """Parse a JSON object into an array of (name, json_type, string); null for any other input.

    `string` is populated for string fields only. Duplicate keys keep their last value.
    """
    # Prefix every JSON string first, since 7 and "7" are indistinguishable once parsed as strings.
    prefixed_text = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_PREFIX}$1')
    fields = let(
        parse_object(prefixed_text, MapType(StringType(), StringType())),
        _deduplicate_keys,
    )
    return transform(
        fields,
        lambda field: struct(
            _strip_string_prefix(field["key"]).alias("name"),
            _infer_json_type(field["value"]).alias("json_type"),
            _strip_string_prefix(field["value"]).alias("string"),
        ),
    )


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    entries = map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _strip_string_prefix(value: Column) -> Column:
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))


def _infer_json_type(value: Column) -> Column:
    json_type = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return json_type.otherwise("number")


def to_json_object(fields: Mapping[str, Column], number: str) -> Column:
    """Serialize the fields to a JSON object, preserving their order and including nulls.

    NaN and infinite values in the field named by `number` are written unquoted so that consumers
    parse them as numbers; `to_json` would quote them.
    """
    record = struct(*(value.alias(name) for name, value in fields.items()))
    text = to_json(record, {"ignoreNullFields": "false"})
    return regexp_replace(text, f'"{number}":"(NaN|-?Infinity)"', f'"{number}":$1')
