"""Strict parsing of JSON objects whose schema is not known in advance.

`from_json` alone is too permissive: 7 and "7" are indistinguishable when read as strings, and
trailing content after the first value is ignored. To work around this, a marker is inserted after
the opening quote of every string, and an unmarked sentinel element is appended to the payload. The
marker distinguishes strings from other values. No payload can produce an unmarked key, so finding
the sentinel as the second element proves that the payload was exactly one object.

Spark's parser also limits nesting depth, number length and key length. Long payloads that it
rejects fall back to a small Python scanner that has no such limits.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_STRING_MARKER = "'"
# The closing quote is optional to avoid repeatedly rescanning an unterminated string.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_ENVELOPE_SCHEMA = "items ARRAY<MAP<STRING, STRING>>, damage STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Payloads shorter than this cannot hit any of Spark's parser limits.
_MIN_OVERSIZED_LENGTH = 1000

_FIELDS_SCHEMA = "names array<string>, values array<string>"
_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:
      (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    | (?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null)
    | (?P<sign>.))""",
    re.VERBOSE | re.DOTALL,
)

# Maps a parsed value's first character to its JSON type. Any other prefix indicates a number.
_JSON_TYPE_BY_PREFIX = {
    "": "null",
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# The accepted format for each data type. Group 1 captures the text to cast.
_VALUE_PATTERNS = {
    "string": rf"{_STRING_MARKER}((?s:.*))",
    "int": rf"{_STRING_MARKER}?(-?[0-9]+)",
    "boolean": rf"{_STRING_MARKER}?(true|false)",
    "timestamp_ntz": rf"{_STRING_MARKER}(?!0000)(\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)Z",
}


def parse_object(payload: str) -> Column:
    """Parse a payload's top-level fields, returning null unless it is exactly one valid object.

    The result is the input to the field accessors below. Store it in its own column so that the
    payload is only parsed once.
    """
    needs_fallback = (F.octet_length(payload) >= _MIN_OVERSIZED_LENGTH) & _parse(
        payload
    ).isNull()
    return F.coalesce(
        _parse(payload), scan_object(F.when(needs_fallback, F.col(payload)))
    )


def scan_object(payload: Column) -> Column:
    """Parse like `parse_object`, but in a Python UDF that preserves non-string values verbatim."""
    value_tokens = ("string", "plain", "{", "[")

    # Nested functions are pickled by value, so executors do not need this package installed.
    def decode_and_mark(literal: str) -> str:
        return _STRING_MARKER + json.loads(literal).encode(errors="replace").decode()

    def scan(text: str) -> dict | None:
        fields = {}
        bracket_stack = []
        expected = ("{",)
        expects_key = False
        for token in _TOKEN_PATTERN.finditer(text.rstrip(" \t\n\r")):
            token_type = token["sign"] or token.lastgroup
            token_text = token[token.lastgroup]
            if token_type not in expected:
                return None
            if token_type in ("{", "["):
                bracket_stack.append("}" if token_type == "{" else "]")
                expects_key = token_type == "{"
                expected = ("string", "}") if expects_key else (*value_tokens, "]")
            elif token_type in (",", ":"):
                expects_key = token_type == "," and bracket_stack[-1] == "}"
                expected = ("string",) if expects_key else value_tokens
                if len(bracket_stack) == 1:
                    value_start = token.end()
            elif token_type == "string" and expects_key:
                expected = (":",)
                if len(bracket_stack) == 1:
                    key = decode_and_mark(token_text)
            else:
                if token_type in ("}", "]"):
                    bracket_stack.pop()
                expected = (",", bracket_stack[-1]) if bracket_stack else ()
                if len(bracket_stack) == 1:
                    value = text[value_start : token.end()].lstrip()
                    fields[key] = (
                        decode_and_mark(value) if token_type == "string" else value
                    )
        values = [None if value == "null" else value for value in fields.values()]
        return None if expected else {"names": list(fields), "values": values}

    @F.arrow_udf(_FIELDS_SCHEMA)
    def scan_objects(payloads: pa.Array) -> pa.Array:
        texts = (
            payload and payload.decode(errors="replace")
            for payload in payloads.to_pylist()
        )
        string_list_type = pa.list_(pa.string())
        result_type = pa.struct({"names": string_list_type, "values": string_list_type})
        return pa.array([scan(text) if text else None for text in texts], result_type)

    return scan_objects(payload.cast("binary"))


def _parse(payload: str) -> Column:
    marked = F.regexp_replace(payload, _JSON_STRING, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":null}]}'))
    return F.transform(
        F.array(F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)), _unwrap
    )[0]


def _unwrap(envelope: Column) -> Column:
    fields = F.get(envelope["items"], 0)
    sentinel = F.get(envelope["items"], 1)
    is_valid = (
        envelope["damage"].isNull()
        & fields.isNotNull()
        & F.map_contains_key(sentinel, "end")
    )
    # Lookups return the first match, so reverse the arrays to use the last of any duplicate keys.
    names = F.reverse(F.map_keys(fields))
    values = F.reverse(F.map_values(fields))
    return F.when(is_valid, F.struct(names.alias("names"), values.alias("values")))


def _value(fields: Column, marked_name: Column | str) -> Column:
    position = F.array_position(fields["names"], marked_name)
    return F.get(fields["values"], (position - 1).cast("int"))


def has_value(fields: Column, name: str) -> Column:
    """Return whether a field with exactly this name exists and is not null."""
    return _value(fields, _STRING_MARKER + name).isNotNull()


def typed_value(fields: Column, name: str, data_type: DataType) -> Column:
    """Strictly cast a field to string, int, boolean or timestamp, returning null if invalid.

    Integers and booleans may be quoted. Timestamps must be valid ISO 8601 instants ending in Z.
    """
    pattern = rf"\A{_VALUE_PATTERNS[data_type.simpleString()]}\z"
    matches = F.regexp_extract_all(
        _value(fields, _STRING_MARKER + name), F.lit(pattern), 1
    )
    return F.get(matches, 0).try_cast(data_type)


def field_values(fields: Column) -> Column:
    """Return an array of each field's unescaped `field_name`, `json_type` and value `text`."""

    def to_field_struct(marked_name: Column) -> Column:
        value = _value(fields, marked_name)
        prefix = F.coalesce(F.substring(value, 1, 1), F.lit(""))
        json_types = F.map_from_arrays(
            F.lit(list(_JSON_TYPE_BY_PREFIX)),
            F.lit(list(_JSON_TYPE_BY_PREFIX.values())),
        )
        return F.struct(
            F.substr(marked_name, F.lit(2)).alias("field_name"),
            F.coalesce(json_types[prefix], F.lit("number")).alias("json_type"),
            F.when(prefix == _STRING_MARKER, F.substr(value, F.lit(2)))
            .otherwise(value)
            .alias("text"),
        )

    return F.transform(F.array_distinct(fields["names"]), to_field_struct)


def field_types(fields: Column) -> Column:
    """Return an array of each field's `field_name` and `json_type`."""
    return F.transform(field_values(fields), lambda field: field.dropFields("text"))
