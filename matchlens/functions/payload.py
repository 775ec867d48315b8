"""Strict decoding of JSON messages with built-in functions only.

``from_json`` alone is too permissive for data used as evidence against players: it ignores trailing content
after the object, and it keeps the earlier value of a duplicate key if the later one has the wrong type.

Each payload is therefore wrapped in an envelope that parses intact only if the payload is exactly one
JSON value. The envelope begins and ends with a random sentinel key, so that no producer can spoof it.
Nearly all messages need only this typed parse. The few that fail it are reparsed as untyped tokens,
with a marker prefixed to every string to distinguish ``"1"`` from ``1``, and each field is then
cast individually.
"""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    size,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from matchlens.functions.columns import any_of, first_match, present, record, reusable
from matchlens.schemas import WIRE_SCHEMA, Columns, to_ddl, subset_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRING_MARKER = "~"
# Matches the rest of a JSON string after its opening quote.
_STRING_BODY_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(col_name).cast("string"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, returning null for anything else."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(WIRE_SCHEMA)
) -> DataFrame:
    """Parse ``fields`` from ``msg_value`` into columns and add two validation flags. ``event_time`` stays a string.

    ``is_object`` is true if the payload is exactly one complete UTF-8 JSON object; otherwise all fields are null.
    ``is_mistyped`` is true if a field has a type mismatch; only that field is set to null.
    """
    return (
        messages.withColumn(
            "_typed",
            _parse_with_sentinel(
                decode_utf8("msg_value"), subset_schema(WIRE_SCHEMA, *fields)
            ),
        )
        # The generator blocks predicate pushdown, which would reparse the payload for each filter.
        .select(*messages.columns, inline(_parse_and_validate(tuple(fields))))
        .select(
            *messages.columns,
            "_event.*",
            present("_event").alias("is_object"),
            "is_mistyped",
        )
        .drop(_SENTINEL)
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(WIRE_SCHEMA)
) -> DataFrame:
    """Decode ``fields`` from ``msg_value`` into columns with the raw table's types. No message is dropped."""
    parsed = parse_messages(messages, fields).drop("is_object", "is_mistyped")
    return (
        parsed.withColumn("event_time", parse_iso_timestamp(col("event_time")))
        if "event_time" in fields
        else parsed
    )


def decode_added_fields(messages: DataFrame, fields: Columns) -> DataFrame:
    """Decode extra, possibly nested, fields from ``msg_value``. A type mismatch at any depth nulls only that value."""
    if not fields:
        return messages
    schema = StructType.fromDDL(to_ddl(fields))
    return messages.select(
        "*",
        inline(
            transform(
                _extract_tokens(fields), lambda tokens: _cast_fields(tokens, schema)
            )
        ),
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Profile the messages that are JSON objects, without assuming a schema.

    Adds the parallel arrays ``field_names`` and ``json_kinds`` for the top-level fields as sent, including
    duplicate keys, and ``client_version`` if that field is a string.
    """
    version_entries = F.filter(
        map_entries("_fields"),
        lambda entry: entry["key"] == f"{_STRING_MARKER}client_version",
    )
    version = col("_version")
    return (
        messages.withColumn("_frame", _parse_with_sentinel(_mark_payload_strings()))
        .withColumn("_fields", explode(array(_extract_object(col("_frame")))))
        .filter(present("_fields"))
        .withColumn("_version", try_element_at(version_entries, lit(-1))["value"])
        .select(
            *messages.columns,
            when(version.startswith(_STRING_MARKER), _strip_marker(version)).alias(
                "client_version"
            ),
            transform(map_keys("_fields"), _strip_marker).alias("field_names"),
            transform(map_values("_fields"), _infer_json_type).alias("json_kinds"),
        )
    )


@reusable
def _parse_and_validate(fields: tuple[str, ...]) -> Column:
    """Return a single-struct array holding the parsed ``_event`` and its ``is_mistyped`` flag."""
    envelope = col("_typed")
    typed_result = array(record(_event=_extract_object(envelope), is_mistyped=False))
    return when(envelope["fault"].isNull(), typed_result).otherwise(
        _parse_per_field(fields)
    )


def _parse_per_field(fields: Sequence[str]) -> Column:
    """Reparse a payload that failed the typed parse, casting each field individually.

    Using ``transform`` keeps this rare path out of the generated code, which would otherwise be too large for the JIT.
    """

    def parse_tokens(tokens: Column) -> Column:
        field_tokens = {name: tokens[_STRING_MARKER + name] for name in fields}
        values = {
            name: _cast_token(token, WIRE_SCHEMA[name])
            for name, token in field_tokens.items()
        }
        cast_failed = any_of(
            isnotnull(field_tokens[name]) & isnull(values[name]) for name in fields
        )
        return record(
            _event=when(tokens.isNotNull(), record(**values, **{_SENTINEL: ""})),
            is_mistyped=cast_failed,
        )

    return transform(_extract_tokens(fields), parse_tokens)


def _extract_tokens(fields: Iterable[str]) -> Column:
    """Return a single-struct array of the payload's fields as JSON text, with keys and strings marker-prefixed."""
    frame = _parse_with_sentinel(
        _mark_payload_strings(), {_STRING_MARKER + name: "string" for name in fields}
    )
    return transform(array(frame), _extract_object)


def _parse_with_sentinel(payload: Column, fields: Columns | None = None) -> Column:
    """Parse an envelope holding ``[payload, sentinel]``, as structs of ``fields`` if given, otherwise as maps."""
    element_type = (
        f"struct<{to_ddl({**fields, _SENTINEL: 'string'})}>"
        if fields
        else "map<string, string>"
    )
    envelope_json = concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"{_SENTINEL}":"end"}}]}}')
    )
    return from_json(
        envelope_json,
        f"{_SENTINEL} array<{element_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_object(frame: Column) -> Column:
    """Extract the payload from a parsed envelope, returning null unless it is exactly one JSON object."""
    body = frame[_SENTINEL]
    return when(
        frame["fault"].isNull()
        & (size(body) == 2)
        & get(body, 1)[_SENTINEL].isNotNull(),
        get(body, 0),
    )


def _mark_payload_strings() -> Column:
    return regexp_replace(
        decode_utf8("msg_value"), f'"{_STRING_BODY_PATTERN}', f'"{_STRING_MARKER}$1'
    )


def _strip_marker(token: Column) -> Column:
    return substr(token, lit(len(_STRING_MARKER) + 1))


def _cast_token(token: Column, data_type: str) -> Column:
    """Cast a token to the declared type. The string marker prevents quoted numbers from being cast to numeric types."""
    if data_type == "string":
        json_text = regexp_replace(
            token, f'"{_STRING_MARKER}{_STRING_BODY_PATTERN}', '"$1'
        )
        return when(token.startswith(_STRING_MARKER), _strip_marker(token)).otherwise(
            json_text
        )
    if data_type == "boolean":
        return when(token.isin("true", "false"), token == "true")
    return token.try_cast(data_type)


def _cast_fields(tokens: Column, fields: StructType) -> Column:
    return record(
        **{
            field.name: _cast_nested(
                tokens[_STRING_MARKER + field.name], field.dataType
            )
            for field in fields
        }
    )


def _cast_nested(token: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        nested_tokens = from_json(
            token, to_ddl({_STRING_MARKER + name: "string" for name in data_type.names})
        )
        return when(token.startswith("{"), _cast_fields(nested_tokens, data_type))
    if isinstance(data_type, ArrayType):
        items = when(token.startswith("["), from_json(token, "array<string>"))
        return transform(items, lambda item: _cast_nested(item, data_type.elementType))
    return _cast_token(token, data_type.simpleString())


def _infer_json_type(token: Column) -> Column:
    branches = [
        (token.startswith(prefix), json_type)
        for prefix, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
    ]
    return first_match([(token.isNull(), "null"), *branches], otherwise="number")
