"""Tests for JSON message decoding. The corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

from matchlens.functions.payload import decode_messages, parse_messages
from matchlens.plans.topic import count_wire_fields
from matchlens.schemas import WIRE_SCHEMA
from tests.support import (
    event,
    get_executed_plan,
    messages,
    payload,
    collect_sorted_rows,
)


def decoded(spark, field: str, *payloads: bytes | str | None) -> list:
    return [
        row[1]
        for row in collect_sorted_rows(
            decode_messages(messages(spark, *payloads), [field]), "msg_offset", field
        )
    ]


def assert_field_decodes(
    spark, field: str, expected_by_json: dict[str, object]
) -> None:
    payloads = (f'{{"{field}": {value}}}' for value in expected_by_json)
    assert (
        dict(zip(expected_by_json, decoded(spark, field, *payloads), strict=True))
        == expected_by_json
    )


def test_fields_are_null_unless_payload_is_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        b"",
        b'{"kills": 1, "region": "\xff"}',
        '{"kills": 1',
        '{"kills": 1,}',
        '{"kills": 1} trailing',
        '{"kills": 1}{"kills": 2}',
        '{"kills": 1}, {"kills": 2}',
        '{"kills": 1}], "more": [1',
        '[{"kills": 1}]',
        "{'kills': 1}",
        '{"kills": 1, "accuracy": NaN}',
        "null",
        "7",
    ]
    parsed_df = parse_messages(messages(spark, *invalid_payloads))
    assert collect_sorted_rows(parsed_df, "is_object", "kills") == [
        (False, None)
    ] * len(invalid_payloads)


def test_int_fields_accept_only_32_bit_integers(spark):
    rejected = dict.fromkeys(("2147483648", "3.0", "3e0", '"3"', "true"))
    assert_field_decodes(spark, "kills", {"3": 3, "-2147483648": -(2**31), **rejected})


def test_double_fields_accept_any_unquoted_number(spark):
    expected = {
        "1": 1.0,
        "0.25": 0.25,
        "2e-1": 0.2,
        '"0.5"': None,
        '"NaN"': None,
        '""': None,
        "[1]": None,
        "{}": None,
    }
    assert_field_decodes(spark, "accuracy", expected)


def test_boolean_fields_accept_only_json_booleans(spark):
    assert_field_decodes(
        spark, "is_alive", {"true": True, "false": False, '"true"': None, "1": None}
    )


def test_string_fields_keep_non_string_values_as_json(spark):
    assert_field_decodes(
        spark,
        "region",
        {
            '" EU "': " EU ",
            '"~a\\"b"': '~a"b',
            "12": "12",
            "true": "true",
            '["a"]': '["a"]',
        },
    )


def test_timestamp_fields_parse_iso_8601_with_microsecond_precision(spark):
    expected = {
        '"2025-03-16T10:15:00.123456Z"': datetime(2025, 3, 16, 10, 15, 0, 123456, UTC),
        '"2025-03-16T10:15:00Z"': datetime(2025, 3, 16, 10, 15, tzinfo=UTC),
        '"2025-03-16T01:00:00.5+02:00"': datetime(2025, 3, 15, 23, 0, 0, 500000, UTC),
        '"2025-02-30T00:00:00Z"': None,
        '"16/03/2025 10:15"': None,
        '"now"': None,
        "2025": None,
        "1742120100": None,
    }
    assert_field_decodes(spark, "event_time", expected)


def test_duplicate_json_keys_use_last_value(spark):
    payloads = [
        '{"kills": 1, "kills": 2}',
        '{"kills": 1, "kills": "x"}',
        '{"kills": "x", "kills": 3}',
    ]
    assert decoded(spark, "kills", *payloads, '{"kills": 1, "kills": null}') == [
        2,
        None,
        3,
        None,
    ]


def test_field_names_are_case_sensitive_and_top_level_only(spark):
    assert decoded(
        spark,
        "kills",
        '{"Kills": 1}',
        '{"stats": {"kills": 1}}',
        '\n{\n"kills": 1\n}\n',
    ) == [None, None, 1]


def _parse_expected_fields(raw_payload: bytes) -> tuple:
    """Return the expected `is_object` flag and wire fields, using Python's JSON parser as the reference."""
    try:
        fields = json.loads(raw_payload.decode())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (False, *[None] * len(WIRE_SCHEMA))
    accepted_types = {
        "string": (str,),
        "int": (int,),
        "double": (int, float),
        "boolean": (bool,),
    }
    values_with_types = (
        (fields.get(name), accepted_types[data_type])
        for name, data_type in WIRE_SCHEMA.items()
    )
    return (
        True,
        *(
            value if type(value) in types else None
            for value, types in values_with_types
        ),
    )


def test_fuzzed_payloads_match_python_json_parser(spark):
    rng = random.Random(1)
    valid_payload = payload(
        event(kills=12, region='a "b" \\ ~c', extra={"list": [1, "two"]})
    ).encode()
    corrupted_payloads = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_payload))
        corrupted_payloads.append(
            valid_payload[:pos]
            + bytes([rng.choice(b'"\\{}[],:. -1e~\n\xc3')])
            + valid_payload[pos + rng.randint(0, 2) :]
        )
    parsed_rows = collect_sorted_rows(
        parse_messages(messages(spark, *corrupted_payloads)),
        "msg_offset",
        "is_object",
        *WIRE_SCHEMA,
    )
    assert [row[1:] for row in parsed_rows] == [
        _parse_expected_fields(value) for value in corrupted_payloads
    ]


def test_filter_on_decoded_field_does_not_reparse_json(spark):
    messages_df = messages(spark, "{}").repartition(2)
    unfiltered_plan = get_executed_plan(decode_messages(messages_df, ["kills"]))
    filtered_plan = get_executed_plan(
        decode_messages(messages_df, ["kills"]).filter("kills > 1")
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")


def test_field_counts_distinguish_quoted_from_unquoted_values(spark):
    raw_payload = '{"client_version": 2, "a": "1", "b": 1, "c": "{}", "d": {"x": 1, "x": 2}, "e": 1, "e": null}'
    counts_df = count_wire_fields(messages(spark, raw_payload)).filter(
        "json_kind != 'absent'"
    )
    assert collect_sorted_rows(
        counts_df, "field_name", "json_kind", "client_version"
    ) == [
        ("a", "string", None),
        ("b", "number", None),
        ("c", "string", None),
        ("client_version", "number", None),
        ("d", "object", None),
        ("e", "null", None),
    ]
