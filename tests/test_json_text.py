"""Test JSON field extraction. All messages, including the deliberately malformed ones, are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from basketloom.functions.json_text import extract_json_fields
from basketloom.plans import messages
from tests.support import make_dataframe

FIELD_NAMES = ["a", "b"]


def decode(spark, payloads):
    df = make_dataframe(
        spark, enumerate(payloads), "number int, text string"
    ).repartition(2)
    decoded = dict(
        df.select("number", extract_json_fields(col("text"), FIELD_NAMES)).collect()
    )
    return [decoded[i] and tuple(decoded[i]) for i in range(len(payloads))]


def decode_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(payload), dict):
            return None
    except ValueError:
        return None
    fields, end = {}, payload.index("{") + 1
    while payload[start := re.compile(r"[\s,]*").match(payload, end).end()] != "}":
        name, end = decoder.raw_decode(payload, start)
        start = re.compile(r"\s*:\s*").match(payload, end).end()
        value, end = decoder.raw_decode(payload, start)
        fields[name] = (
            value if value is None or isinstance(value, str) else payload[start:end]
        )
    return tuple(fields.get(name) for name in FIELD_NAMES)


VALID_JSON_CASES = {
    "{}": (None, None),
    ' \n{"b": 0.0, "a": " x "}\t\r': (" x ", "0.0"),
    '{"a": 1.50, "b": -0}': ("1.50", "-0"),
    '{"a":1E+3,"b":123456789012345678901234567890}': (
        "1E+3",
        "123456789012345678901234567890",
    ),
    '{"a": true, "b": null}': ("true", None),
    '{"a": 1, "a": 2, "b": 1, "b": null}': ("2", None),
    '{"A": 1, "\\u0062": "\\u00e9\\n"}': (None, "é\n"),
    '{"x": {"a": 5, "y": ["}", "\\""]}, "b": 2}': (None, "2"),
    '{"a": {"k" : [1.0,\n "\\\\"]}, "b": [ ]}': ('{"k" : [1.0,\n "\\\\"]}', "[ ]"),
    '{"a": "k: 5, \\": 6", "_unparsed": "x"}': ('k: 5, ": 6', None),
}

CORRUPT_JSON_CASES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1,}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": [1]} "',
    '{"a": [1]}}',
    '{"a": 1, "x": [1,]}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": +1}',
    '{"a": NaN}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": "tab\tinside"}',
    '{"a": 1} // comment',
]


def test_values_preserve_original_formatting(spark):
    assert (
        dict(zip(VALID_JSON_CASES, decode(spark, list(VALID_JSON_CASES))))
        == VALID_JSON_CASES
    )


def test_payload_is_corrupt_unless_single_valid_json_object(spark):
    assert dict(
        zip(CORRUPT_JSON_CASES, decode(spark, CORRUPT_JSON_CASES))
    ) == dict.fromkeys(CORRUPT_JSON_CASES)


def test_fuzzed_payloads_match_python_decoder(spark):
    rng, payloads = random.Random(2), []
    for _ in range(5_000):
        characters = list(rng.choice(list(VALID_JSON_CASES)))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]":,\\ .-e01ab']
            )
        payloads.append("".join(characters))
    expected_rows = [decode_in_python(payload) for payload in payloads]
    assert 500 < expected_rows.count(None) < 4_500
    assert [
        (payload, actual)
        for payload, actual, expected in zip(
            payloads, decode(spark, payloads), expected_rows
        )
        if actual != expected
    ] == []


def test_large_payloads_are_decoded_without_truncation(spark):
    long_string = 'é\\"' * 200_000
    repeated_fields = '"k": 1, ' * 50_000
    nested_json = json.dumps([{"n": i} for i in range(3_000)])
    payloads = [
        f'{{"note": "{long_string}", {repeated_fields} "a": 2.50}}',
        f'{{"a": {nested_json}, "b": 1}}',
    ]
    assert decode(spark, payloads) == [("2.50", None), (nested_json, "1")]


def test_validity_does_not_depend_on_size_or_depth(spark):
    large_fields = [
        f'"n": {"7" * 1_200}.{"1" * 1_200}',
        f'"{"k" * 60_000}": 1',
        f'"d": {"[" * 50_000}{"]" * 50_000}',
    ]
    payloads = [
        f'{{"a": 1, {field}{suffix}}}'
        for field in large_fields
        for suffix in ("", ', "y": [[[[1]]]]')
    ]
    nested_json = '{"k":' * 1_100 + "0" + "}" * 1_100
    expected = [("1", None)] * len(payloads) + [(nested_json, None), None]
    assert (
        decode(
            spark,
            [*payloads, f'{{"a": {nested_json}}}', f'{{"a": {nested_json[:-1]}]}}'],
        )
        == expected
    )


def test_fast_path_matches_fallback_parser(spark):
    def add_nested_field(payload):
        return payload and payload.replace('{"', '{"z": [[[[0]]]], "', 1)

    payloads = [*VALID_JSON_CASES, *CORRUPT_JSON_CASES]
    assert decode(spark, list(map(add_nested_field, payloads))) == decode(
        spark, payloads
    )


def test_strict_decoding_error_includes_topic_partition_and_offset(spark, odd_dir):
    with pytest.raises(Exception, match=r"corrupt message at \w+/\d/\d+"):
        messages.parse_order_events(spark, odd_dir, strict=True).collect()
