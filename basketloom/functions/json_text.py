"""Strict parsing of JSON objects into string fields.

``from_json`` accepts trailing text after the closing brace, limits value length and nesting depth,
and re-serializes non-string values, so ``1.50`` becomes ``1.5``. It is therefore used to validate a
simplified copy of each message, while fields are extracted from the raw text. Simple messages use an
equivalent fast path, where a single regular expression validates them and captures their fields.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

WHITESPACE_PATTERN = r"[ \t\n\r]*+"
UNESCAPED = r'[^"\\\x00-\x1f]'
PLAIN_STRING = f'"{UNESCAPED}*+"'
STRING = rf'"(?:{UNESCAPED}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"'
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
MEMBER = rf"(?s)\A({STRING}){WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}(.*+)"
NEXT_TOKEN = rf'\G(?:(?:[^"{{}}\[\],]++|{STRING})++|[{{}}\[\],]|(?s:.++))'
WHITESPACE_CHARS = " \t\n\r"

# Maximum nesting depth of unrequested fields that the fast path supports.
FAST_PATH_MAX_DEPTH = 3
# Safe as a separator because valid JSON never contains this character unescaped.
FIELD_SEPARATOR = "\x1f"
UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": UNLIMITED,
}


def extract_json_fields(message: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields as an array, or return null unless ``message`` is exactly one JSON object.

    Strings are decoded and other values keep their raw text. Missing fields and JSON nulls
    become null. For duplicate keys, the last value is used.
    """
    return coalesce(
        _extract_fields_fast_path(message, field_names),
        _extract_fields_fallback(message, field_names),
    )


def get_valid_json_prefix(text: Column) -> Column:
    """Return the longest JSON object formed by truncating ``text`` before a comma and appending ``}``, or null."""

    def extend_prefix(
        acc: Column, member: Column, delimiter: Column, end: Column
    ) -> Column:
        is_valid = (
            acc["is_open"]
            & (delimiter == ",")
            & _is_valid_json(concat(lit("{"), member, lit("}")))
        )
        is_valid = is_valid & (member != "")
        return struct(
            is_valid.alias("is_open"),
            when(is_valid, end).otherwise(acc["end"]).alias("end"),
        )

    initial_state = struct(
        lit(True).alias("is_open"), lit(None).cast("int").alias("end")
    )
    prefix = substring(
        text.cast("binary"),
        1,
        _reduce_elements(text, initial_state, extend_prefix)["end"],
    ).cast("string")
    return when(_starts_with_object(text), concat(prefix, lit("}")))


def parse_json_values(values: Column, expected_count: int) -> Column:
    """Parse exactly ``expected_count`` comma-separated JSON values as fields, or return null for other input."""
    json_array = concat(lit("["), values, lit("]"))

    def append_element(
        acc: Column, element: Column, delimiter: Column, end: Column
    ) -> Column:
        should_append = (element != "") & (size(acc) <= expected_count)
        return when(should_append, array_append(acc, _content(element))).otherwise(acc)

    elements = when(
        _is_valid_json(json_array),
        _reduce_elements(json_array, array().cast("array<string>"), append_element),
    )
    return _bind_once(
        elements, lambda parsed: when(array_size(parsed) == expected_count, parsed)
    )


def _extract_fields_fast_path(message: Column, field_names: Sequence[str]) -> Column:
    """Extract fields with one regex; return null if one is non-scalar, or if it or any key contains an escape."""
    field_patterns = [
        f'"{re.escape(name)}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}({NUMBER}|{PLAIN_STRING}|true|false|null)'
        for name in field_names
    ]
    other_field_pattern = f'(?!"(?:{"|".join(map(re.escape, field_names))})"){PLAIN_STRING}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{_build_value_pattern(FAST_PATH_MAX_DEPTH)}'
    object_pattern = rf"\A{WHITESPACE_PATTERN}(\{{){_build_elements_pattern('|'.join([*field_patterns, other_field_pattern]), '}')}{WHITESPACE_PATTERN}\z"
    replacement = FIELD_SEPARATOR.join(
        f"${index + 1}" for index in range(len(field_names) + 1)
    )
    captured = split(
        regexp_replace(message, rf"{object_pattern}|\A(?s:.*+)", replacement),
        FIELD_SEPARATOR,
    )

    def decode_scalar(value: Column) -> Column:
        return when(~value.isin("", "null"), btrim(value, lit('"')))

    def decode_fields(values: Column) -> Column:
        return when(
            values[0] == "{",
            transform(F.slice(values, 2, len(field_names)), decode_scalar),
        )

    return _bind_once(captured, decode_fields)


def _build_value_pattern(max_depth: int) -> str:
    """Build a regex for a JSON value nested at most ``max_depth`` levels deep."""
    alternatives = [NUMBER, STRING, "true", "false", "null"]
    if max_depth:
        nested_pattern = _build_value_pattern(max_depth - 1)
        alternatives += [
            r"\{"
            + _build_elements_pattern(
                f"{STRING}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{nested_pattern}",
                "}",
            ),
            r"\[" + _build_elements_pattern(nested_pattern, "]"),
        ]
    return f"(?>{'|'.join(alternatives)})"


def _build_elements_pattern(element_pattern: str, closing_bracket: str) -> str:
    """Build a regex for comma-separated elements followed by a closing bracket."""
    return rf"{WHITESPACE_PATTERN}(?:(?:{element_pattern}){WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?!\{closing_bracket})|(?=\{closing_bracket})))*+\{closing_bracket}"


def _extract_fields_fallback(message: Column, field_names: Sequence[str]) -> Column:
    def update_fields(
        acc: Column, member: Column, delimiter: Column, end: Column
    ) -> Column:
        def set_field(key: Column) -> Column:
            value = _content(regexp_extract(member, MEMBER, 2))
            requested_names = lit(list(field_names))
            return zip_with(
                requested_names,
                acc,
                lambda name, old_value: when(name == key, value).otherwise(old_value),
            )

        return _bind_once(_content(regexp_extract(member, MEMBER, 1)), set_field)

    null_fields = array_repeat(lit(None).cast("string"), len(field_names))
    return when(
        _starts_with_object(message) & _is_valid_json(message),
        _reduce_elements(message, null_fields, update_fields),
    )


def _starts_with_object(text: Column) -> Column:
    return text.rlike(rf"\A{WHITESPACE_PATTERN}\{{")


def _is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Strings are emptied and long digit sequences truncated before parsing. Only a single complete value
    parses as both an object member and an array element, letting the parser reach the trailing sentinel.
    """

    def is_parseable(simplified: Column) -> Column:
        wrapped = concat(
            lit('{"":'), simplified, lit(',"":['), simplified, lit('],"end":1}')
        )
        return from_json(wrapped, "end int", STRICT_JSON_OPTIONS)["end"].isNotNull()

    simplified = regexp_replace(
        regexp_replace(text, STRING, '""'), "([0-9]{2})[0-9]++", "$1"
    )
    return text.rlike(rf'\A(?:[^"]++|{STRING})*+\z') & _bind_once(
        simplified, is_parseable
    )


def _content(value: Column) -> Column:
    """Decode a JSON string, convert JSON null to null, and return other values as raw text."""
    decoded = from_json(
        concat(lit("["), value, lit("]")), "array<string>", {"maxStringLen": UNLIMITED}
    )
    return when(value.startswith('"'), decoded[0]).when(value != "null", value)


def _reduce_elements(
    text: Column,
    start: Column,
    reducer: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Reduce the top-level elements in one pass with ``reducer(acc, element, delimiter, end_byte_offset)``."""

    def reduce_tokens(text_bytes: Column) -> Column:
        def consume_token(state: Column, token: Column) -> Column:
            depth = state["depth"]
            begin = state["begin"]
            end = state["end"]
            result = state["result"]
            is_element_end = (depth == 1) & token.isin(",", "}", "]")
            element = btrim(
                substring(text_bytes, begin + 1, end - begin).cast("string"),
                lit(WHITESPACE_CHARS),
            )
            next_result = _bind_once(
                element, lambda element: reducer(result, element, token, end)
            )
            return struct(
                (
                    depth
                    + token.isin("{", "[").cast("int")
                    - token.isin("}", "]").cast("int")
                ).alias("depth"),
                when(is_element_end | (depth == 0), end + octet_length(token))
                .otherwise(begin)
                .alias("begin"),
                (end + octet_length(token)).alias("end"),
                when(is_element_end, next_result).otherwise(result).alias("result"),
            )

        initial_state = struct(
            *[lit(0).alias(name) for name in ("depth", "begin", "end")],
            start.alias("result"),
        )
        return aggregate(
            regexp_extract_all(text, lit(NEXT_TOKEN), 0), initial_state, consume_token
        )["result"]

    return _bind_once(text.cast("binary"), reduce_tokens)


def _bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return transform(array(value), expression)[0]
