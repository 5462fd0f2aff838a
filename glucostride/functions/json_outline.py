"""Shallow parser for strict JSON of any size or depth, for the rare inputs Spark can't parse."""

import json
import re
from typing import NamedTuple

from glucostride.functions.measures import WHITE_SPACE

# JSON grammar for string and number literals.
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Spark's parser length limits for numbers, field names and strings. Its maximum nesting depth
# equals the number length limit.
MAX_NUMBER_CHARS = 1_000
MAX_NAME_CHARS = 50_000
MAX_STRING_CHARS = 20_000_000

_TOKEN_PATTERN = re.compile(
    rf"[{WHITE_SPACE}]*+({STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])"
)
_VALUE_START_CHARS = '{["-0123456789tfn'
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


class JsonNode(NamedTuple):
    """The raw text of a JSON value and of its direct members. Array elements have no name."""

    text: str
    members: list[tuple[str | None, str]]


class ReducedJson(NamedTuple):
    """JSON that Spark can parse, plus the oversized fields extracted from it, keyed by name."""

    text: str
    long_names: dict[str, str]
    long_strings: dict[str, str]


def parse_concatenated_values(text: str) -> list[JsonNode]:
    """Parse concatenated JSON values. Return an empty list if any part of the input is invalid."""
    values, members, stack = [], [], []
    expected_chars = _VALUE_START_CHARS
    expects_name = False
    name = None
    position, end = 0, len(text.rstrip(WHITE_SPACE))
    while position < end:
        token = _TOKEN_PATTERN.match(text, position)
        if token is None or text[token.start(1)] not in expected_chars:
            return []
        start, position = token.span(1)
        first_char = text[start]
        if first_char in _CLOSING_BRACKETS:
            stack.append(start)
            expects_name = first_char == "{"
            expected_chars = (
                '"' if expects_name else _VALUE_START_CHARS
            ) + _CLOSING_BRACKETS[first_char]
        elif first_char in ":,":
            expects_name = first_char == "," and text[stack[-1]] == "{"
            expected_chars = '"' if expects_name else _VALUE_START_CHARS
        elif first_char == '"' and expects_name:
            name = token[1] if len(stack) == 1 else name
            expected_chars = ":"
        else:
            start = stack.pop() if first_char in "}]" else start
            if len(stack) == 1:
                members.append((name, text[start:position]))
            elif not stack:
                values.append(JsonNode(text[start:position], members))
                members, name = [], None
            expects_name = False
            expected_chars = (
                f",{_CLOSING_BRACKETS[text[stack[-1]]]}"
                if stack
                else _VALUE_START_CHARS
            )
    return [] if stack else values


def reduced(text: str) -> ReducedJson | None:
    """Reduce a document to its top level, or return None unless it is exactly one JSON value.

    Nested objects and arrays are emptied. For duplicate field names, the last value is kept.
    """
    values = parse_concatenated_values(text)
    if len(values) != 1:
        return None
    if not values[0].text.startswith("{"):
        return ReducedJson(_placeholder_for(values[0].text), {}, {})
    members, long_names, long_strings = [], {}, {}
    for name, value in {
        decoded(name): value for name, value in values[0].members
    }.items():
        if len(name.encode()) >= MAX_NAME_CHARS:
            long_names[name] = _placeholder_for(value)
        else:
            members.append(f"{json.dumps(name)}:{_placeholder_for(value)}")
        if value.startswith('"') and _placeholder_for(value) != value:
            long_strings[name] = decoded(value)
    return ReducedJson(f"{{{','.join(members)}}}", long_names, long_strings)


def decoded(string: str) -> str:
    """Decode a JSON string literal. As in Spark, an unpaired surrogate becomes '?'."""
    return json.loads(string).encode(errors="replace").decode()


def _placeholder_for(value: str) -> str:
    """Return a short value of the same JSON type. Numbers keep their value as a double."""
    if value[0] in _CLOSING_BRACKETS:
        return value[0] + _CLOSING_BRACKETS[value[0]]
    if len(value) < MAX_NUMBER_CHARS:
        return value
    return '""' if value[0] == '"' else f"{float(value):.17e}".replace("inf", "1e999")
