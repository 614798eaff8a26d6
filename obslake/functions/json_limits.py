"""Strict fallback parser for JSON that Spark rejects, to distinguish parser limits from syntax errors.

Spark rejects an entire document for one oversized key, string or number, or for excessive nesting. Valid
documents are rewritten so that only the offending part changes and all readings are preserved.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from obslake.session import distribute_package

# Just within the limits of Spark's JSON parser.
_MAX_DEPTH = 500
_MAX_NUMBER = 1000
_MAX_KEY = 50_000
_MAX_STRING = 20_000_000
_TRUNCATED_PREFIX_LENGTH = 1000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)|(?P<mark>[\[\]{}:,]|\Z))"
)


def rewrite_rejected_json(rejected_json: Column) -> Column:
    """Apply `rewrite_within_limits` to `rejected_json` using an Arrow UDF.

    Callers exclude documents that Spark can parse, so only malformed or oversized ones are sent to Python.
    """
    distribute_package(SparkSession.active())

    @F.arrow_udf("string")
    def second_json_reading(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                rewrite_within_limits(text) if text else None
                for text in texts.to_pylist()
            ],
            texts.type,
        )

    return second_json_reading(F.make_valid_utf8(rejected_json))


def rewrite_within_limits(text: str) -> str | None:
    """Rewrite JSON to fit the parser's limits. Return None unless it is one strict value with no duplicate keys.

    Oversized numbers are rounded to the nearest double. Oversized keys and strings become a prefix plus a digest,
    so distinct values stay distinct. Containers beyond the depth limit are emptied. No recursion is used.
    """
    output_tokens: list[str] = []
    # One entry per open container: the keys seen so far for an object, or None for an array.
    container_stack: list[set[str] | None] = []
    expected, position = {"value"}, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[match.lastgroup]
        kind = match.lastgroup
        position = match.end()
        role = (
            "key"
            if kind == "string" and "key" in expected
            else token if kind == "mark" else "value"
        )
        if ("value" if token in ("{", "[") else role) not in expected:
            return None
        if not token:
            return "".join(output_tokens)
        if token in ("}", "]"):
            container_stack.pop()
        if len(container_stack) <= _MAX_DEPTH:
            output_tokens.append(
                _truncate_token(token, _MAX_KEY if role == "key" else _MAX_STRING)
            )

        if role == "key":
            if (key := json.loads(token)) in container_stack[-1]:
                return None
            container_stack[-1].add(key)
            expected = {":"}
        elif token in ("{", "["):
            container_stack.append(set() if token == "{" else None)
            expected = {"key", "}"} if token == "{" else {"value", "]"}
        elif token in (":", ","):
            expected = (
                {"key"}
                if token == "," and container_stack[-1] is not None
                else {"value"}
            )
        else:
            expected = (
                {",", "]" if container_stack[-1] is None else "}"}
                if container_stack
                else {""}
            )
    return None


def _truncate_token(token: str, max_length: int) -> str:
    if not token.startswith('"'):
        return (
            repr(float(token)).replace("inf", "1e999")
            if len(token) > _MAX_NUMBER
            else token
        )
    if len(token) <= max_length or len(value := json.loads(token)) <= max_length:
        return token
    digest = hashlib.sha256(value.encode(errors="surrogatepass")).hexdigest()
    return json.dumps(f"{value[:_TRUNCATED_PREFIX_LENGTH]}...{digest}")
