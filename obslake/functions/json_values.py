"""Strict JSON parsing and value extraction from the resulting VARIANT columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obslake.functions.json_limits import rewrite_rejected_json

OBJECT, ARRAY = "{", "["
_JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_NON_NUMBER_PATTERN = rf"(?s)\A(?!{_JSON_NUMBER_PATTERN}\z).*"

# Maps the first three letters of each inferred SQL type name to its JSON type.
_JSON_TYPES = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def parse_with_checksum(text: Column) -> Column:
    """Parse `text` as the first element of an array whose second element is its checksum.

    Spark's parser rejects duplicate keys and unquoted NaN but ignores trailing content after the first value.
    The checksum is the second element only if the text is exactly one value; see `has_valid_checksum`.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def has_valid_checksum(parsed: Column, text: Column) -> Column:
    """Check whether `parse_with_checksum(text)` found strict JSON with no duplicate keys. Never null."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON value with no duplicate keys. Never null."""
    # Replace text that Spark can parse with a minimal JSON placeholder to avoid parsing it twice.
    fallback_input = F.when(
        has_valid_checksum(parse_with_checksum(text), text), "0"
    ).otherwise(text)
    return rewrite_rejected_json(fallback_input).isNotNull()


def array_length(text: Column) -> Column:
    """Return the number of elements in a valid JSON array string."""
    length = F.json_array_length(text)
    return F.coalesce(
        length,
        F.json_array_length(rewrite_rejected_json(F.when(length.isNull(), text))),
    )


def has_shape(text: Column, shape: Column | str) -> Column:
    """Check whether the top-level type of valid JSON `text` matches `shape` (`OBJECT` or `ARRAY`)."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(shape)


def get_document_error(
    text: Column, shape: Column | str, readable: Column | None = None
) -> Column:
    """Return the error code `unreadable` or `wrong_shape`, or null for a valid document.

    Callers that have already parsed the text can pass `readable` to avoid parsing it again.
    """
    readable = is_valid_json(text) if readable is None else readable
    return F.when(~readable, "unreadable").when(~has_shape(text, shape), "wrong_shape")


def json_type(variant: Column) -> Column:
    """Return the JSON type of a VARIANT: number, string, boolean, null, object or array."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(variant), 1, 3))


def get_json_number(variant: Column, path: str) -> Column:
    """Extract the quoted or unquoted JSON number at `path`. Return null if missing or null, and NaN if non-numeric.

    A plain cast would also accept `true`, `" 1"` and `"1d"` as numbers.
    """
    text = F.try_variant_get(variant, path, "string")
    return F.regexp_replace(text, _NON_NUMBER_PATTERN, "NaN").cast("double")


def get_json_text(variant: Column, path: str) -> Column:
    """Extract the string, number or boolean at `path` as a string. Return null for anything else."""
    is_scalar = json_type(F.try_variant_get(variant, path, "variant")).isin(
        "string", "number", "boolean"
    )
    return F.when(is_scalar, F.try_variant_get(variant, path, "string"))
