"""Strict parsing of JSON request bodies.

Fields are parsed as variants, which preserve their JSON type. This distinguishes ``7`` from ``"7"`` and a missing key
(SQL null) from an explicit ``null``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_substr,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_wrapped_json(text: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` of a JSON string. Use ``unwrap_json`` to extract the object from the result.

    Spark stops parsing after the first complete value and would accept ``{"id": 1} junk``. The text is therefore
    wrapped in an envelope that ends with its checksum: the parser reaches the checksum without an error
    only if the JSON is complete and has no trailing content.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    envelope = concat(
        lit('{"items":['),
        text,
        lit('],"seal":'),
        xxhash64(text).cast("string"),
        lit("}"),
    )
    return from_json(
        envelope,
        f"items array<struct<{fields}>>, seal bigint, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_json(envelope: Column, text: Column) -> Column:
    """Extract the variant struct from a ``parse_wrapped_json`` result; null unless ``text`` is a single JSON object."""
    is_valid = (
        envelope["corrupt"].isNull()
        & (envelope["seal"] == xxhash64(text))
        & (size(envelope["items"]) == 1)
    )
    return when(is_valid, get(envelope["items"], 0))


def is_missing(field: Column) -> Column:
    """Return true for a missing key or an explicit JSON null."""
    return field.isNull() | is_variant_null(field)


def json_string(field: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def json_text(field: Column, body: Column, key: str) -> Column:
    """Return a JSON string or integer as a string, since clients send ids as either type; otherwise null.

    ``field`` is the value of ``key`` in ``body``. Variants do not preserve the original representation of numbers
    wider than 64 bits, so these are reparsed as raw tokens.
    """
    variant_type = schema_of_variant(field)
    raw_token = from_json(body, f"`{key}` string")[key]
    big_integer = regexp_substr(raw_token, lit(r"\A-?[0-9]+\z"))
    string_value = when(variant_type.isin("STRING", "BIGINT"), field.try_cast("string"))
    return string_value.when(variant_type.rlike(r"\A(DECIMAL|DOUBLE)"), big_integer)


def json_number(field: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings and booleans."""
    return when(
        schema_of_variant(field).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        field.try_cast("double"),
    )
