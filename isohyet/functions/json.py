"""Strict JSON parsing using Spark's variant type. Field names are case-sensitive and types are not coerced."""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    concat_ws,
    from_json,
    greatest,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    schema_of_variant,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per process to avoid collisions with document content.
_END_SENTINEL = secrets.token_hex(16)

# Match tokens in Spark's compact JSON (strings, numbers and the text between them), and numbers in scientific notation.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[-\d.E]*+|[^"\d-]++'
_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)(\d)\.(\d+)E(-?\d+)\z"


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a sentinel appended, and is accepted only if the second element is that sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            _get_variant(parsed, "$[0]"),
        )

    return when(text.rlike(r"\A\s*\{"), transform(array(wrapped), unwrap)[0])


def _get_variant(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def _variant_to_double(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def get_string(value: Column, path: str) -> Column:
    """Return the string at ``path``, or null for any other JSON type."""
    variant = _get_variant(value, path)
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def get_number(value: Column, path: str) -> Column:
    """Return the number at ``path``, or null for any other JSON type, including numeric strings."""
    return _variant_to_double(_get_variant(value, path))


def get_number_array(value: Column, path: str) -> Column:
    """Return the array at ``path`` as doubles, with null for non-numeric elements. Per-element checks are slow."""
    return transform(try_variant_get(value, path, "array<variant>"), _variant_to_double)


def parse_number_arrays(
    text: Column, parent_keys: Sequence[str], field_names: Sequence[str]
) -> Column:
    """Parse the given fields under ``parent_keys`` into a struct of double arrays, in one typed pass over valid JSON.

    Returns null if any field contains anything other than numbers and nulls; use ``get_number_array`` in that case.
    """
    schema_ddl = ", ".join(f"`{name}` array<double>" for name in field_names)
    for parent in reversed(parent_keys):
        schema_ddl = f"`{parent}` struct<{schema_ddl}>"
    options = {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "_mistyped",
    }

    def extract_fields(parsed: Column) -> Column:
        return when(parsed["_mistyped"].isNull(), reduce(getitem, parent_keys, parsed))

    return transform(
        array(from_json(text, f"{schema_ddl}, _mistyped string", options)),
        extract_fields,
    )[0]


def get_array_lengths(value: Column, path: str) -> Column:
    """Map each field of the object at ``path`` to its array length, or to null if the field is not an array."""
    # Cast the elements to empty structs to count them without converting their values.
    arrays_by_field = try_variant_get(value, path, "map<string,array<struct<>>>")
    return transform_values(arrays_by_field, lambda _, elements: array_size(elements))


def _normalise_number(token: Column) -> Column:
    """Rewrite a numeric token in plain decimal notation without trailing zeros. Other tokens are unchanged."""
    sign, digits, exponent = (
        regexp_replace(token, _SCIENTIFIC_NOTATION_PATTERN, group_ref)
        for group_ref in ("$1", "$2$3", "$4")
    )
    exponent = exponent.cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    expanded = concat(
        sign, overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, lit(0))
    )
    normalised = (
        when(token.rlike(_SCIENTIFIC_NOTATION_PATTERN), expanded)
        .when(token == "-0.0", "0")
        .otherwise(token)
    )
    return regexp_replace(normalised, r"\A(-?\d+)(?:\.0*|(\.\d*[1-9])0*)\z", "$1$2")


def get_canonical_object(value: Column, path: str) -> Column:
    """Return the object at ``path`` as compact JSON with sorted keys and normalised numbers; null for other types."""

    def normalise_numbers(text: Column) -> Column:
        # Spark serialises numbers that had an exponent as 100.0 or 2.5E-4, and those without one as 100 or 0.00025.
        normalised = concat_ws(
            "",
            transform(
                regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _normalise_number
            ),
        )
        return when(
            text.startswith("{"),
            when(text.rlike(r"\dE|\.0[,\]}]"), normalised).otherwise(text),
        )

    return transform(array(to_json(_get_variant(value, path))), normalise_numbers)[0]
