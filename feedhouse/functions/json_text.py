"""Strict JSON validation for cases where ``from_json`` alone is too lenient."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    floor,
    from_json,
    get,
    lit,
    to_json,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object; false for null.

    ``from_json`` stops after the first value, so it accepts trailing text. Wrapping the input in
    an array with its own hash as a trailing sentinel forces the parser to consume all of it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    second_element = get(from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 1)
    return (
        text.isNotNull()
        & text.rlike(r"\A[ \t\r\n]*\{")
        & second_element.eqNullSafe(sentinel)
    )


def variant_to_bigint(variant: Column) -> Column:
    """Cast a variant holding a whole number or a digit string to bigint; otherwise return null."""
    text = to_json(variant)
    number = when(text.rlike(r"\A-?\d"), text).try_cast("decimal(38,18)")
    digits = when(text.rlike(r'\A"\d+"\z'), btrim(text, lit('"')))
    return coalesce(
        when(number == floor(number), number).try_cast("bigint"),
        digits.try_cast("bigint"),
    )
