"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NON_NUMBER_PATTERN = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
# Two Unicode noncharacters, which are reserved for application-internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse `text`, returning null unless the entire string is exactly one JSON document matching `schema`.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text is wrapped in an
    envelope whose last field, a checksum, is only reached if the document spans the entire string.

    The result is a single-row generator, so use it only once per `select`. Unlike a regular expression, it is not
    inlined into downstream filters, so each string is parsed only once.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"inside":['),
        text,
        F.lit('],"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"inside array<{schema}>, checksum bigint, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(record: Column) -> Column:
        is_valid = (
            record["broken"].isNull()
            & (record["checksum"] == checksum)
            & (F.size(record["inside"]) == 1)
        )
        return F.when(is_valid, F.get(record["inside"], 0))

    return F.explode(F.transform(F.array(parsed), extract_document))


def quote_json_numbers(text: Column) -> Column:
    """Quote each JSON number as a sentinel-prefixed string so that Spark does not reformat or round it."""
    return F.regexp_replace(
        text,
        rf"\G({_NON_NUMBER_PATTERN})({_NUMBER_PATTERN})(?!\s*:)",
        f'$1"{_NUMBER_SENTINEL}$2"',
    )


def with_numbers_restored(member: Column) -> Column:
    """Restore the original number literals in a field extracted from the output of `quote_json_numbers`."""
    return F.regexp_replace(
        member, f'"{_NUMBER_SENTINEL}([^"]*)"|^{_NUMBER_SENTINEL}', "$1"
    )


def variant_to_string(member: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def variant_to_string_array(member: Column) -> Column:
    """Return the variant's elements if it is a (possibly empty) JSON array of only strings, otherwise null."""
    strings = member.try_cast("array<string>")
    is_string_array = F.schema_of_variant(member).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(
        is_string_array & F.forall(strings, lambda element: element.isNotNull()),
        strings,
    )
