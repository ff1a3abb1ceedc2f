"""Strict parsers for string values in logs, messages and stores. Malformed input parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID = r"\A[0-9]+\z"
# Possessive quantifiers prevent the regex engine from recursing once per element on very long lists.
_ID_LIST = r"\A\[ *+(?:[0-9]++ *+(?:, *+[0-9]++ *+)*+)?\]\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def empty_id_array() -> Column:
    """Return an empty `array<bigint>` of ids."""
    return F.array().cast("array<bigint>")


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a bigint. Signs, whitespace or overflow yield null."""
    return F.when(text.rlike(_ID), text.try_cast("bigint"))


def parse_id_list(text: Column) -> Column:
    """Parse an id list such as `[1, 2]` or `[]`, preserving order and duplicates."""
    inner = F.btrim(text, F.lit("[] "))
    ids = F.split(inner, ",").try_cast("array<bigint>")
    # Ids that overflow bigint cast to null, and array_contains returns null if there are nulls and no match.
    no_overflow = F.array_contains(ids, -1).isNotNull()
    return F.when(
        text.rlike(_ID_LIST),
        F.when(inner == "", empty_id_array()).when(no_overflow, ids),
    )


def format_id_list(ids: Column) -> Column:
    """Format an id array as a string such as `[1, 2]`."""
    return F.concat(
        F.lit("["), F.array_join(ids.cast("array<string>"), ", "), F.lit("]")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format `yyyy-MM-dd HH:mm:ss`."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the given fields from a string containing exactly one well-formed JSON object.

    `from_json` ignores trailing content after the first value. To reject it, the input is wrapped in
    an array whose second and last element must be a sentinel holding the input's checksum.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end":'), checksum.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped, f"array<struct<{fields}, _end bigint>>", _STRICT_JSON
    )

    def extract_single_object(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_end"] == checksum),
            F.get(parsed, 0),
        )

    # Bind the array to a lambda argument so the JSON is parsed once rather than once per reference.
    return F.transform(F.array(elements), extract_single_object)[0]
