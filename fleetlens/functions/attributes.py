"""Strict parsing of the JSON attributes that trackers attach to their events.

``get_json_object`` is too lenient for alarms: it accepts single quotes and trailing garbage, and
skips a null in favour of a later value of the same key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.clock import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def parse_json_object(text: Column | str) -> Column:
    """Parse a well-formed JSON object's top-level fields into a map of strings; return null for any other input.

    Looking up a duplicate key returns its first value.
    """
    # Spark ignores anything after the first JSON value, so wrap the input in an array with a sentinel, which is the
    # second and last element only if the input is exactly one value. Using the input's hash prevents spoofing it.
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    valid = F.filter(
        F.array(parsed),
        lambda values: (F.size(values) == 2) & (F.get(values, 1)["seal"] == sentinel),
    )
    return F.get(F.get(valid, 0), 0)


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is a well-formed JSON object. Most events contain ``{}``, which needs no parsing."""
    return (as_column(text) == "{}") | parse_json_object(text).isNotNull()


def extract_alarm_type(text: Column | str, alarm_types: Sequence[str]) -> Column:
    """Return the value of the top-level key ``alarm`` if it is in ``alarm_types``, otherwise null.

    Parsing costs ten times as much as reading the text, so it is skipped for the common alarm-only
    payload, and for text that contains neither a requested type nor an escape that could encode one.
    """
    text = as_column(text)
    exact_matches = [
        F.when(text == f'{{"alarm":"{name}"}}', name) for name in alarm_types
    ]
    may_match = reduce(
        or_, (text.contains(substring) for substring in (*alarm_types, "\\"))
    )
    parsed = F.get(
        F.array_intersect(
            F.array(parse_json_object(text)["alarm"]), F.lit(list(alarm_types))
        ),
        0,
    )
    return F.coalesce(*exact_matches, F.when(may_match, parsed))


def infer_json_field_types(text: Column | str) -> Column:
    """Return an array of (``key``, ``kind``) per distinct top-level key, or null if the text is not a JSON object."""
    # All values are parsed as strings, so prefix string literals with a marker to distinguish "12" from 12.
    marked_fields = parse_json_object(
        F.regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"')
    )

    def describe_fields(fields: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(fields)),
            lambda key: F.struct(
                F.substr(key, F.lit(2)).alias("key"),
                _infer_json_type(fields[key]).alias("kind"),
            ),
        )

    return F.when(as_column(text) == "{}", F.array()).otherwise(
        F.transform(F.array(marked_fields), describe_fields)[0]
    )


def _infer_json_type(marked_value: Column) -> Column:
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
