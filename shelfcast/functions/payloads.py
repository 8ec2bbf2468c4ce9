"""Expressions for parsing the JSON payload of a scoring request.

Spark's JSON parser returns the same string for ``300.5`` and ``"300.5"``, but only the first is a
number. To distinguish them, every string in the payload, including field names, is prefixed with
a marker (a space) before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    when,
)

_STRING_MARKER = " "
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Shorter payloads cannot hit the parser's limits on nesting depth or field name length.
OVERSIZED_CHARS = 1000
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_PREFIX_PATTERN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+("?)'
)
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def add_key_marker(name: str) -> str:
    """Prefix a field name with the string marker, to match the keys of `payload_fields`."""
    return _STRING_MARKER + name


def strip_key_marker(key: Column) -> Column:
    """Strip the string marker from a `payload_fields` key to recover the field name."""
    return substr(key, lit(2))


def _add_string_markers(payload: Column) -> Column:
    # Without escapes every quote opens or closes a string, and a space after either is harmless.
    return when(
        payload.contains("\\"),
        regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'),
    ).otherwise(replace(payload, lit('"'), lit(f'"{_STRING_MARKER}')))


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap a payload in a JSON array, followed by a sentinel object, to detect trailing content.

    The parser ignores anything after the first value. No payload can supply the sentinel's key, so
    parsing it as the second element proves that there was no trailing content.
    """
    return concat(lit("["), text, lit(',{"end":""}]'))


def parse_payload(payload: Column) -> Column:
    """Parse a JSON payload. Use `payload_fields` to extract the fields from the result."""
    wrapped = _wrap_with_sentinel(_add_string_markers(payload))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def payload_fields(parsed: Column, payload: Column) -> Column:
    """Return ``keys`` and ``values`` in order, or null unless the payload is exactly one object.

    Duplicate keys are preserved.
    """
    fields = get(parsed, 0)
    is_complete = (size(parsed) == 2) & map_contains_key(get(parsed, 1), "end")
    return when(
        is_complete & fields.isNotNull(),
        _build_fields_struct(map_keys(fields), map_values(fields)),
    ).when(length(payload) > OVERSIZED_CHARS, parse_oversized_payload(payload))


def _build_fields_struct(keys: Column, values: Column) -> Column:
    return struct(keys.alias("keys"), values.alias("values"))


def parse_oversized_payload(payload: Column) -> Column:
    """Slower fallback for `payload_fields` with no limit on field name length or nesting depth.

    First validates the syntax with strings emptied and values skipped. Then parses only the top
    level, as an array in which field names are ordinary strings and nested values are null.
    """
    skeleton = _wrap_with_sentinel(
        regexp_replace(payload, _VALID_STRING_PREFIX_PATTERN, '"$1')
    )
    unlimited_depth_options = {
        **_STRICT_JSON_OPTIONS,
        "maxNestingDepth": str(2**31 - 1),
    }
    validated = to_json(
        from_json(skeleton, "array<struct<end:string>>", unlimited_depth_options)
    )

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        fragment = (
            when(depth_delta == 0, token).when(depth_delta == 1, "null").otherwise("")
        )
        text = when(acc["depth"] == 1, concat(acc["text"], fragment)).otherwise(
            acc["text"]
        )
        return struct((acc["depth"] + depth_delta).alias("depth"), text.alias("text"))

    def parse_top_level(acc: Column) -> Column:
        array_body = regexp_replace(
            acc["text"],
            rf"({_STRING_LITERAL_PATTERN})\s*+:(\s*+(?:{_STRING_LITERAL_PATTERN})?)",
            "$1,$2",
        )
        items = from_json(
            concat(lit("["), array_body, lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        keys = F.filter(items, lambda _, index: index % 2 == 0)
        return _build_fields_struct(
            keys, F.filter(items, lambda _, index: index % 2 == 1)
        )

    token_pattern = rf'[\[\]{{}}]|(?:{_STRING_LITERAL_PATTERN}|[^\[\]{{}}"]++)++'
    tokens = regexp_extract_all(_add_string_markers(payload), lit(token_pattern), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return when(
        validated == '[{},{"end":""}]',
        aggregate(tokens, initial_state, consume_token, parse_top_level),
    )


def get_last_field_value(fields: Column, key: Column) -> Column:
    """Return the payload's last value for a key, or null if the key is missing."""
    position_from_end = array_position(reverse(fields["keys"]), key).cast("int")
    return get(fields["values"], size(fields["keys"]) - position_from_end)


def parse_number(value: Column, decimals_allowed: Column) -> Column:
    """Parse a payload value as a double, or return null if it is invalid.

    Integers are always accepted, quoted or not. Other numbers are accepted only if they are
    unquoted and ``decimals_allowed`` is true.
    """
    is_parseable = (decimals_allowed & ~value.startswith(_STRING_MARKER)) | value.rlike(
        _INTEGER_PATTERN
    )
    # The parser returns a number that overflows a double as "Infinity", quotes included.
    return when(is_parseable, replace(value, lit('"')).try_cast("double"))
