"""Strict JSON expressions for message payloads.

``from_json`` is permissive enough to let malformed messages into the stores. It ignores trailing content after
the first value, so each payload is wrapped in an envelope whose closing field is only parsed if there is no such
content. It also skips fields with type or syntax errors, and allowing unquoted NaN allows infinities too.
The few payloads that may be affected, or that could have closed the envelope themselves, must also pass
``is_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadtick.functions.measures import finite_or_null
from roadtick.model import MEASURES, TEXT_FIELDS

WIRE_SCHEMA = ", ".join(
    [f"{name} string" for name in TEXT_FIELDS] + [f"{name} double" for name in MEASURES]
)

_JSON_OPTIONS_SQL = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'suspect')"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for a number that the parser may have normalized, and for a numeric or NaN field value in raw JSON.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"(?:NaN|-?Infinity)")\z'
_NUMBER_VALUE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+[-\dN]))*+:\s*+)([-+.\deE]++|NaN)'
)


def to_payload(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object, including null values."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def is_json(payload: str) -> Column:
    """Return whether a payload is exactly one UTF-8 JSON value of any type. Unquoted NaN counts as a number.

    The payload is parsed in a two-element array. Its hash follows as a sentinel, since it can't contain its own hash.
    """
    text = col(payload).cast("string")
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(
        lit("["), replace(text, lit("NaN"), lit("[]")), lit(","), sentinel, lit("]")
    )
    trailing_elements = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return coalesce(
        is_valid_utf8(text) & (trailing_elements == array(sentinel)), lit(False)
    )


def parse_envelope(payload: str, schema: str) -> Column:
    """Parse a UTF-8 payload with ``schema`` into an envelope for ``extract_object`` and ``extract_number_field``."""
    text = f"string({payload})"
    wrapped = f"""if(is_valid_utf8({text}), concat('{{"body":[', {text}, '],"closed":true}}'), null)"""
    return expr(
        f"from_json({wrapped}, 'body array<{schema}>, closed boolean, suspect string', {_JSON_OPTIONS_SQL})"
    )


def extract_object(envelope: str, payload: str) -> Column:
    """Return the parsed object, or null unless the payload is exactly one well-formed JSON object."""
    token_checks = [
        f"contains(string({payload}), '{token}')" for token in ("]", "INF", "Infinity")
    ]
    needs_validation = expr(
        " OR ".join([f"{envelope}.suspect IS NOT NULL", *token_checks])
    )
    is_single_value = expr(f"{envelope}.closed AND size({envelope}.body) = 1")
    return when(
        is_single_value & (~needs_validation | is_json(payload)),
        col(f"{envelope}.body")[0],
    )


def extract_text_field(body: str, key: str, payload: str) -> Column:
    """Extract a text field from a parsed payload. Numbers keep their original text, so ``1.50`` and ``1.5`` differ."""
    quoted = regexp_replace(
        col(payload).cast("string"), _NUMBER_VALUE_PATTERN, '$1"$2"'
    )
    parsed = col(body)[key]
    return when(
        parsed.rlike(_NORMALIZED_NUMBER_PATTERN),
        from_json(quoted, f"{key} string")[key],
    ).otherwise(parsed)


def extract_number_field(envelope: str, key: str) -> Column:
    """Return the last value of ``key`` if it is a finite JSON number, otherwise null."""
    number = f"get({envelope}.body, 0).{key}"
    # The parser may have skipped a later value for this key. A variant accepts any value and preserves its JSON type.
    may_be_stale = expr(f"{envelope}.suspect IS NOT NULL AND {number} IS NOT NULL")
    variant = f"get(from_json({envelope}.suspect, 'body array<struct<{key} variant>>').body, 0).{key}"
    return when(
        may_be_stale, finite_or_null(f"try_cast(to_json({variant}) AS double)")
    ).otherwise(finite_or_null(number))


def last_value_per_key(map_col: str) -> Column:
    """Deduplicate the keys of a parsed JSON map, keeping the last value of each."""
    keys = f"map_keys({map_col})"
    return expr(f"""
        if(size(array_distinct({keys})) = size({map_col}), {map_col},
           map_from_entries(filter(map_entries({map_col}),
               (entry, i) -> NOT array_contains(slice({keys}, i + 2, size({map_col})), entry.key))))
    """)
