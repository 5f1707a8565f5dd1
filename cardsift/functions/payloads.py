"""Strict parsing of JSON scoring request payloads.

On its own, ``from_json`` ignores trailing content, reformats numbers and returns nested values as
strings, so payloads are preprocessed before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cardsift.schema import UNLABELED_FIELDS, text_schema

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR_PREFIX_PATTERN = (
    rf'(?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?!\s*+["0-9-]))*+:\s*+'
)
_NEXT_SCALAR_MEMBER_PATTERN = (
    rf'\G({_SCALAR_PREFIX_PATTERN})(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN}))'
)
_SCALAR_MARKER = "="

_REQUEST_WITH_SENTINEL_SCHEMA = ArrayType(text_schema(*UNLABELED_FIELDS, "seal"))
# Match standard JSON: disable parser extensions and lift the depth and length limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def parse_request(payload: Column) -> Column:
    """Parse a payload into a struct, or return null unless it is exactly one JSON object.

    String and number values are rewritten as marker-prefixed strings for ``get_member_text``. The
    payload is then wrapped in an array, followed by a sentinel object containing its hash. The
    sentinel is parsed as the second element only if the payload is one complete value with no
    trailing content.
    """
    marked_payload = regexp_replace(
        payload, _NEXT_SCALAR_MEMBER_PATTERN, f'$1"{_SCALAR_MARKER}$2$3"'
    )
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), marked_payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, _REQUEST_WITH_SENTINEL_SCHEMA, _STRICT_JSON_OPTIONS)
    return when(
        (array_size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel), get(parsed, 0)
    )


def get_member_text(request: Column, name: str) -> Column:
    """Return a JSON member's string value or original number literal; null for other types."""
    member = request[name]
    return when(member.startswith(_SCALAR_MARKER), substr(member, lit(2)))
