"""Strict JSON parsing, and canonical JSON serialization for stable hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Control characters whose \u escape contains a hex letter, which Spark writes in uppercase.
_HEX_LETTER_ESCAPE_PATTERN = r"[\x0b\x0e\x0f\x1a-\x1f]"
_NO_ESCAPE_PATTERN = r'\A[^"\\\x00-\x1f]*+\z'


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one JSON object; false for null.

    ``from_json`` ignores trailing content, so the text is wrapped in an array and followed by a marker
    containing its hash. The marker parses as the second element only if exactly one value precedes it.
    """
    marker = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_marker":"'), marker, F.lit('"}]'))
    values = F.from_json(
        wrapped, "array<struct<_marker: string>>", _STRICT_JSON_OPTIONS
    )
    marker_matches = F.equal_null(F.slice(values, 2, 2)["_marker"], F.array(marker))
    return F.when(F.regexp_like(text, F.lit(r"\A\s*\{")), marker_matches).otherwise(
        False
    )


def parse_json_object(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one JSON object.

    Unknown keys are ignored; missing keys and values of the wrong type become null.
    """
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def json_string(text: ColumnOrName) -> Column:
    """Encode the text as a JSON string, escaping only quotes, backslashes and control characters."""
    escaped_chars = F.transform(
        F.split(text, ""),
        lambda char: F.when(char < " ", F.lower(_escape_json(char))).otherwise(
            _escape_json(char)
        ),
    )
    escaped_per_char = F.array_join(escaped_chars, "")
    escaped = F.when(
        F.regexp_like(text, F.lit(_HEX_LETTER_ESCAPE_PATTERN)), escaped_per_char
    ).otherwise(_escape_json(text))
    passthrough = F.get(F.regexp_extract_all(text, F.lit(_NO_ESCAPE_PATTERN), 0), 0)
    return F.when(
        F.isnotnull(text),
        F.concat(F.lit('"'), F.coalesce(passthrough, escaped), F.lit('"')),
    )


def _escape_json(text: ColumnOrName) -> Column:
    return F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\["(.*)"\]\z', 1)
