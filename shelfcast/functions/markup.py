"""Convert HTML to plain text."""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.text import SPACE

_REPLACEMENTS = (
    # Replace line breaks and closing block tags first, so their ">" never closes an unmatched "<" in the text.
    (rf"(?i)<(?:br[{SPACE}]*/?|/(?:p|div|li|tr|h[1-6]))>", " "),
    ("<[^>]+>", " "),
    # Truncate numeric references: Python won't parse very long integers, and eight digits exceed any code point.
    ("&#0*([0-9]{1,8})[0-9]*", r"&#\1"),
)


def plain_text(markup: Column) -> Column:
    """Replace tags with spaces, decode HTML5 character references once, and collapse whitespace.

    Uses an Arrow UDF because Spark can't decode character references. Variants share their product's
    description, so each distinct value is converted only once per batch.
    """
    return F.arrow_udf(_strip_html_batch, StringType())(markup)


def _strip_html_batch(markup: pa.Array) -> pa.Array:
    encoded = markup.dictionary_encode()
    distinct_texts = encoded.dictionary
    for pattern, replacement in _REPLACEMENTS:
        distinct_texts = pc.replace_substring_regex(
            distinct_texts, pattern, replacement
        )
    decoded = [
        " ".join(html.unescape(text).split()) for text in distinct_texts.to_pylist()
    ]
    return pa.array(decoded, markup.type).take(encoded.indices)
