"""String trimming, truncation and emptiness checks. Lengths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only strips U+0020.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
# The same characters, for use inside a regex character class.
SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire text matches. Unlike ``^...$``, this doesn't allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    # Avoid nullif: it adds a projection that prevents nested column pruning.
    text = as_column(text)
    return F.when(text != "", text)


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return F.coalesce(*map(empty_as_null, texts))


def null_as_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_as_null(trim(text))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase the text to normalize manually entered names for comparison."""
    return F.lower(trim(text))


def is_empty(text: ColumnOrName) -> Column:
    """Return true if the text is null or ``''``."""
    return null_as_empty(text) == ""


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return is_empty(trim(text))


def exceeds_length(text: ColumnOrName, max_length: int | Column) -> Column:
    """Return true if the text has more than ``max_length`` code points."""
    # Check the byte length first: it needs no scan and short-circuits nearly every case.
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def truncate_text(text: ColumnOrName, max_length: int | Column) -> Column:
    """Truncate text longer than ``max_length``, ending it with an ellipsis. A null limit disables truncation."""
    prefix = F.rtrim(F.left(text, F.lit(max_length - 1)), F.lit(WHITE_SPACE))
    return F.when(
        exceeds_length(text, max_length), F.concat(prefix, F.lit("…"))
    ).otherwise(as_column(text))
