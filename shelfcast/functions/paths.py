"""Build and parse paths in the per-shop partition layout ``shop_id=<id>/<file name>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName
from shelfcast.spec import OUTPUT_FORMATS

_UNSAFE_CHARS_PATTERN = r"[/\\:%\x00-\x1f]"


def shop_file_path(file_name: ColumnOrName) -> Column:
    """Build the relative path of a file in the shop's partition directory."""
    return F.concat(
        F.lit("shop_id="), F.col("shop_id").cast("string"), F.lit("/"), file_name
    )


def safe_file_name(name: Column) -> Column:
    """Percent-encode characters in a user-supplied name that could cause path traversal or hide the file.

    Readers rely on the file extension, so a name that is only an extension is kept intact and prefixed with ``%``.
    """

    def escape(character: Column, index: Column) -> Column:
        is_unsafe = character.rlike(_UNSAFE_CHARS_PATTERN) | (
            (index == 0) & character.isin("_", ".")
        )
        return F.when(is_unsafe, F.concat(F.lit("%"), F.hex(character))).otherwise(
            character
        )

    is_extension_only = F.array_contains(
        F.lit([f".{extension}" for extension in OUTPUT_FORMATS]), name
    )
    escaped = F.array_join(F.transform(F.split(name, ""), escape), "")
    return F.when(is_extension_only, F.concat(F.lit("%"), name)).otherwise(escaped)


def path_segment(from_end: int) -> Column:
    """Return a segment of the row's source file path, counting from the end; 1 is the file name."""
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -from_end), "/", 1
    )


def source_file_shop_id() -> Column:
    """Extract the shop id from the row's source file path; null if the file is not in a shop partition."""
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/shop_id=", -1), "/", 1
    ).try_cast("bigint")


def source_file_name() -> Column:
    """Return the row's source file name, reversing the encoding applied by ``safe_file_name``."""
    # Spark reports the path as a URI, which adds a second layer of percent-encoding.
    name = path_segment(1)
    return F.when(
        name.contains("%"),
        _percent_decode(F.regexp_replace(_percent_decode(name), r"^%\.", ".")),
    ).otherwise(name)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
