"""Global id parsing and barcode validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import SPACE, ColumnOrName, matches

# Lengths of the four GS1 barcode formats.
GTIN_LENGTHS = (8, 12, 13, 14)

_ID_NUMBER = r"(?:/|\A(?=[0-9]+\z))([0-9]++)(?:[?#]|\z)"
_GTIN_SHAPE = "|".join(f"[0-9]{{{length}}}" for length in GTIN_LENGTHS)
_ALTERNATE_NIBBLE_MASK = 0x0F0F0F0F0F0F0F


def id_number(global_id: ColumnOrName) -> Column:
    """``45`` from ``gid://shop/ProductVariant/45?rev=7`` or from ``45``, as text; null if there is no number."""
    return F.get(F.regexp_extract_all(global_id, F.lit(_ID_NUMBER), 1), 0)


def strip_barcode(barcode: ColumnOrName) -> Column:
    """Remove manually entered whitespace and hyphens from a barcode."""
    return F.regexp_replace(barcode, rf"[\-{SPACE}]", "")


def is_gtin(code: ColumnOrName) -> Column:
    """Return true for 8, 12, 13 or 14 digits with a valid GS1 check digit; false for null."""
    # Parsing as hexadecimal puts each digit in its own nibble. Masking leaves one digit per byte,
    # and taking the result modulo 255 sums the bytes, so the checksum needs no loop.
    packed = F.conv(code, 16, 10).cast("bigint")
    weight_1_sum = packed.bitwiseAND(_ALTERNATE_NIBBLE_MASK) % 255
    weight_3_sum = F.shiftright(packed, 4).bitwiseAND(_ALTERNATE_NIBBLE_MASK) % 255
    return F.when(
        matches(code, _GTIN_SHAPE), (weight_1_sum + weight_3_sum * 3) % 10 == 0
    ).otherwise(False)


def gtin14(code: ColumnOrName) -> Column:
    """Zero-pad a GTIN to 14 digits so that its shorter formats compare equal; null if invalid."""
    return F.when(is_gtin(code), F.lpad(code, 14, "0"))
