"""Parse and format exact amounts, money strings and measurements. Prices never pass through floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName, as_column, matches, trim

AMOUNT_DIGITS = 18
AMOUNT_TYPE = f"decimal({2 * AMOUNT_DIGITS}, {AMOUNT_DIGITS})"

_PLAIN_AMOUNT_PATTERN = rf"[0-9]{{1,{AMOUNT_DIGITS}}}(?:\.[0-9]{{0,{AMOUNT_DIGITS}}})?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_MONEY_PATTERN = r"[0-9]+\.[0-9]{2} [A-Z]{3}"


def parse_amount(raw: ColumnOrName) -> Column:
    """Parse a string such as ``12.5`` or ``1250e-2`` into an exact decimal.

    Returns null for invalid input and for values that need more than 18 digits on either side of the decimal point.
    """
    text = trim(raw)
    digits = F.regexp_replace(text, "[eE].*|[^0-9]", "")
    significant_digits = F.length(F.rtrim(digits, F.lit("0")))
    integer_digits = F.length(F.regexp_extract(text, "^[+-]?([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    scale = significant_digits - integer_digits - exponent
    exact_text = F.when(significant_digits == 0, "0").when(
        F.abs(scale) <= AMOUNT_DIGITS, text
    )
    valid_text = F.when(matches(raw, _PLAIN_AMOUNT_PATTERN), as_column(raw)).when(
        matches(text, _DECIMAL_PATTERN), exact_text
    )
    return valid_text.try_cast(AMOUNT_TYPE)


def format_money(amount: ColumnOrName, currency: ColumnOrName) -> Column:
    """Format an amount and currency like ``12.50 EUR``, rounding half up to two decimal places."""
    return F.concat(F.round(amount, 2).cast("string"), F.lit(" "), currency)


def is_money(text: ColumnOrName) -> Column:
    """Return true for strings formatted like ``12.50 EUR``; false for null."""
    return F.coalesce(matches(text, _MONEY_PATTERN), F.lit(False))


def money_amount(money: ColumnOrName) -> Column:
    """Extract the exact decimal amount from a money string."""
    return F.substring_index(money, " ", 1).try_cast("decimal(38, 2)")


def money_currency(money: ColumnOrName) -> Column:
    """Extract the currency code from a money string."""
    return F.substring_index(money, " ", -1)


def six_digit_text(value: Column) -> Column:
    """Format a positive, finite double like C's ``%g``: ``0.5``, ``120``, ``7.65432e+06``."""
    # Fast path: values that Spark prints with at most six digits need no rounding and skip the slow formatter.
    text = F.when(value.between(1e-3, 1e5), value.cast("string"))
    short_text = F.get(
        F.regexp_extract_all(text, F.lit(r"\A(?=.{3,7}\z)(.+?)(?:\.0*+\z|0*+\z)"), 1), 0
    )
    return F.coalesce(short_text, _format_rounded(value))


def _format_rounded(value: Column) -> Column:
    # The JVM formatter rounds half to even except for integers, so scale those down slightly to break the tie.
    is_integer_tie = (value == F.rint(value)) & matches(
        value.try_cast("bigint").cast("string"), "[0-9]{5}[02468]50*"
    )
    scientific = _format_with_pattern(
        value * F.when(is_integer_tie, 1 - 1e-9).otherwise(1.0), "0.#####E00"
    )
    rounded = scientific.cast("double")
    with_exponent = F.replace(
        F.replace(scientific, F.lit("E-"), F.lit("e-")), F.lit("E"), F.lit("e+")
    )
    return F.when(
        (rounded >= 1e-4) & (rounded < 1e6),
        _format_with_pattern(rounded, "0.#########"),
    ).otherwise(with_exponent)


def _format_with_pattern(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))
