"""Mask shop domains so that text doesn't identify the shop."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName, is_empty

MASK = "***"
_SHORT_NAME_LENGTH = 4


def masked_domain(domain: ColumnOrName) -> Column:
    """``ko***bu.shops.example`` for ``kolabu.shops.example``; null without a domain."""
    name = F.substring_index(domain, ".", 1)
    suffix = F.substr(domain, F.length(name) + 1)
    middle_masked = F.concat(
        F.left(name, F.lit(2)), F.lit(MASK), F.right(name, F.lit(2))
    )
    masked = F.when(F.length(name) > _SHORT_NAME_LENGTH, middle_masked).otherwise(
        F.concat(F.left(name, F.lit(1)), F.lit(MASK))
    )
    return F.when(
        ~is_empty(domain), F.concat_ws("", masked, F.nullif(suffix, F.lit(".")))
    )


def mask_domain_in(text: ColumnOrName, domain: ColumnOrName) -> Column:
    """Mask every occurrence of the domain in the text, ignoring ASCII case."""
    literal_pattern = F.concat(F.lit("(?i)"), _escape_regex(domain))
    return F.coalesce(
        F.regexp_replace(text, literal_pattern, _escape_regex(masked_domain(domain))),
        text,
    )


def _escape_regex(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
