"""Validate feed rows against the receiver's rules before delivery.

The checks work on any DataFrame with the feed fields, whether mapped here or produced by another tool.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast import spec
from shelfcast.functions.identifiers import is_gtin
from shelfcast.functions.lists import entry_count
from shelfcast.functions.numbers import (
    AMOUNT_TYPE,
    is_money,
    money_currency,
    parse_amount,
)
from shelfcast.functions.rules import first_match
from shelfcast.functions.text import (
    is_blank,
    is_empty,
    exceeds_length,
    matches,
    null_as_empty,
)
from shelfcast.functions.urls import is_bad_url
from shelfcast.schemas import TEXT, struct

PROBLEMS_TYPE = ArrayType(struct(rule=TEXT, field=TEXT))
MAX_RULES_IN_REASON = 3


class Check(NamedTuple):
    """A validation check on one field. ``broken_rule`` is the violated rule's name, or null if the row passes."""

    field: str
    broken_rule: Column


def make_check(rule: str, field: str, is_violated: Column) -> Check:
    """Create a check that reports a violation of ``rule`` on ``field`` where ``is_violated`` is true."""
    return Check(field, F.when(is_violated, rule))


def is_missing(field: str) -> Column:
    """Check whether a feed field is null, an empty string or an empty list. Whitespace counts as a value."""
    return entry_count(field) == 0 if field == "target_countries" else is_empty(field)


@cache
def value_checks() -> tuple[Check, ...]:
    """Return the checks for required fields, availability, dates and prices."""
    availability = null_as_empty("availability")
    no_date = is_empty("availability_date")
    has_date_format = matches("availability_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return (
        *(
            make_check("required", field, is_missing(field))
            for field in spec.REQUIRED_FIELDS
        ),
        make_check(
            "availability", "availability", ~availability.isin(*spec.AVAILABILITIES)
        ),
        make_check(
            "preorder_date",
            "availability_date",
            (availability == "pre_order") & no_date,
        ),
        make_check("date_format", "availability_date", ~no_date & ~has_date_format),
        make_check("price_format", "price", ~is_money("price")),
        Check("sale_price", F.when(~is_empty("sale_price"), _sale_price_rule())),
    )


@cache
def shape_checks() -> tuple[Check, ...]:
    """Return the checks for checkout dependencies, URLs, length limits, the GTIN and enumerated values."""
    checkout = F.col("is_eligible_checkout") == "true"
    bad_extra_image = F.exists(
        F.split("additional_image_urls", ","),
        lambda url: is_bad_url(url) & ~is_blank(url),
    )
    return (
        make_check(
            "checkout_search",
            "is_eligible_search",
            checkout & (null_as_empty("is_eligible_search") != "true"),
        ),
        *(
            make_check("checkout_policy", field, checkout & is_empty(field))
            for field in spec.CHECKOUT_POLICY_FIELDS
        ),
        *(make_check("url", field, is_bad_url(field)) for field in spec.URL_FIELDS),
        make_check("extra_image_url", "additional_image_urls", bad_extra_image),
        *(
            make_check("too_long", field, exceeds_length(field, limit))
            for field, limit in spec.LENGTH_LIMITS.items()
        ),
        make_check("gtin", "gtin", ~is_empty("gtin") & ~is_gtin("gtin")),
        make_check(
            "age_group", "age_group", ~F.col("age_group").isin("", *spec.AGE_GROUPS)
        ),
        make_check(
            "condition", "condition", ~F.col("condition").isin("", *spec.CONDITIONS)
        ),
    )


def with_problems(
    rows: DataFrame,
    checks: Sequence[Check],
    unknown_fields: bool = False,
    only: Column | bool = True,
) -> DataFrame:
    """Add ``problems``, an array with the ``(rule, field)`` of each failed check.

    The checks run on rows where ``only`` is true.
    If ``unknown_fields`` is set, each name in ``extra_fields`` is also reported.
    """
    pairs = F.arrays_zip("broken_rules", F.lit([check.field for check in checks])).cast(
        PROBLEMS_TYPE
    )
    # Higher-order array functions are interpreted, so skip them for valid rows, which are the majority.
    failed = F.when(
        F.concat_ws("", "broken_rules") != "",
        F.filter(pairs, lambda pair: pair["rule"].isNotNull()),
    )
    arrays = [failed, _unknown_field_problems()] if unknown_fields else [failed]
    checked = rows.withColumn(
        "broken_rules",
        F.when(F.lit(only), F.array(*(check.broken_rule for check in checks))),
    )
    return checked.withColumn(
        "problems", F.concat(*(F.coalesce(x, F.array()) for x in arrays))
    ).drop("broken_rules")


def list_problems(
    records: DataFrame, checks: Sequence[Check], unknown_fields: bool = False
) -> DataFrame:
    """Return one row per record and validation problem."""
    checked = with_problems(records, checks, unknown_fields)
    return checked.select("record_id", F.inline_outer("problems"), "shop_id").filter(
        "rule IS NOT NULL"
    )


def broken_rules(extra_checks: Sequence[Check] = ()) -> Column:
    """Return a row's violated rules in check order, joined by ``; ``, or an empty string if it is valid."""
    return F.concat_ws(
        "; ",
        *(
            check.broken_rule
            for check in (*value_checks(), *shape_checks(), *extra_checks)
        )
    )


def first_distinct_rules(rules_col: str) -> Column:
    """Return the first three distinct rules from a ``broken_rules`` column."""
    return F.array_join(
        F.slice(F.array_distinct(F.split(rules_col, "; ")), 1, MAX_RULES_IN_REASON),
        "; ",
    )


def _unknown_field_problems() -> Column:
    names = F.array_distinct(F.array_compact("extra_fields.name"))
    return F.transform(names, lambda name: F.struct(F.lit("unknown_field"), name)).cast(
        PROBLEMS_TYPE
    )


def _sale_price_rule() -> Column:
    # The list price is compared even if it is malformed, as long as it has two space-separated parts.
    has_two_parts = matches("price", "[^ ]* [^ ]*")
    list_amount = F.when(
        has_two_parts, parse_amount(F.substring_index("price", " ", 1))
    )
    list_currency = F.when(has_two_parts, money_currency("price")).otherwise("")
    sale_amount = F.substring_index("sale_price", " ", 1).try_cast(AMOUNT_TYPE)
    return first_match(
        {
            "sale_format": ~is_money("sale_price"),
            # A sale price that overflows AMOUNT_TYPE is treated as greater than any list amount.
            "sale_above_price": F.coalesce(
                sale_amount > list_amount, list_amount.isNotNull()
            ),
            "sale_currency": money_currency("sale_price") != list_currency,
            "sale_not_positive": sale_amount == 0,
        }
    )
