"""Map nested variants to flat feed rows and determine which variants are eligible for the feed."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import with_pushdown_barrier, first_match
from shelfcast.functions.text import fold, is_empty
from shelfcast.functions.urls import is_bad_url
from shelfcast.operators import fields
from shelfcast.operators.metafields import overrides, with_override_rules
from shelfcast.operators.settings import filter_valid_settings
from shelfcast.operators.skew import repartition_if_small
from shelfcast.spec import FEED_FIELDS


def is_active() -> Column:
    """Return true for variants whose product is active, i.e. neither draft nor archived."""
    return F.expr("upper(product.status) <=> 'ACTIVE'")


def find_skip_reasons(variants: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the first skip rule each variant matches, plus ``matched_tags`` if it was excluded by tag."""
    listings = fields.derive_columns(
        fields.as_listings(variants, settings), *_eligibility_groups()
    )
    matched_tags = F.sort_array(
        F.array_intersect("shop.exclude_tags", F.transform("tags", fold))
    )
    annotated = listings.withColumn(
        "matched_tags", F.when(F.col("skip_reason") == "excluded_tag", matched_tags)
    )
    return annotated.selectExpr(
        "fetch_seq", "shop_id", "skip_reason AS reason", "matched_tags"
    )


def map_listings(
    variants: DataFrame, settings: DataFrame, run_date: date, complete: bool = True
) -> DataFrame:
    """Derive ``skip_reason`` and all feed fields for every variant of the shops with valid settings.

    With ``complete=False``, the description and options are replaced by placeholders. This does not affect
    row validity, and lets jobs that only count rows skip reading and cleaning those columns.
    """
    return fields.derive_columns(
        fields.as_listings(
            repartition_if_small(variants, "fetch_seq"),
            with_override_rules(filter_valid_settings(settings)),
        ),
        *_eligibility_groups(),
        fields.description() if complete else fields.placeholder_fields(),
        fields.stock(run_date),
        fields.options(),
        fields.shipping(),
        fields.seller(),
        overrides(),
    )


def build_feed_rows(
    variants: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Build one feed row per eligible variant, without validation or deduplication."""
    mapped = map_listings(variants, settings, run_date).withColumn(
        "eligible", with_pushdown_barrier(F.isnull("skip_reason"))
    )
    return mapped.filter("eligible").select("fetch_seq", "shop_id", *FEED_FIELDS)


@cache
def _eligibility_groups() -> list[fields.Layers]:
    # The lambda also excludes this wide projection from whole-stage code generation, which would produce
    # a single method too large for the JVM to compile.
    has_excluded_tag = F.exists(
        "tags", lambda tag: F.array_contains("shop.exclude_tags", fold(tag))
    )
    rules = {
        "not_active": ~F.col("active"),
        "no_url": is_empty("store_url"),
        "bad_url": is_bad_url("store_url"),
        "excluded_tag": (F.array_size("shop.exclude_tags") > 0) & has_excluded_tag,
        "bad_price": F.isnull("price"),
        "below_min_price": F.expr("amount < shop.min_price"),
        "no_image": F.isnull("image_url"),
        "bad_image_url": is_bad_url("image_url"),
        "no_brand": F.isnull("brand"),
        "no_title": F.isnull("full_title"),
        "bad_id": F.isnull("variant_number"),
    }
    eligibility = [
        {"active": is_active(), "tags": F.col("product.tags")},
        {},
        {"skip_reason": first_match(rules)},
    ]
    return [
        fields.identifiers(),
        fields.prices(),
        fields.titles(),
        fields.images(),
        eligibility,
    ]
