"""Apply defaults to manually maintained shop settings, validate them, and join them to each shop's rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.lists import clean_strings
from shelfcast.functions.numbers import parse_amount
from shelfcast.functions.rules import any_of, with_pushdown_barrier, first_match
from shelfcast.functions.text import (
    fold,
    is_blank,
    matches,
    null_as_empty,
    trim_to_null,
    trim,
)
from shelfcast.functions.urls import is_bad_url
from shelfcast.operators.skew import join_lookup

# Default values for settings that a shop omits.
DEFAULTS = {
    "is_eligible_search": True,
    "is_eligible_checkout": False,
    "is_ads_eligible": True,
    "accepts_returns": True,
    "return_deadline_in_days": 30,
    "target_countries": ["US"],
    "store_country": "US",
    "condition": "new",
    "min_price": "0",
    "oversell_availability": "backorder",
    "prefer_seo_description": True,
    "emit_additional_images": True,
    "max_additional_images": 10,
    "page_size": 100,
    "output_format": "jsonl.gz",
    "remote_filename": "products.jsonl.gz",
    "shard_count": 1,
    "min_rows": 1,
    "max_reject_ratio": 0.35,
    "delta_include_title": False,
    "skip_upload_when_unchanged": False,
}

MAX_PAGE_SIZE = 250
_METAFIELD_SOURCE_PATTERN = r"[A-Za-z0-9_-]{1,64}\.[A-Za-z0-9_.-]{1,64}"


def resolve_settings(configs: DataFrame) -> DataFrame:
    """Return one row per shop with defaults applied and values normalized.

    Resolves the shop's ``currency``, parses ``min_price`` as an amount, and cleans tags and countries.
    ``problem`` names the first failed validation check, or is null if the settings are valid.
    """
    normalized = configs.withColumns(_columns_with_defaults()).withColumns(
        _normalized_columns()
    )
    return normalized.withColumn("problem", with_pushdown_barrier(_first_problem()))


def filter_valid_settings(settings: DataFrame) -> DataFrame:
    """Keep only the shops whose settings passed validation."""
    return settings.filter("problem IS NULL")


def with_settings(
    df: DataFrame, settings: DataFrame, spread: str, how: str = "inner"
) -> DataFrame:
    """Join shop settings onto each row as the ``shop`` struct.

    ``spread`` names a column that distinguishes rows within a large shop, to mitigate join skew.
    """
    return join_lookup(
        df,
        settings.selectExpr("shop_id", "struct(*) AS shop"),
        ["shop_id"],
        spread,
        how,
    )


@cache
def _columns_with_defaults() -> dict[str, Column]:
    return {name: F.coalesce(name, F.lit(value)) for name, value in DEFAULTS.items()}


@cache
def _normalized_columns() -> dict[str, Column]:
    return {
        "currency": F.upper(
            F.coalesce(trim_to_null("currency_override"), "currency_code")
        ),
        "store_country": F.upper(trim("store_country")),
        "target_countries": clean_strings(
            "target_countries", lambda country: F.upper(trim(country))
        ),
        **{name: trim(name) for name in ("default_brand", "gender", "warning")},
        "exclude_tags": clean_strings("exclude_tags", fold),
        "min_price": parse_amount("min_price"),
        "metafields": F.array_compact("metafields"),
    }


@cache
def _first_problem() -> Column:
    lacks_checkout_prereqs = ~F.col("is_eligible_search") | any_of(
        map(is_blank, spec.CHECKOUT_POLICY_FIELDS)
    )
    has_valid_enums = (
        F.col("oversell_availability").isin(*spec.ORDERABLE_AVAILABILITIES)
        & F.col("condition").isin("", *spec.CONDITIONS)
        & null_as_empty("age_group").isin("", *spec.AGE_GROUPS)
    )
    in_range = (
        F.coalesce(F.col("min_price") >= 0, F.lit(False))
        & F.col("page_size").between(1, MAX_PAGE_SIZE)
        & F.col("shard_count").between(1, spec.MAX_SHARDS)
        & F.col("max_reject_ratio").between(0, 1)
    )
    countries = F.array_append("target_countries", F.col("store_country"))
    has_valid_countries = (F.array_size("target_countries") > 0) & F.forall(
        countries, _is_country
    )
    return first_match(
        {
            "missing": any_of(
                map(
                    is_blank,
                    ["shop_domain", "seller_name", "seller_url", "return_policy"],
                )
            ),
            "format": ~F.col("output_format").isin(*spec.OUTPUT_FORMATS),
            "filename": ~F.endswith(
                "remote_filename", F.concat(F.lit("."), "output_format")
            ),
            "checkout": F.col("is_eligible_checkout") & lacks_checkout_prereqs,
            "url": any_of(map(is_bad_url, spec.SELLER_URL_FIELDS)),
            "enum": ~has_valid_enums,
            "range": ~in_range,
            "country": ~has_valid_countries,
            "metafield": ~F.forall("metafields", _is_metafield_mapping),
            "currency": ~matches(null_as_empty("currency"), "[A-Z]{3}"),
        }
    )


def _is_country(code: Column) -> Column:
    return matches(code, "[A-Z]{2}")


def _is_metafield_mapping(entry: Column) -> Column:
    is_known_field = null_as_empty(entry["feed_field"]).isin(*spec.FEED_FIELDS)
    return is_known_field & matches(
        null_as_empty(entry["source"]), _METAFIELD_SOURCE_PATTERN
    )
