"""Override derived feed fields with the product metafields that a shop maps to them."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.lists import first_where, deduplicate_by_key
from shelfcast.functions.rules import look_up
from shelfcast.functions.text import truncate_text, empty_as_null, trim
from shelfcast.operators.fields import Layers


def with_override_rules(settings: DataFrame) -> DataFrame:
    """Add ``override_rules``: the source metafield and length limit for each mapped text field."""
    return settings.withColumn("override_rules", _override_rules())


def list_overrides(listings: DataFrame) -> DataFrame:
    """Return one row per listing and overridden field. A null ``value`` clears the field."""
    exploded = listings.select("fetch_seq", "shop_id", F.inline(_matched_overrides()))
    return exploded.select(
        "fetch_seq", "feed_field", "shop_id", empty_as_null("value").alias("value")
    )


@cache
def overrides() -> Layers:
    """Apply overrides after all other field groups. Columns derived from an overridden field are not recomputed."""

    def apply_override(field: str) -> Column:
        value = empty_as_null(F.try_element_at("overrides", F.lit(field)))
        return F.when(F.map_contains_key("overrides", field), value).otherwise(
            F.col(field)
        )

    return [
        {"found_overrides": _matched_overrides()},
        {
            "overrides": F.when(
                F.array_size("found_overrides") > 0,
                F.map_from_entries("found_overrides"),
            )
        },
        # These two fields can only be populated from metafields.
        dict.fromkeys(["review_count", "star_rating"], F.lit(None).cast("string")),
        {field: apply_override(field) for field in spec.TEXT_FIELDS},
    ]


@cache
def _override_rules() -> Column:
    # The last entry per field takes precedence, even if it is then dropped because its source is not namespace.key.
    text_entries = F.filter(
        "metafields", lambda entry: entry["feed_field"].isin(*spec.TEXT_FIELDS)
    )
    deduplicated_entries = deduplicate_by_key(text_entries, "feed_field")

    def build_rule(entry: Column) -> Column:
        source_parts = F.split(entry["source"], r"\.", 2)
        return F.struct(
            entry["feed_field"].alias("feed_field"),
            F.get(source_parts, 0).alias("namespace"),
            F.get(source_parts, 1).alias("key"),
            look_up(entry["feed_field"], spec.LENGTH_LIMITS).alias("limit"),
        )

    return F.transform(
        F.filter(deduplicated_entries, lambda entry: entry["source"].contains(".")),
        build_rule,
    )


@cache
def _matched_overrides() -> Column:
    def resolve(rule: Column) -> Column:
        metafield = first_where(
            "product.metafields",
            lambda x: (x["namespace"] == rule["namespace"]) & (x["key"] == rule["key"]),
        )
        return F.struct(rule.alias("rule"), metafield["value"].alias("value"))

    def normalize(resolved: Column) -> Column:
        value = truncate_text(trim(resolved["value"]), resolved["rule"]["limit"])
        return F.struct(
            resolved["rule"]["feed_field"].alias("feed_field"), value.alias("value")
        )

    return F.transform(
        F.filter(
            F.transform("shop.override_rules", resolve), lambda x: x["value"] != ""
        ),
        normalize,
    )
