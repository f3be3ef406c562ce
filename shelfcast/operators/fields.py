"""Column expressions that derive a variant's feed fields, organized into field groups.

Field groups operate on *listings*: variants joined with their shop's settings. Each group is a short list
of layers, and a layer may reference columns from earlier layers, so shared values are computed once per row.
``derive_columns`` merges the same layer of all groups into one projection, because Spark copies the whole
row for each projection. No shuffle is needed. Only first layers access the ``product`` struct, which lets
Spark prune the nested fields that the result does not use.
"""

from collections import ChainMap
from datetime import date
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.identifiers import id_number, is_gtin, strip_barcode
from shelfcast.functions.lists import clean_strings, deduplicate_by_key
from shelfcast.functions.markup import plain_text
from shelfcast.functions.numbers import format_money, parse_amount, six_digit_text
from shelfcast.functions.rules import first_match, look_up
from shelfcast.functions.text import (
    ColumnOrName,
    truncate_text,
    empty_as_null,
    first_non_empty,
    is_empty,
    null_as_empty,
    trim,
)
from shelfcast.functions.urls import is_bad_url, with_query_parameter
from shelfcast.operators.settings import with_settings
from shelfcast.sources.field_groups import fill_missing_groups

Layers = list[dict[str, Column]]

# The default variant title and option name that the shop service assigns to a product without options.
PLACEHOLDER_TITLE = "default title"
PLACEHOLDER_OPTION = "Title"


def as_listings(variants: DataFrame, settings: DataFrame) -> DataFrame:
    """Inner join variants with their shop's settings, added as the ``shop`` struct.

    The variant's ``title`` and ``price`` are renamed to avoid colliding with the feed fields of the same name.
    """
    renamed = fill_missing_groups(variants).withColumnsRenamed(
        {"title": "variant_title", "price": "variant_price"}
    )
    return with_settings(renamed, settings, spread="fetch_seq")


def derive_columns(listings: DataFrame, *groups: Layers) -> DataFrame:
    """Add the columns of the given groups. If two define a column in the same layer, the first takes precedence."""
    for layers in zip_longest(*groups, fillvalue={}):
        listings = listings.withColumns(dict(ChainMap(*layers)))
    return listings


@cache
def identifiers() -> Layers:
    """Derive ``item_id``, ``group_id``, the landing page ``url`` and ``gtin``. Without a GTIN, ``mpn`` is the SKU."""
    return [
        {
            "variant_number": id_number("id"),
            "product_number": id_number("product.id"),
            "store_url": trim("product.online_store_url"),
            "bare_barcode": strip_barcode("barcode"),
            "bare_sku": trim("sku"),
        },
        {"gtin": F.when(is_gtin("bare_barcode"), F.col("bare_barcode"))},
        {
            "item_id": _truncate_to_field_limit("variant_number", "item_id"),
            "group_id": F.coalesce("product_number", "variant_number"),
            "url": with_query_parameter(
                empty_as_null("store_url"), "variant", "variant_number"
            ),
            "mpn": F.when(
                F.isnull("gtin"),
                _truncate_to_field_limit(empty_as_null("bare_sku"), "mpn"),
            ),
        },
    ]


@cache
def prices() -> Layers:
    """Derive ``price`` and ``sale_price``. A higher compare-at amount indicates a sale and becomes the list price."""
    amount = F.col("amount")
    compare_at = F.col("compare_at_amount")
    return [
        {
            "amount": parse_amount("variant_price"),
            "compare_at_amount": parse_amount("compare_at_price"),
        },
        {
            "price": F.when(
                amount > 0,
                format_money(F.greatest(amount, compare_at), "shop.currency"),
            ),
            "sale_price": F.when(
                (amount > 0) & (compare_at > amount),
                format_money(amount, "shop.currency"),
            ),
        },
    ]


@cache
def stock(run_date: date) -> Layers:
    """Derive ``availability`` and, for oversold variants, an ``availability_date`` from the shop's lead time."""
    lead_days = F.expr("""CASE shop.oversell_availability
             WHEN 'in_stock' THEN NULL
             WHEN 'pre_order' THEN shop.preorder_lead_days
             ELSE shop.backorder_restock_days
           END""")
    eta = F.date_add(F.lit(run_date.isoformat()).cast("date"), lead_days).cast("string")
    return [
        {
            "availability": availability(),
            "availability_date": F.when(is_oversold() & (lead_days > 0), eta),
        }
    ]


@cache
def titles() -> Layers:
    """Derive ``title``, ``brand`` and ``product_category``.

    The title includes the variant name only if the product has multiple variants or the count is unknown.
    """
    may_have_siblings = F.coalesce("has_siblings", F.lit(True))
    needs_suffix = may_have_siblings & ~F.lower("variant_name").isin(
        "", PLACEHOLDER_TITLE
    )
    suffixed_title = F.concat(
        null_as_empty("product_title"), F.lit(" - "), "variant_name"
    )
    return [
        {
            "has_siblings": F.col("product.variants_count.count") > 1,
            "product_title": trim("product.title"),
            "variant_name": trim("variant_title"),
            "vendor": trim("product.vendor"),
            "category_name": trim("product.category.full_name"),
            "product_type": trim("product.product_type"),
        },
        {
            "full_title": F.when(needs_suffix, suffixed_title).otherwise(
                empty_as_null("product_title")
            ),
            "brand": _truncate_to_field_limit(
                first_non_empty("vendor", "shop.default_brand"), "brand"
            ),
            "product_category": first_non_empty("category_name", "product_type"),
        },
        {"title": _truncate_to_field_limit("full_title", "title")},
    ]


def description() -> Layers:
    """Derive the plain-text ``description`` and its ``origin`` (seo, html or title). Requires ``titles``."""
    candidates = {"seo": "seo_text", "html": "html_text", "title": "full_title"}
    return [
        {
            "seo_text": F.when(
                F.col("shop.prefer_seo_description"), trim("product.seo.description")
            ),
            "html": F.col("product.description_html"),
        },
        {"html_text": plain_text(F.when(is_empty("seo_text"), F.col("html")))},
        {
            "description": _truncate_to_field_limit(
                first_non_empty(*candidates.values()), "description"
            ),
            "origin": first_match(
                {origin: ~is_empty(text) for origin, text in candidates.items()}
            ),
        },
    ]


def placeholder_fields() -> Layers:
    """Derive cheap placeholders for ``description`` and ``options`` that preserve validity. Requires ``titles``."""
    null_options = dict.fromkeys(
        [*spec.OPTION_ROLES, "item_group_title"], F.lit(None).cast("string")
    )
    return [
        {},
        {},
        {
            "description": _truncate_to_field_limit("full_title", "description"),
            **null_options,
        },
    ]


@cache
def images() -> Layers:
    """Derive the main ``image_url`` and list the remaining valid URLs in ``additional_image_urls``."""
    gallery = F.col("gallery")
    featured = empty_as_null("featured_image")
    main_url = first_non_empty("variant_image", "featured_image")
    all_urls = F.when(
        ~F.array_contains(gallery, featured), F.array_prepend(gallery, featured)
    ).otherwise(gallery)
    capped_urls = F.slice("extra_images", 1, F.col("shop.max_additional_images"))
    can_emit = F.expr(
        "shop.emit_additional_images AND shop.max_additional_images > 0 AND array_size(extra_images) > 0"
    )
    return [
        {
            "variant_image": trim("image.url"),
            "featured_image": trim("product.featured_media.preview.image.url"),
            "gallery": F.array_distinct(
                clean_strings("product.media.nodes.preview.image.url", trim)
            ),
        },
        {
            "image_url": main_url,
            "extra_images": F.filter(
                F.array_remove(all_urls, null_as_empty(main_url)),
                lambda url: ~is_bad_url(url),
            ),
        },
        {"additional_image_urls": F.when(can_emit, F.array_join(capped_urls, ","))},
    ]


@cache
def options() -> Layers:
    """Derive ``variant_dict``, the dedicated option fields and the variant grouping fields. Requires ``titles``."""

    def trim_option(option: Column) -> Column:
        return F.struct(
            null_as_empty(trim(option["name"])).alias("name"),
            trim(option["value"]).alias("value"),
        )

    def is_valid_option(option: Column) -> Column:
        return (option["value"] != "") & (option["name"] != PLACEHOLDER_OPTION)

    def get_role(name: Column) -> Column:
        return look_up(
            F.lower(name),
            {
                alias: role
                for role, aliases in spec.OPTION_ROLES.items()
                for alias in aliases
            },
        )

    def get_option_value(role: str) -> Column:
        return F.expr(
            f"get(variant_dict, int(array_position(option_roles, '{role}')) - 1).value"
        )

    has_options = F.isnotnull("variant_dict")
    has_group_title = has_options & ~F.col("product_title").isin(
        "", _truncate_to_field_limit("full_title", "title")
    )
    return [
        {
            "options": F.filter(
                F.transform("selected_options", trim_option), is_valid_option
            )
        },
        {
            "variant_dict": F.when(
                F.array_size("options") > 0,
                deduplicate_by_key(F.col("options"), "name"),
            ),
            "option_roles": F.transform(F.array_distinct("options.name"), get_role),
        },
        {
            **{
                role: _truncate_to_field_limit(get_option_value(role), role)
                for role in spec.OPTION_ROLES
            },
            "size_system": F.when(
                F.array_contains("option_roles", "size"),
                empty_as_null("shop.store_country"),
            ),
            "item_group_title": F.when(
                has_group_title,
                _truncate_to_field_limit("product_title", "item_group_title"),
            ),
            "listing_has_variations": F.coalesce("has_siblings", has_options).cast(
                "string"
            ),
        },
    ]


@cache
def shipping() -> Layers:
    """Derive ``weight``, ``item_weight_unit`` and ``is_digital``."""
    weight = F.col("inventory_item.measurement.weight")
    has_weight = (
        weight["unit"].isin(*spec.WEIGHT_UNITS)
        & (weight["value"] > 0)
        & (weight["value"] < float("inf"))
    )
    return [
        {
            "weight_value": F.when(has_weight, weight["value"]),
            "item_weight_unit": F.when(
                has_weight, look_up(weight["unit"], spec.WEIGHT_UNITS)
            ),
            "is_digital": (~F.col("inventory_item.requires_shipping")).cast("string"),
        },
        {"weight": six_digit_text(F.col("weight_value"))},
    ]


@cache
def seller() -> Layers:
    """Derive the fields that are constant per shop. They are added last to keep intermediate rows narrow."""
    shop = F.col("shop")
    flags = (
        "is_eligible_search",
        "is_eligible_checkout",
        "is_ads_eligible",
        "accepts_returns",
    )
    shop_fields = {
        **{name: shop[name].cast("string") for name in flags},
        "seller_name": _truncate_to_field_limit(shop["seller_name"], "seller_name"),
        **{
            name: empty_as_null(shop[name])
            for name in ("seller_url", "return_policy", "condition")
        },
        **{
            name: F.when(shop["is_eligible_checkout"], shop[name])
            for name in spec.CHECKOUT_POLICY_FIELDS
        },
        **{
            name: F.when(shop[name] > 0, shop[name])
            for name in ("return_deadline_in_days", "age_restriction")
        },
        **{
            name: empty_as_null(shop[name])
            for name in ("age_group", "gender", "warning")
        },
        **{name: shop[name] for name in ("store_country", "target_countries")},
    }
    return [{}, {}, shop_fields]


def is_for_sale() -> Column:
    """Return the ``available_for_sale`` flag, treating null as false."""
    return F.coalesce("available_for_sale", F.lit(False))


def is_oversold() -> Column:
    """Return true for a variant that is still for sale with no inventory left."""
    return is_for_sale() & F.expr(
        "coalesce(inventory_policy = 'CONTINUE' AND inventory_quantity <= 0, false)"
    )


@cache
def availability() -> Column:
    """Return the availability of a variant or stock reading. A pre-order without a lead time becomes a backorder."""
    policy = F.col("shop.oversell_availability")
    rules = {
        "out_of_stock": ~is_for_sale(),
        "in_stock": ~is_oversold() | (policy == "in_stock"),
        "pre_order": (policy == "pre_order") & (F.col("shop.preorder_lead_days") > 0),
    }
    return first_match(rules, otherwise="backorder")


def _truncate_to_field_limit(text: ColumnOrName, field: str) -> Column:
    return truncate_text(text, spec.LENGTH_LIMITS[field])
