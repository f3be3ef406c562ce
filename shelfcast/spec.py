"""The receiver's feed specification: fields, limits, allowed values and file formats."""

from enum import IntEnum

# The fields of a feed row, in the order of the CSV, TSV and Parquet columns.
FEED_FIELDS = (
    "is_eligible_search",
    "is_eligible_checkout",
    "is_ads_eligible",
    "item_id",
    "gtin",
    "mpn",
    "title",
    "description",
    "url",
    "brand",
    "condition",
    "product_category",
    "material",
    "weight",
    "item_weight_unit",
    "age_group",
    "gender",
    "image_url",
    "additional_image_urls",
    "price",
    "sale_price",
    "availability",
    "availability_date",
    "group_id",
    "listing_has_variations",
    "variant_dict",
    "item_group_title",
    "color",
    "size",
    "size_system",
    "is_digital",
    "seller_name",
    "seller_url",
    "seller_privacy_policy",
    "seller_tos",
    "accepts_returns",
    "return_deadline_in_days",
    "return_policy",
    "review_count",
    "star_rating",
    "age_restriction",
    "warning",
    "target_countries",
    "store_country",
)
NON_TEXT_FIELDS = (
    "variant_dict",
    "return_deadline_in_days",
    "age_restriction",
    "target_countries",
)
TEXT_FIELDS = tuple(field for field in FEED_FIELDS if field not in NON_TEXT_FIELDS)

# The receiver rejects rows missing any of these fields. Listed in feed order.
REQUIRED_FIELDS = (
    "is_eligible_search",
    "is_eligible_checkout",
    "item_id",
    "title",
    "description",
    "url",
    "brand",
    "image_url",
    "price",
    "availability",
    "seller_name",
    "seller_url",
    "return_policy",
    "target_countries",
    "store_country",
)

# Maximum field lengths in code points, in feed order.
LENGTH_LIMITS = {
    "item_id": 100,
    "mpn": 70,
    "title": 150,
    "description": 5000,
    "brand": 70,
    "material": 100,
    "item_group_title": 150,
    "color": 40,
    "size": 20,
    "seller_name": 70,
}

# Fields that hold a URL.
CHECKOUT_POLICY_FIELDS = ("seller_privacy_policy", "seller_tos")
SELLER_URL_FIELDS = ("seller_url", "return_policy", *CHECKOUT_POLICY_FIELDS)
URL_FIELDS = ("url", "image_url", *SELLER_URL_FIELDS)

# Allowed values for enum fields.
AVAILABILITIES = ("in_stock", "out_of_stock", "pre_order", "backorder", "unknown")
AGE_GROUPS = ("newborn", "infant", "toddler", "kids", "adult")
CONDITIONS = ("new", "refurbished", "used")

# Availability values that allow a buyer to place an order.
ORDERABLE_AVAILABILITIES = ("in_stock", "pre_order", "backorder")

# Lowercase option names that map to a dedicated feed field.
OPTION_ROLES = {
    "color": ("color", "colour", "颜色"),
    "size": ("size", "尺码", "尺寸"),
    "material": ("material", "材质"),
}

# Maps the shop service's weight units to feed units.
WEIGHT_UNITS = {"GRAMS": "g", "KILOGRAMS": "kg", "OUNCES": "oz", "POUNDS": "lb"}

# Output formats, identified by file extension.
OUTPUT_FORMATS = ("jsonl.gz", "csv.gz", "tsv.gz", "parquet")

# Limits on files per shop, items per file and products per patch request.
MAX_SHARDS = 64
MAX_SHARD_ITEMS = 500_000
PRODUCTS_PER_PATCH = 500


class ExitCode(IntEnum):
    """Exit status of a shop's run."""

    OK = 0
    FAILED = 1
    BAD_CONFIG = 2
    REFUSED = 3
