"""Input table schemas. Readers always use an explicit schema, so columns missing from a file are read as null."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfcast.spec import FEED_FIELDS

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


def to_camel_case_schema(data_type: DataType) -> DataType:
    """Recursively rename fields to camelCase to match the shop service's JSON. Casting back restores the names."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_camel_case_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return struct(
            **{
                camel_case(field.name): to_camel_case_schema(field.dataType)
                for field in data_type
            }
        )
    return data_type


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


NAMED_VALUES = ArrayType(struct(name=TEXT, value=TEXT))
_MEDIA = struct(preview=struct(image=struct(url=TEXT)))

PRODUCT = struct(
    id=TEXT,
    handle=TEXT,
    title=TEXT,
    description_html=TEXT,
    vendor=TEXT,
    product_type=TEXT,
    status=TEXT,
    online_store_url=TEXT,
    tags=TEXT_ARRAY,
    variants_count=struct(count=INT),
    category=struct(full_name=TEXT),
    seo=struct(description=TEXT),
    featured_media=_MEDIA,
    media=struct(nodes=ArrayType(_MEDIA)),
    metafields=ArrayType(struct(namespace=TEXT, key=TEXT, value=TEXT)),
)

VARIANT = struct(
    id=TEXT,
    title=TEXT,
    sku=TEXT,
    barcode=TEXT,
    price=TEXT,
    compare_at_price=TEXT,
    available_for_sale=BOOLEAN,
    inventory_quantity=INT,
    inventory_policy=TEXT,
    selected_options=NAMED_VALUES,
    image=struct(url=TEXT, alt_text=TEXT),
    inventory_item=struct(
        requires_shipping=BOOLEAN,
        measurement=struct(weight=struct(unit=TEXT, value=DOUBLE)),
    ),
    product=PRODUCT,
)

_FEED_TYPES = {
    "variant_dict": NAMED_VALUES,
    "return_deadline_in_days": INT,
    "age_restriction": INT,
    "target_countries": TEXT_ARRAY,
}
FEED_ROW = struct(**{field: _FEED_TYPES.get(field, TEXT) for field in FEED_FIELDS})

SHOP_CONFIGS = struct(
    shop_id=BIGINT,
    shop_domain=TEXT,
    currency_code=TEXT,
    currency_override=TEXT,
    seller_name=TEXT,
    seller_url=TEXT,
    return_policy=TEXT,
    seller_privacy_policy=TEXT,
    seller_tos=TEXT,
    is_eligible_search=BOOLEAN,
    is_eligible_checkout=BOOLEAN,
    is_ads_eligible=BOOLEAN,
    accepts_returns=BOOLEAN,
    return_deadline_in_days=INT,
    target_countries=TEXT_ARRAY,
    store_country=TEXT,
    condition=TEXT,
    age_group=TEXT,
    gender=TEXT,
    age_restriction=INT,
    warning=TEXT,
    default_brand=TEXT,
    exclude_tags=TEXT_ARRAY,
    min_price=TEXT,
    oversell_availability=TEXT,
    backorder_restock_days=INT,
    preorder_lead_days=INT,
    prefer_seo_description=BOOLEAN,
    emit_additional_images=BOOLEAN,
    max_additional_images=INT,
    metafields=ArrayType(struct(feed_field=TEXT, source=TEXT)),
    page_size=INT,
    output_format=TEXT,
    remote_filename=TEXT,
    shard_count=INT,
    min_rows=BIGINT,
    max_reject_ratio=DOUBLE,
    delta_include_title=BOOLEAN,
    skip_upload_when_unchanged=BOOLEAN,
)

PRODUCT_VARIANTS = struct(struct(fetch_seq=BIGINT, shop_id=BIGINT), VARIANT)
EXPORT_LINES = struct(line_id=BIGINT, shop_id=BIGINT, line=TEXT)
API_PAGES = struct(
    call_id=BIGINT, shop_id=BIGINT, fetch_id=BIGINT, request_cursor=TEXT, body=TEXT
)
FEED_RECORDS = struct(
    struct(record_id=BIGINT, shop_id=BIGINT), FEED_ROW, extra_fields=NAMED_VALUES
)
SAVED_STATES = struct(
    shop_id=BIGINT, saved_at=TIMESTAMP, item_id=TEXT, version=INT, fingerprint=TEXT
)
LOG_MESSAGES = struct(log_id=BIGINT, shop_id=BIGINT, logged_at=TIMESTAMP, message=TEXT)

VARIANT_UPDATES = struct(
    update_id=BIGINT,
    shop_id=BIGINT,
    variant_id=TEXT,
    product_id=TEXT,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    available_for_sale=BOOLEAN,
    inventory_quantity=INT,
    inventory_policy=TEXT,
    price=TEXT,
)

DELTA_RESPONSES = struct(
    push_id=BIGINT,
    shop_id=BIGINT,
    chunk_no=BIGINT,
    attempt=BIGINT,
    sent_at=TIMESTAMP,
    variant_count=INT,
    http_status=INT,
    body=TEXT,
)

# Current behavior and responses of the shop service and the receiver.
SHOP_SERVICES = struct(
    shop_id=BIGINT,
    use_bulk=BOOLEAN,
    export_status=TEXT,
    refused_groups=TEXT_ARRAY,
    refuses_filter=BOOLEAN,
    restore_rate=DOUBLE,
)
SERVICE_REPLIES = struct(
    shop_id=BIGINT, page_no=BIGINT, attempt=BIGINT, http_status=INT, points_left=INT
)
RECEIVER_REPLIES = struct(
    shop_id=BIGINT, chunk_no=BIGINT, attempt=BIGINT, http_status=INT, body=TEXT
)

TABLES = {
    "shop_configs": SHOP_CONFIGS,
    "product_variants": PRODUCT_VARIANTS,
    "export_lines": EXPORT_LINES,
    "api_pages": API_PAGES,
    "feed_records": FEED_RECORDS,
    "saved_states": SAVED_STATES,
    "variant_updates": VARIANT_UPDATES,
    "delta_responses": DELTA_RESPONSES,
    "log_messages": LOG_MESSAGES,
    "shop_services": SHOP_SERVICES,
    "service_replies": SERVICE_REPLIES,
    "receiver_replies": RECEIVER_REPLIES,
}

# Item and product IDs are only unique within a shop.
ITEM_KEY = ["shop_id", "item_id"]
PRODUCT_KEY = ["shop_id", "group_id"]
SNAPSHOT_KEY = ["shop_id", "saved_at"]
