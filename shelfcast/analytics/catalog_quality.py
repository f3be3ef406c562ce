"""Cross-row data quality checks for fetched catalogs and prebuilt feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import (
    GTIN_LENGTHS,
    gtin14,
    id_number,
    is_gtin,
    strip_barcode,
)
from shelfcast.functions.numbers import parse_amount
from shelfcast.functions.rules import first_match
from shelfcast.functions.text import fold, is_blank, is_empty, matches, null_as_empty
from shelfcast.operators.fields import is_for_sale
from shelfcast.operators.settings import DEFAULTS
from shelfcast.operators.skew import join_lookup, first_per_key
from shelfcast.operators.validation import is_missing
from shelfcast.schemas import BOOLEAN, ITEM_KEY, PRODUCT_KEY, TEXT, struct
from shelfcast.sources.bulk_export import parse_export_lines
from shelfcast.spec import REQUIRED_FIELDS
from shelfcast.storage.tables import materialize_to_storage


def count_barcodes_by_class(variants: DataFrame) -> DataFrame:
    """Count barcodes by GTIN validation result, and variants with no identifier, per shop and vendor."""
    failure_conditions = {
        "absent": is_empty("code"),
        "not_digits": ~matches("code", "[0-9]+"),
        "bad_length": ~F.length("code").isin(*GTIN_LENGTHS),
        "bad_check": ~is_gtin("code"),
    }
    items = _deduplicate_variants(
        variants.select("*", "product.vendor", strip_barcode("barcode").alias("code")),
        vendor=null_as_empty(fold("vendor")),
        barcode_class=first_match(failure_conditions, otherwise="valid"),
        no_sku=is_blank("sku"),
    )
    return items.groupBy("shop_id", "vendor").agg(
        F.count("*").alias("variants"),
        *(
            F.expr(f"count_if(barcode_class = '{name}') AS {name}")
            for name in (*failure_conditions, "valid")
        ),
        F.expr("count_if(barcode_class != 'valid' AND no_sku) AS no_identifier"),
    )


def find_duplicate_gtins(variants: DataFrame) -> DataFrame:
    """Return items that share a valid GTIN within a shop, with item, product and shop counts for that GTIN."""
    items = _deduplicate_variants(
        variants,
        gtin14=gtin14(strip_barcode("barcode")),
        product=id_number("product.id"),
    )
    gtin_items = materialize_to_storage(
        items.filter("gtin14 IS NOT NULL"), "coded-items"
    )
    gtin_counts = gtin_items.groupBy("shop_id", "gtin14").agg(
        F.count("*").alias("items"),
        F.count_distinct("product").alias("products"),
        F.min_by("item_id", "fetch_seq").alias("first_item_id"),
    )
    shop_counts = gtin_items.groupBy("gtin14").agg(
        F.count_distinct("shop_id").alias("shops")
    )
    duplicates = join_lookup(
        gtin_counts.filter("items > 1"), shop_counts, ["gtin14"], spread="shop_id"
    )
    return join_lookup(
        gtin_items, duplicates, ["shop_id", "gtin14"], spread="item_id"
    ).select(*ITEM_KEY, "gtin14", "items", "products", "first_item_id", "shops")


def find_variant_count_mismatches(variants: DataFrame) -> DataFrame:
    """Return products whose fetched and declared variant counts differ, indicating lost pages or mid-fetch edits."""
    rows = variants.select(
        "shop_id",
        "fetch_seq",
        id_number("product.id").alias("group_id"),
        id_number("id").alias("item_id"),
        F.col("product.variants_count.count").alias("declared"),
    )
    by_product = rows.filter("group_id IS NOT NULL").groupBy(*PRODUCT_KEY)
    variant_counts = by_product.agg(
        F.expr(
            "min_by(declared, fetch_seq) FILTER (WHERE declared IS NOT NULL) AS declared"
        ),
        F.count_distinct("item_id").alias("fetched"),
        F.count_if(F.isnull("item_id")).alias("unreadable"),
    )
    status = F.expr("if(fetched < declared, 'missing_variants', 'extra_variants')")
    return variant_counts.filter("fetched != declared").withColumn("status", status)


def reconcile_with_export(variants: DataFrame, lines: DataFrame) -> DataFrame:
    """Return items that differ between the paged fetch and the bulk export, for shops that have an export."""
    offer = F.struct(
        parse_amount("price").alias("amount"), is_for_sale().alias("for_sale")
    )
    exported = parse_export_lines(
        lines, struct(id=TEXT, price=TEXT, available_for_sale=BOOLEAN)
    ).filter("kind = 'variant'")
    fetched = join_lookup(
        variants,
        lines.select("shop_id").distinct(),
        ["shop_id"],
        spread="fetch_seq",
        how="left_semi",
    )
    joined = _deduplicate_variants(fetched, paged=offer).join(
        _deduplicate_variants(exported, bulk=offer), ITEM_KEY, "full"
    )
    comparison = joined.selectExpr(
        *ITEM_KEY,
        "CASE WHEN bulk IS NULL THEN 'only_paged' WHEN paged IS NULL THEN 'only_bulk' ELSE 'differs' END AS status",
        "status = 'differs' AND paged.amount IS DISTINCT FROM bulk.amount AS price_differs",
        "status = 'differs' AND paged.for_sale != bulk.for_sale AS sale_flag_differs",
    )
    return comparison.filter(
        "status != 'differs' OR price_differs OR sale_flag_differs"
    )


def count_missing_required_fields(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Count missing values per shop and required field, flagging fields that alone would get the feed rejected."""
    missing_counts = records.groupBy("shop_id").agg(
        F.count("*").alias("total"),
        *(F.count_if(is_missing(field)).alias(field) for field in REQUIRED_FIELDS),
    )
    threshold = F.coalesce("max_reject_ratio", F.lit(DEFAULTS["max_reject_ratio"]))
    return (
        missing_counts.unpivot(
            ["shop_id", "total"], list(REQUIRED_FIELDS), "field", "missing"
        )
        .withColumn("miss_rate", F.expr("missing / total"))
        .join(configs.select("shop_id", "max_reject_ratio"), "shop_id", "left")
        .select(
            "shop_id",
            "field",
            "total",
            "missing",
            "miss_rate",
            (F.col("miss_rate") > threshold).alias("blocking"),
        )
    )


def _deduplicate_variants(variants: DataFrame, **columns) -> DataFrame:
    """Select the given columns from each item's first fetched row, dropping variants without a numeric id."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    rows = variants.select(
        "shop_id", id_number("id").alias("item_id"), "fetch_seq", *aliased_columns
    )
    return first_per_key(rows.filter("item_id IS NOT NULL"), ITEM_KEY, "fetch_seq")
