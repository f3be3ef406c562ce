"""Optional groups of variant fields.

The shop service omits entire groups when a shop lacks the required permission. The feed is then built
from the remaining fields, so a missing group must never fail a run.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.rules import any_of
from shelfcast.schemas import PRODUCT, PRODUCT_VARIANTS, VARIANT, struct
from shelfcast.sources.tables import read_table

log = logging.getLogger(__name__)

OPTIONAL_GROUPS = {
    "variant_image": ("image",),
    "variants_count": ("product.variants_count",),
    "product_category": ("product.category",),
    "seo": ("product.seo",),
    "featured_media": ("product.featured_media",),
    "media_gallery": ("product.media",),
    "inventory": ("inventory_quantity", "inventory_policy"),
    "inventory_item": ("inventory_item",),
}


def without_groups(schema: StructType, groups: Iterable[str]) -> StructType:
    """Return the variant schema without the columns of the given groups."""
    excluded_paths = {path for group in groups for path in OPTIONAL_GROUPS[group]}
    product_fields = {
        field.name: field.dataType
        for field in PRODUCT
        if f"product.{field.name}" not in excluded_paths
    }
    variant_fields = {
        field.name: field.dataType
        for field in schema
        if field.name not in excluded_paths
    }
    return struct(**variant_fields | {"product": struct(**product_fields)})


def read_variants_without(
    spark: SparkSession, data_dir: str, groups: Iterable[str]
) -> DataFrame:
    """Read the product variants, pruning the columns of the given groups from the scan."""
    return read_table(
        spark, data_dir, "product_variants", without_groups(PRODUCT_VARIANTS, groups)
    )


def missing_groups(schema: StructType) -> list[str]:
    """Return the groups that have no columns in the variant schema."""
    present_paths = _field_paths(schema)
    return [
        group
        for group, paths in OPTIONAL_GROUPS.items()
        if present_paths.isdisjoint(paths)
    ]


def fill_missing_groups(variants: DataFrame) -> DataFrame:
    """Add missing optional columns as nulls, and log which groups the source lacks."""
    if missing := missing_groups(variants.schema):
        log.warning("the source lacks these field groups: %s", ", ".join(missing))
    optional_paths = {path for paths in OPTIONAL_GROUPS.values() for path in paths} | {
        "product.metafields"
    }
    for path in sorted(optional_paths - _field_paths(variants.schema)):
        parent, _, name = path.rpartition(".")
        typed_null = F.lit(None).cast((PRODUCT if parent else VARIANT)[name].dataType)
        variants = variants.withColumn(
            parent or name,
            F.col(parent).withField(name, typed_null) if parent else typed_null,
        )
    return variants


def nullify_groups(variants: DataFrame, groups_col: str) -> DataFrame:
    """Null out the fields of the groups listed in each row's ``groups_col`` array."""
    columns, product = {}, F.col("product")
    for group, paths in OPTIONAL_GROUPS.items():
        for path in paths:
            value = F.when(~F.array_contains(groups_col, group), F.col(path))
            if path.startswith("product."):
                product = product.withField(path.removeprefix("product."), value)
            else:
                columns[path] = value
    return variants.withColumns(columns | {"product": product})


def group_coverage(variants: DataFrame) -> DataFrame:
    """Count the populated rows per shop and field group. A group with none was probably ``denied``."""
    non_null_counts = [
        F.count_if(any_of(map(F.isnotnull, paths))).alias(group)
        for group, paths in OPTIONAL_GROUPS.items()
    ]
    return (
        fill_missing_groups(variants)
        .groupBy("shop_id")
        .agg(F.count("*").alias("total"), *non_null_counts)
        .unpivot(["shop_id", "total"], list(OPTIONAL_GROUPS), "field_group", "present")
        .selectExpr(
            "shop_id", "field_group", "total", "present", "present = 0 AS denied"
        )
    )


def _field_paths(schema: StructType) -> set[str]:
    return {
        *schema.names,
        *(f"product.{name}" for name in schema["product"].dataType.names),
    }
