"""Data quality reports, catalog profiles and suggestions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics import catalog_profile, catalog_quality
from shelfcast.analytics.same_products import cluster_listings
from shelfcast.learning.stockout_risk import (
    backtest_stockout_risk,
    forecast_stockout_risk,
)
from shelfcast.learning.suggestions import (
    suggest_categories,
    suggest_option_aliases,
    suggest_option_roles,
)
from shelfcast.queries.inputs import (
    resolve_output_folder,
    read_records,
    read_settings,
    read_snapshot_items,
    read_variants,
)
from shelfcast.sources.tables import read_table


def paged_bulk_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that differ between the paginated fetch and the bulk export, to review before migrating a shop."""
    lines = read_table(spark, data_dir, "export_lines")
    return catalog_quality.reconcile_with_export(read_variants(spark, data_dir), lines)


def required_field_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each required field's missing rate per shop, and whether that alone would block the feed."""
    configs = read_table(spark, data_dir, "shop_configs")
    return catalog_quality.count_missing_required_fields(
        read_records(spark, data_dir), configs
    )


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose fetched variant count doesn't match their declared count."""
    return catalog_quality.find_variant_count_mismatches(read_variants(spark, data_dir))


def barcode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GTIN validation failures by reason, and variants left without an identifier, per shop and vendor."""
    return catalog_quality.count_barcodes_by_class(read_variants(spark, data_dir))


def gtin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that share a valid GTIN within a shop, such as copy-pasted or placeholder barcodes."""
    return catalog_quality.find_duplicate_gtins(read_variants(spark, data_dir))


def same_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same physical product across shops by shared GTINs and part numbers."""
    return cluster_listings(read_records(spark, data_dir))


def approx_catalog_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a cardinality sketch per snapshot and estimate each shop's all-time distinct item and product counts."""
    sketches = catalog_profile.CatalogCardinalitySketches(
        spark, f"{resolve_output_folder(spark, output_dir)}/sketches"
    )
    sketches.catch_up(read_snapshot_items(spark, data_dir))
    return sketches.totals()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per currency and top-level category, to help set minimum prices and spot typos."""
    return catalog_profile.compute_price_quantiles(
        read_variants(spark, data_dir), read_settings(spark, data_dir)
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that appear on many variants, to show the impact of excluding each one."""
    return catalog_profile.find_frequent_tags(read_variants(spark, data_dir))


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product, training on the other categorized products."""
    return suggest_categories(read_variants(spark, data_dir))


def option_role_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each option as color, size or material from its values, without using its name as a feature."""
    return suggest_option_roles(read_variants(spark, data_dir))


def option_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown option names with the role predicted from their values, as candidates for new aliases."""
    return suggest_option_aliases(option_role_suggestions(spark, data_dir))


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's predicted stockout risk against the actual outcome in its shop's latest snapshot."""
    return backtest_stockout_risk(read_snapshot_items(spark, data_dir))


def stockout_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each in-stock item's risk of selling out by the next run, to prioritize intraday monitoring."""
    return forecast_stockout_risk(read_snapshot_items(spark, data_dir))
