"""Queries that parse raw exports and archived API responses into typed variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.lists import entry_count
from shelfcast.queries.inputs import (
    new_run_folder,
    read_settings,
    read_shop_service,
    read_variants,
)
from shelfcast.sources.bulk_export import ingest_export
from shelfcast.sources.field_groups import group_coverage
from shelfcast.sources.paged_fetch import FETCH_KEY, rebuild_fetches
from shelfcast.sources.service_fetch import fetch_catalogs
from shelfcast.sources.tables import read_table


def read_bulk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the export's variants, quarantine corrupt lines, and return each line's record type and main fields."""
    export = ingest_export(
        read_table(spark, data_dir, "export_lines"),
        new_run_folder(spark, output_dir, "export"),
    )
    option_count = F.when(F.col("kind") == "variant", entry_count("selected_options"))
    return export.lines.withColumn("option_count", option_count).selectExpr(
        "fetch_seq AS line_id",
        "shop_id",
        "kind",
        "id",
        "title",
        "price",
        "available_for_sale",
        "inventory_quantity",
        "product.id AS product_id",
        "product.title AS product_title",
        "inventory_item.measurement.weight.value AS weight",
        "option_count",
    )


def read_paged_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the variants of each complete paginated fetch, numbered in cursor order."""
    fetches = rebuild_fetches(
        read_table(spark, data_dir, "api_pages"),
        new_run_folder(spark, output_dir, "fetches"),
    )
    return fetches.variants.select(
        *FETCH_KEY, "position", "page_no", "call_id", "id", "price"
    )


def fetch_live_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch and store the current catalogs from the shop service, and return each shop's fetch status."""
    folder = new_run_folder(spark, output_dir, "catalogs")
    return fetch_catalogs(
        read_settings(spark, data_dir), read_shop_service(spark, data_dir), folder
    ).shops


def optional_group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which optional field groups are populated in each shop's fetch, to detect missing permissions."""
    return group_coverage(read_variants(spark, data_dir))
