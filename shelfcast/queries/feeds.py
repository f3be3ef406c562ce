"""Queries that validate, clean, shard, write and deliver already mapped feed records."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.settings import filter_valid_settings
from shelfcast.operators.sharding import check_shard_sizes, route_items
from shelfcast.operators.validation import list_problems, shape_checks, value_checks
from shelfcast.plans.clean_feed import clean_feed, deliver_feed
from shelfcast.queries.inputs import (
    new_run_folder,
    resolve_output_folder,
    read_records,
    read_settings,
)
from shelfcast.sinks.formats import read_feed_folder, write_feed_folder


def spec_value_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing required fields and invalid availability, date and price values."""
    return list_problems(read_records(spark, data_dir), value_checks())


def spec_shape_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown fields and violations of the checkout dependency, URL, length, GTIN and enum rules."""
    return list_problems(
        read_records(spark, data_dir), shape_checks(), unknown_fields=True
    )


def validate_and_dedupe_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validated, deduplicated feed and the quarantine, and return each record's outcome."""
    cleaned = clean_feed(
        read_records(spark, data_dir), new_run_folder(spark, output_dir, "records")
    )
    return cleaned.records.selectExpr(
        "record_id",
        "shop_id",
        "item_id",
        "size(problems) AS problems",
        "outcome",
        "kept_record_id",
    )


def write_jsonl_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records as gzipped JSON Lines, one folder per shop, and read them back."""
    return _round_trip_feed(spark, data_dir, output_dir, "jsonl.gz")


def write_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records as gzipped CSV, one folder per shop, and read them back."""
    return _round_trip_feed(spark, data_dir, output_dir, "csv.gz")


def write_tsv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records as gzipped TSV, one folder per shop, and read them back."""
    return _round_trip_feed(spark, data_dir, output_dir, "tsv.gz")


def write_parquet_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records as Parquet with 44 string columns, one folder per shop, and read them back."""
    return _round_trip_feed(spark, data_dir, output_dir, "parquet")


def shard_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's shard and file assignment, which is stable across runs."""
    return route_items(read_records(spark, data_dir), read_settings(spark, data_dir))


def shard_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items per shard, flag oversized shards, and compute how many shards each shop needs."""
    return check_shard_sizes(
        read_records(spark, data_dir), read_settings(spark, data_dir)
    )


def deliver_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the records, write and deliver each shop's shard files, and list the files with their digests."""
    folder = resolve_output_folder(spark, output_dir)
    cleaned = clean_feed(
        read_records(spark, data_dir), new_run_folder(spark, folder, "records")
    )
    return deliver_feed(
        cleaned.feed(),
        filter_valid_settings(read_settings(spark, data_dir)),
        f"{folder}/feeds",
        f"{folder}/drop",
    )


def _round_trip_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, output_format: str
) -> DataFrame:
    folder = new_run_folder(spark, output_dir, "feed")
    write_feed_folder(
        read_records(spark, data_dir), folder, output_format, spread="record_id"
    )
    return read_feed_folder(spark, folder, output_format).drop("folder", "file_name")
