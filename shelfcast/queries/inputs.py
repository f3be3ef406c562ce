"""Input readers and output path helpers shared by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.delta import build_patches
from shelfcast.operators.diff import changes, pair_latest_snapshots
from shelfcast.operators.outcomes import compute_variant_outcomes
from shelfcast.operators.settings import resolve_settings
from shelfcast.operators.snapshots import baseline, snapshots, unpack_state
from shelfcast.sources.service_fetch import ShopService
from shelfcast.sources.tables import read_saved_states, read_table
from shelfcast.storage.folders import next_number, scratch_folder

# Default run timestamp. It is fixed so that results are reproducible for the same input tables.
RUN_AT = datetime(2026, 3, 9, 7, 20, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or scratch_folder(spark, "output")


def new_run_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output folder>/<name>/<number>`` with the next unused number, so no run reuses another's output."""
    parent = f"{resolve_output_folder(spark, output_dir)}/{name}"
    return f"{parent}/{next_number(spark, parent)}"


def read_shop_service(spark: SparkSession, data_dir: str) -> ShopService:
    table_names = (
        "shop_services",
        "service_replies",
        "product_variants",
        "export_lines",
    )
    return ShopService(*(read_table(spark, data_dir, name) for name in table_names))


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's settings with defaults applied and the first validation error, if any."""
    return resolve_settings(read_table(spark, data_dir, "shop_configs"))


def read_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_variants")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome a run would assign to each variant. Outcomes don't depend on the run date."""
    return compute_variant_outcomes(
        read_variants(spark, data_dir), read_settings(spark, data_dir), RUN_AT.date()
    )


def read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and unpack each shop's latest usable state."""
    return baseline(read_saved_states(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items of all snapshots with their fingerprints still packed."""
    return snapshots(read_table(spark, data_dir, "saved_states"))


def read_snapshot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items of all snapshots with their fingerprints unpacked."""
    return unpack_state(read_snapshots(spark, data_dir))


def read_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with a patchable change between its shop's last two snapshots."""
    return build_patches(
        changes(pair_latest_snapshots(read_snapshots(spark, data_dir))),
        read_settings(spark, data_dir),
    )
