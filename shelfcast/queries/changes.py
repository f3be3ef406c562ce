"""Queries for saved states and change detection between snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics.history import (
    ItemHistory,
    find_effective_price_changes,
    find_stockout_periods,
)
from shelfcast.analytics.staleness import compute_staleness
from shelfcast.operators.diff import (
    CHANGE_FLAGS,
    changes,
    pair_latest_snapshots,
    summarize_changes,
)
from shelfcast.operators.guards import guard_volumes
from shelfcast.operators.snapshots import FINGERPRINT_FIELDS, count_snapshot_items
from shelfcast.plans.snapshot_series import deliver_series
from shelfcast.plans.sync import SyncOptions
from shelfcast.plans.workspace import Workspace
from shelfcast.queries.inputs import (
    RUN_AT,
    resolve_output_folder,
    read_baseline,
    read_settings,
    read_snapshot_items,
    read_snapshots,
)
from shelfcast.schemas import ITEM_KEY
from shelfcast.sources.tables import read_table


def load_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and unpack each shop's latest saved state, the baseline for its next run."""
    return read_baseline(spark, data_dir).select(
        *ITEM_KEY, "saved_at", *FINGERPRINT_FIELDS, "legacy"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, removed, or changed in price, stock or title between each shop's last two snapshots."""
    old_new_exprs = (
        f"{side}.{field} AS {side}_{field}"
        for field in ("availability", "price")
        for side in ("old", "new")
    )
    return changes(pair_latest_snapshots(read_snapshots(spark, data_dir))).selectExpr(
        *ITEM_KEY,
        "change",
        *CHANGE_FLAGS,
        *old_new_exprs,
        "coalesce(new.group_id, old.group_id) AS group_id",
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items added, removed and changed in each saved run relative to the previous run."""
    return summarize_changes(read_snapshots(spark, data_dir))


def volume_drop_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's item count with the last accepted one, blocking drops that would mass-delist items."""
    return guard_volumes(count_snapshot_items(read_snapshots(spark, data_dir)))


def skip_unchanged_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Deliver each shop's snapshots in order, skipping unchanged ones if the shop has opted in."""
    workspace = Workspace(spark, resolve_output_folder(spark, output_dir))
    states = read_table(spark, data_dir, "saved_states")
    run_name = SyncOptions(
        run_at, sequence=len(workspace.state.index.versions())
    ).run_name
    return deliver_series(workspace, states, read_settings(spark, data_dir), run_name)


def item_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots into an SCD Type 2 table of each item's feed values and their validity periods."""
    history = ItemHistory(spark, f"{resolve_output_folder(spark, output_dir)}/history")
    history.catch_up(read_snapshot_items(spark, data_dir))
    return history.read()


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all effective price changes, flagging currency changes and tenfold jumps."""
    return find_effective_price_changes(read_snapshot_items(spark, data_dir))


def product_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which all variants of a listed product were out of stock, and how each period ended."""
    return find_stockout_periods(read_snapshot_items(spark, data_dir))


def stale_availability_time(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Measure how long each shop's feed showed stale availability, to identify shops that need intraday patches."""
    return compute_staleness(
        read_baseline(spark, data_dir),
        read_table(spark, data_dir, "variant_updates"),
        until=run_at,
    )
