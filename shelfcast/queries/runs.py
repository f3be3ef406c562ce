"""End-to-end sync runs.

A new workspace is initialized from the saved states. In an existing workspace, each run builds on the previous one.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.diff import CHANGE_FLAGS
from shelfcast.operators.redaction import Redaction
from shelfcast.operators.skew import first_n_per_key
from shelfcast.plans.sync import SyncOptions, SyncRun
from shelfcast.plans.workspace import Workspace, with_feed_counts
from shelfcast.queries.inputs import (
    RUN_AT,
    resolve_output_folder,
    read_settings,
    read_shop_service,
    read_variants,
)
from shelfcast.queries.logs import SAMPLE_REDACTION
from shelfcast.schemas import ITEM_KEY
from shelfcast.sinks.formats import read_feeds
from shelfcast.sinks.notices import read_notices
from shelfcast.sinks.outbox import read_outbox
from shelfcast.sources.service_fetch import fetch_catalogs
from shelfcast.sources.tables import read_saved_states, read_table
from shelfcast.storage.folders import staging_for
from shelfcast.storage.tables import materialize_to_storage

TRIAL_ROW_LIMIT = 100


def full_snapshot_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the feed of every shop that passes the guards, and read the delivered files back."""
    run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at))
    listing_cols = (
        "group_id",
        "title",
        "description",
        "url",
        "brand",
        "image_url",
        "gtin",
    )
    offer_cols = ("price", "sale_price", "availability")
    return run.read_delivered().select(
        *ITEM_KEY, "file_name", *listing_cols, *offer_cols
    )


def intraday_delta_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the feeds, write patches for the stock and title changes, and read the patches back."""
    run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at, delta=True))
    return read_outbox(spark, run.workspace.outbox_folder(run.name)).drop("push")


def dry_run_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the files without delivering them, and list what publishing would add, remove and change."""
    run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at, dry_run=True))
    return run.changes.select(*ITEM_KEY, "change", *CHANGE_FLAGS)


def limited_first_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish and return each shop's first 100 valid rows by fetch order, as a trial run that saves no state."""
    run = _run_sync(
        spark, data_dir, output_dir, SyncOptions(run_at, limit=TRIAL_ROW_LIMIT)
    )
    published = first_n_per_key(run.feed, ["shop_id"], "fetch_seq", TRIAL_ROW_LIMIT)
    return published.join(
        run.verdicts.selectExpr("shop_id", "total AS rows_read"), "shop_id"
    ).select(
        *ITEM_KEY,
        "position",
        "fetch_seq",
        "title",
        "price",
        "availability",
        "rows_read",
    )


def save_snapshot_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run a sync and return the state store. State is updated only for shops that published."""
    run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at))
    return run.workspace.state.read().select(
        *ITEM_KEY, "version", "saved_at", "fingerprint"
    )


def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run a sync and return per-shop metrics: record, error, product and change counts, and top reject reasons."""
    report = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at)).report
    count_cols = (
        "total",
        "written",
        "skipped",
        "errors",
        "products",
        "shards",
        "bytes",
    )
    change_cols = ("first_run", "added", "removed", "price_changed", "stock_changed")
    return report.select(
        "shop_id", "shop", "exit_code", *count_cols, *change_cols, "top_reasons"
    )


def run_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run a sync and return each shop's completion notice: verdict, reject reasons, oversized shards and duration."""
    run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at, notify=True))
    return read_notices(spark, run.workspace.notices_folder(run.name)).drop("detail")


def end_to_end_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
    redaction: Redaction = SAMPLE_REDACTION,
) -> DataFrame:
    """Fetch, validate, publish and push each shop's feed, and return the outcome per shop.

    Uses the current responses of the shop service and the receiver.
    """
    workspace = Workspace(spark, resolve_output_folder(spark, output_dir))
    receiver_replies = read_table(spark, data_dir, "receiver_replies")
    options = _resolve_run_options(
        workspace,
        SyncOptions(run_at, delta=True, receiver=receiver_replies, redaction=redaction),
    )
    with staging_for(options.run_name):
        service = read_shop_service(spark, data_dir)
        folder = workspace.run_folder(options.run_name)
        fetched = fetch_catalogs(read_settings(spark, data_dir), service, folder)
    run = SyncRun(
        workspace,
        read_table(spark, data_dir, "shop_configs"),
        fetched.variants,
        options,
        fetched.failures(),
    )
    report = run.execute(history=read_saved_states(spark, data_dir))
    return (
        with_feed_counts(report, run.read_delivered())
        .join(run.pushes.select("shop_id", "variants"), "shop_id", "left")
        .join(workspace.state.baseline().groupBy("shop_id").count(), "shop_id", "left")
        .selectExpr(
            "shop_id",
            "if(push <=> 'failed', 'push_failed', verdict) AS verdict",
            "exit_code",
            "live_items AS published",
            "in_stock",
            "if(live_items > 0, coalesce(push, 'skipped'), NULL) AS push",
            "coalesce(variants, 0) AS patched",
            "coalesce(count, 0) AS state_items",
        )
    )


def follow_up_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run two consecutive syncs and summarize the changes, delivery status and live items of each.

    The second run reads from bulk exports where available.
    """
    first_run = _run_sync(spark, data_dir, output_dir, SyncOptions(run_at))
    first_summary = materialize_to_storage(_summarize_run(first_run, 1), "first-run")
    workspace = Workspace(spark, first_run.workspace.root)
    configs = read_table(spark, data_dir, "shop_configs")
    lines = read_table(spark, data_dir, "export_lines")
    options = _resolve_run_options(workspace, SyncOptions(run_at))
    second_run = SyncRun.from_export(
        workspace, configs, lines, options, paged=read_variants(spark, data_dir)
    )
    second_run.execute()
    return first_summary.union(_summarize_run(second_run, 2))


def _summarize_run(run: SyncRun, run_number: int) -> DataFrame:
    change_types = ("added", "removed", "changed")
    change_counts = run.changes.groupBy("shop_id").agg(
        *(
            F.expr(f"count_if(change = '{change}') AS {change}")
            for change in change_types
        )
    )
    shops = run.report.select("shop_id", "verdict", "delivery").join(
        change_counts, "shop_id", "left"
    )
    return with_feed_counts(
        shops, read_feeds(run.spark, run.workspace.drop_folder)
    ).selectExpr(
        "shop_id",
        f"{run_number} AS run",
        "verdict",
        "coalesce(delivery, 'none') AS delivery",
        *(
            f"if(verdict = 'ok', coalesce({change}, 0), NULL) AS {change}"
            for change in change_types
        ),
        "live_items",
        "in_stock",
    )


def _run_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None, options: SyncOptions
) -> SyncRun:
    workspace = Workspace(spark, resolve_output_folder(spark, output_dir))
    configs = read_table(spark, data_dir, "shop_configs")
    run = SyncRun(
        workspace,
        configs,
        read_variants(spark, data_dir),
        _resolve_run_options(workspace, options),
    )
    # A trial is a shop's first run, so there is no previous state to load.
    run.execute(history=None if options.limit else read_saved_states(spark, data_dir))
    return run


def _resolve_run_options(workspace: Workspace, options: SyncOptions) -> SyncOptions:
    """Set the sequence number to resume an interrupted run with the same timestamp, or else start a new run."""
    return replace(options, sequence=workspace.finished_runs(options.time_stamp))
