"""Queries for patches between each shop's last two snapshots and the receiver's responses to earlier pushes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.delta import group_by_product, build_patches
from shelfcast.operators.diff import changes, pair_latest_snapshots
from shelfcast.operators.push_outcomes import summarize_push_outcomes
from shelfcast.operators.redaction import Redaction, redact
from shelfcast.operators.retries import simulate_push
from shelfcast.plans.live_table import LiveTable
from shelfcast.queries.inputs import (
    new_run_folder,
    read_patches,
    read_settings,
    read_snapshots,
)
from shelfcast.queries.logs import SAMPLE_REDACTION
from shelfcast.schemas import ITEM_KEY
from shelfcast.sinks.outbox import write_outbox
from shelfcast.sources.tables import read_table
from shelfcast.storage.tables import materialize_to_storage


def delta_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patchable stock and title changes, grouped by product."""
    return group_by_product(read_patches(spark, data_dir))


def delta_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patches to an outbox in batches of 500 products, and list the requests with their idempotency keys."""
    return write_outbox(
        read_patches(spark, data_dir), new_run_folder(spark, output_dir, "outbox")
    ).drop("path")


def send_delta_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redaction: Redaction = SAMPLE_REDACTION,
) -> DataFrame:
    """Simulate each shop's push against ``receiver_replies``, with backoff, stopping at the first rejected request."""
    requests = delta_chunks(spark, data_dir, output_dir)
    attempts = materialize_to_storage(
        simulate_push(requests, read_table(spark, data_dir, "receiver_replies")),
        "attempts",
    )
    retry_stats = attempts.groupBy("shop_id").agg(
        F.count("*").alias("attempts"), F.sum("pause").alias("waited_seconds")
    )
    return (
        redact(summarize_push_outcomes(attempts), "stop_code", redaction)
        .drop("push_id", "hits")
        .join(retry_stats, "shop_id")
    )


def merge_delta_into_live_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the patches into a live feed table and report which items remain stale."""
    pairs = materialize_to_storage(
        pair_latest_snapshots(read_snapshots(spark, data_dir)), "pairs"
    )
    live_table = LiveTable(spark, new_run_folder(spark, output_dir, "live"))
    live_table.load(pairs.filter("old IS NOT NULL").select(*ITEM_KEY, "old.*"))
    live_table.merge(
        build_patches(changes(pairs), read_settings(spark, data_dir)), push_no=1
    )
    return live_table.compare_with(
        pairs.filter("new IS NOT NULL").select(*ITEM_KEY, "new.*")
    )


def delta_push_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded push as ok, failed or skipped, with what was accepted and where it stopped."""
    return summarize_push_outcomes(read_table(spark, data_dir, "delta_responses"))
