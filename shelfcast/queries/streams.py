"""Streaming jobs that run until all available input has been processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.redaction import Redaction
from shelfcast.queries.inputs import resolve_output_folder, read_baseline, read_settings
from shelfcast.queries.logs import SAMPLE_REDACTION
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.export_ingest import ExportIngest
from shelfcast.streaming.feed_validation import FeedValidation
from shelfcast.streaming.intraday_delta import IntradayDelta
from shelfcast.streaming.log_redaction import LogRedaction
from shelfcast.streaming.snapshot_changes import SnapshotChanges
from shelfcast.streaming.stock_activity import HourlyStockActivity, StockFlapping
from shelfcast.streaming.variant_upsert import VariantUpsert


def stream_intraday_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert stock updates to patches, and return the items whose status differs from the saved state."""
    folder = resolve_output_folder(spark, output_dir)
    job = IntradayDelta(
        spark, folder, read_settings(spark, data_dir), read_baseline(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "variant_updates"))


def stream_variant_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each variant's latest stock and price, handling late and duplicate updates."""
    job = VariantUpsert(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "variant_updates"))


def stream_hourly_stock_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count stock updates, sell-outs and late arrivals per shop and hour, to help schedule intraday patches."""
    job = HourlyStockActivity(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "variant_updates"))


def stream_stock_flapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect variants that flap between available and sold out, since each transition requires a patch."""
    job = StockFlapping(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "variant_updates"))


def stream_snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming snapshots into a cumulative item catalog, and log their changes."""
    job = SnapshotChanges(spark, resolve_output_folder(spark, output_dir))
    # A snapshot may span files, and splitting it across micro-batches would look like a mass removal.
    return job.catch_up(stream_table(spark, data_dir, "saved_states", batch_files=None))


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest bulk export lines into a typed variant table, and reconcile line counts per shop."""
    job = ExportIngest(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "export_lines"))


def stream_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming feed rows, and maintain a deduplicated table of each item's first valid row."""
    job = FeedValidation(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_log_redaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redaction: Redaction = SAMPLE_REDACTION,
) -> DataFrame:
    """Redact incoming log messages, store only the redacted text, and count leaks per day."""
    job = LogRedaction(spark, resolve_output_folder(spark, output_dir), redaction)
    return job.catch_up(stream_table(spark, data_dir, "log_messages"))
