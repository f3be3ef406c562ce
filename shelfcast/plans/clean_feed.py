"""Clean and deliver a feed produced by another tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.outcomes import (
    REJECTED_FILTER,
    WRITTEN_FILTER,
    mark_duplicates,
    find_duplicate_items,
    validate_records,
)
from shelfcast.operators.skew import repartition_if_small
from shelfcast.sinks.delivery import deliver
from shelfcast.sinks.formats import read_feeds
from shelfcast.sinks.live_feeds import LiveFeeds
from shelfcast.sinks.shard_files import write_shard_files
from shelfcast.storage.folders import next_number
from shelfcast.storage.tables import materialize_to_storage, write_once


@dataclass(frozen=True)
class CleanedFeed:
    """Views over all records, each with its ``problems``, ``outcome``, ``reason`` and ``kept_record_id``."""

    records: DataFrame

    def feed(self) -> DataFrame:
        return self.records.filter(WRITTEN_FILTER)

    def quarantine(self) -> DataFrame:
        return self.records.filter(REJECTED_FILTER)


def clean_feed(records: DataFrame, folder: str) -> CleanedFeed:
    """Validate and deduplicate records, keeping the first valid one per item, and write them partitioned by outcome.

    ``outcome=written`` is the clean feed; ``outcome=invalid`` and ``outcome=duplicate`` are the quarantine.
    """

    def classify_records() -> DataFrame:
        validated = materialize_to_storage(
            validate_records(repartition_if_small(records, "record_id")), "screened"
        )
        marked = mark_duplicates(
            validated, find_duplicate_items(validated, "record_id"), "record_id"
        )
        return marked.withColumnRenamed("first_claim", "kept_record_id")

    return CleanedFeed(
        write_once(
            records.sparkSession, folder, classify_records, partition_by=["outcome"]
        )
    )


def deliver_feed(
    feed: DataFrame, settings: DataFrame, folder: str, drop_folder: str
) -> DataFrame:
    """Write and deliver the shard files of a clean feed, and return one row per delivered file.

    Each call is a new run that replaces the previous run's files.
    ``records`` counts the rows read back from the drop folder, so it reflects what the receiver will read.
    """
    spark = feed.sparkSession
    feeds = LiveFeeds(spark, folder)
    run = next_number(spark, feeds.files_folder)
    manifest = write_shard_files(feed, settings, feeds.folder_of(run))
    attempts = deliver(
        manifest, feeds.folder_of(run), drop_folder, feeds.files(before=run)
    )
    delivered = manifest.join(attempts.filter("error IS NULL"), "shop_id", "left_semi")
    feeds.switch_to(run, delivered)
    row_counts = (
        read_feeds(spark, drop_folder)
        .groupBy("shop_id", "file_name")
        .agg(F.count("*").alias("found"))
    )
    files = delivered.join(row_counts, ["shop_id", "file_name"], "left")
    return files.selectExpr(
        "shop_id",
        "file_name",
        "coalesce(found, 0) AS records",
        "bytes",
        "file_sha256",
        "content_sha256",
    )
