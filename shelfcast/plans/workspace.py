"""Storage layout shared by sync runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import run_concurrently
from shelfcast.sinks.live_feeds import LiveFeeds
from shelfcast.sinks.state_store import StateStore
from shelfcast.storage import folders

# Run subfolder that holds the variant outcome tables.
ACCOUNTED = "accounted"


class Workspace:
    """Persistent storage for sync runs under a single root. Concurrent runs are not supported.

    ``runs/<run>/``    each run's tables, from the validated rows to the report
    ``feeds/``         each run's shard files, and the index of live files
    ``state/``         each shop's saved state
    ``rejects/``       each shop's latest reject report
    ``outbox/<run>/``  patch requests
    ``notices/<run>/`` each shop's completion notice
    ``drop/``          the files that the receiver picks up, unless overridden by ``drop_folder``
    """

    def __init__(self, spark: SparkSession, root: str, drop_folder: str | None = None):
        self.spark = spark
        self.root = root
        self.drop_folder = drop_folder or f"{root}/drop"
        self.rejects_folder = f"{root}/rejects"
        self.feeds = LiveFeeds(spark, f"{root}/feeds")
        self.state = StateStore(spark, f"{root}/state")

    def run_folder(self, run_name: str) -> str:
        return f"{self.root}/runs/{run_name}"

    def outbox_folder(self, run_name: str) -> str:
        return f"{self.root}/outbox/{run_name}"

    def notices_folder(self, run_name: str) -> str:
        return f"{self.root}/notices/{run_name}"

    def finished_runs(self, prefix: str) -> int:
        """Count the runs whose name starts with ``prefix`` and that have written their report."""
        run_names = (
            name
            for name in folders.list_children(self.spark, f"{self.root}/runs")
            if name.startswith(prefix)
        )
        return sum(
            folders.exists(self.spark, f"{self.run_folder(name)}/report")
            for name in run_names
        )

    def clear_staging(self, run_name: str) -> None:
        """Remove uncommitted staging output left by an interrupted attempt of the given run."""
        table_dirs = (
            self.run_folder(run_name),
            f"{self.run_folder(run_name)}/{ACCOUNTED}",
        )
        output_dirs = (
            self.feeds.folder_of(run_name),
            self.outbox_folder(run_name),
            self.notices_folder(run_name),
        )
        store_dirs = (
            self.state.items_folder,
            self.state.index.folder,
            self.feeds.index.folder,
        )
        for parent in (
            *table_dirs,
            *output_dirs,
            *store_dirs,
            self.rejects_folder,
            self.drop_folder,
        ):
            folders.clear_staging(self.spark, parent, run_name)

    def status(self, shops: DataFrame) -> DataFrame:
        """Add each shop's current ``live_items``, ``in_stock`` and ``state_items`` counts."""
        feeds, baseline = run_concurrently(
            self.spark, self.feeds.read, self.state.baseline
        )
        state_counts = baseline.groupBy("shop_id").agg(
            F.count("*").alias("state_items")
        )
        return (
            with_feed_counts(shops, feeds)
            .join(state_counts, "shop_id", "left")
            .fillna(0, ["state_items"])
        )


def with_feed_counts(shops: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each shop's total (``live_items``) and ``in_stock`` item counts from the feeds."""
    in_stock = F.expr("count_if(availability = 'in_stock') AS in_stock")
    feed_counts = feeds.groupBy("shop_id").agg(
        F.count("*").alias("live_items"), in_stock
    )
    return shops.join(feed_counts, "shop_id", "left").fillna(
        0, ["live_items", "in_stock"]
    )
