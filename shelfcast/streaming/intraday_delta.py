"""Incremental availability patches, derived from stock readings between full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.identifiers import id_number
from shelfcast.operators.delta import is_available
from shelfcast.operators.fields import availability
from shelfcast.operators.readings import get_item_readings
from shelfcast.operators.settings import with_settings
from shelfcast.schemas import BIGINT, BOOLEAN, INT, ITEM_KEY, TEXT, TIMESTAMP, struct
from shelfcast.sinks.outbox import write_outbox
from shelfcast.storage.tables import AppendTable, KeyedTable, materialize_to_storage
from shelfcast.streaming.job import StreamJob

_PUBLISHED_SCHEMA = struct(
    shop_id=BIGINT,
    item_id=TEXT,
    group_id=TEXT,
    status=TEXT,
    available=BOOLEAN,
    observed_at=TIMESTAMP,
    saved_status=TEXT,
)
# The status published in batch ``told_in``, plus the context needed to evaluate the item's next reading.
_STATUS_STATE_SCHEMA = struct(
    told_in=BIGINT,
    told_status=TEXT,
    saved_at=TIMESTAMP,
    saved_status=TEXT,
    shop=struct(oversell_availability=TEXT, preorder_lead_days=INT),
)
_BASELINE_BATCH_ID = -1


class IntradayDelta(StreamJob):
    """Emits a patch whenever the status of an item's latest reading differs from its last published status.

    The state store holds each item's latest reading and last published status. The latter comes from a log that the
    job both writes and streams: it is seeded once with the baseline, then each batch appends its patches for the next
    batch to consume. As a result, no batch rescans the baseline or earlier output, and no late rows are dropped.

    The job directory is tied to one baseline; use a new one after each full snapshot. Each batch's requests are
    written to ``outbox/<batch id>/`` and must be sent in batch order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings_df: DataFrame,
        baseline_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self.outbox_folder = f"{folder}/outbox"
        self.published = KeyedTable(
            spark, f"{folder}/published", _PUBLISHED_SCHEMA, ITEM_KEY
        )
        self.told = AppendTable(
            spark,
            f"{folder}/told",
            struct(_STATUS_STATE_SCHEMA, shop_id=BIGINT, item_id=TEXT),
        )
        enriched_df = with_settings(
            baseline_df,
            settings_df.select("shop_id", *_STATUS_STATE_SCHEMA["shop"].dataType.names),
            spread="item_id",
        )
        seed_df = enriched_df.selectExpr(
            *ITEM_KEY,
            f"{_BASELINE_BATCH_ID}L AS told_in",
            "availability AS told_status",
            "saved_at",
            "availability AS saved_status",
            "struct(shop.oversell_availability, shop.preorder_lead_days) AS shop",
        )
        self.told.append(seed_df, _BASELINE_BATCH_ID)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        stock_columns = ("available_for_sale", "inventory_quantity", "inventory_policy")
        reading = F.struct(
            "observed_at", "update_id", "product_id", *stock_columns
        ).alias("reading")
        status_log_df = self.spark.readStream.schema(self.told.schema).parquet(
            self.told.folder, recursiveFileLookup=True
        )
        published_df = status_log_df.select(
            *ITEM_KEY, F.struct(*_STATUS_STATE_SCHEMA.names).alias("shown")
        )
        events_df = (
            get_item_readings(stream_df)
            .select(*ITEM_KEY, reading)
            .unionByName(published_df, allowMissingColumns=True)
        )
        items_df = events_df.groupBy(*ITEM_KEY).agg(
            F.max("reading").alias("latest"), F.max("shown").alias("shown")
        )
        return items_df.select(*ITEM_KEY, "latest.*", "shown.*").filter(
            "observed_at > saved_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first, so the stateful aggregation runs exactly once and to completion.
        current_df = (
            materialize_to_storage(batch_df, "readings")
            .withColumns(
                {
                    "group_id": F.coalesce(id_number("product_id"), "item_id"),
                    "status": availability(),
                }
            )
            .withColumn("available", is_available("status"))
        )
        patches_df = current_df.filter("status != told_status")
        if not patches_df.isEmpty():
            write_outbox(
                patches_df.selectExpr(
                    *ITEM_KEY,
                    "group_id",
                    "status",
                    "available",
                    "string(NULL) AS title",
                ),
                f"{self.outbox_folder}/{batch_id:012d}",
            )
            status_log_df = patches_df.withColumns(
                {
                    "told_in": F.lit(batch_id).cast(BIGINT),
                    "told_status": F.col("status"),
                }
            )
            self.told.append(status_log_df, batch_id)
        self.published.upsert(current_df, batch_id)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a long-running query that triggers at the given interval, or as soon as data arrives.

        An ``availableNow`` trigger lists its input only once, so batches would miss the patches of earlier batches.
        """
        return super().start(stream_df, every or "0 seconds")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        query = self.start(stream_df)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return the items whose latest published status differs from the baseline."""
        return (
            self.published.read().filter("status != saved_status").drop("saved_status")
        )
