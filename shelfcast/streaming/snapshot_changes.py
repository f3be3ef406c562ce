"""Change data capture from a landing directory of full snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.diff import CHANGE_FLAGS, changes, pair_consecutive_snapshots
from shelfcast.operators.skew import of_shops
from shelfcast.operators.snapshots import (
    COMPARED_FIELDS,
    build_snapshot_timeline,
    snapshots,
    unpack_state,
)
from shelfcast.schemas import BIGINT, BOOLEAN, ITEM_KEY, TEXT, TIMESTAMP, struct
from shelfcast.storage.tables import AppendTable, KeyedTable, materialize_to_storage
from shelfcast.streaming.job import StreamJob

_COMPARED_FIELDS_SCHEMA = struct(**dict.fromkeys(COMPARED_FIELDS, TEXT))
_EVENT_SCHEMA = struct(
    struct(shop_id=BIGINT, item_id=TEXT, saved_at=TIMESTAMP, change=TEXT),
    _COMPARED_FIELDS_SCHEMA,
    **dict.fromkeys(CHANGE_FLAGS, BOOLEAN),
)
_ITEM_SCHEMA = struct(
    struct(shop_id=BIGINT, item_id=TEXT, listed=BOOLEAN),
    _COMPARED_FIELDS_SCHEMA,
    events=BIGINT,
    last_event_at=TIMESTAMP,
)


class SnapshotChanges(StreamJob):
    """Logs each snapshot's inserts, updates and deletes, and merges them into a catalog of every item ever seen.

    Each snapshot must arrive complete, and in chronological order per shop. A batch may contain several snapshots.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.change_log = AppendTable(spark, f"{folder}/change_log", _EVENT_SCHEMA)
        self.catalog = KeyedTable(
            spark, f"{folder}/catalog", _ITEM_SCHEMA, ITEM_KEY, merge=_merge_item_events
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return snapshots(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        timeline_df = materialize_to_storage(
            build_snapshot_timeline(batch_df), "calendar"
        )
        shops_df = timeline_df.filter("age = 0").select("shop_id")
        catalog_df = self.catalog.read(
            before=batch_id, narrow=partial(of_shops, shops=shops_df)
        )
        events_df = changes(
            pair_consecutive_snapshots(
                unpack_state(batch_df),
                timeline_df,
                standing=catalog_df.filter("listed"),
            )
        )
        flattened_df = events_df.withColumn("last", F.coalesce("new", "old")).select(
            "*", "last.*"
        )
        logged_df = self.change_log.append(flattened_df, batch_id)
        updates_df = logged_df.selectExpr(
            "*",
            "change != 'removed' AS listed",
            "1 AS events",
            "saved_at AS last_event_at",
        )
        self.catalog.upsert(_merge_item_events(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.catalog.read()


def _merge_item_events(rows: DataFrame) -> DataFrame:
    latest_event = F.max(F.struct("last_event_at", "listed", *COMPARED_FIELDS)).alias(
        "last"
    )
    return (
        rows.groupBy(*ITEM_KEY)
        .agg(latest_event, F.sum("events").alias("events"))
        .select(*ITEM_KEY, "last.*", "events")
    )
