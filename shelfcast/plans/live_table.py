"""A table that mirrors the receiver's state: the latest full snapshot with all subsequent patches applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.delta import apply_patches
from shelfcast.operators.snapshots import COMPARED_FIELDS
from shelfcast.schemas import BIGINT, BOOLEAN, ITEM_KEY, TEXT, struct
from shelfcast.storage.tables import KeyedTable

_ITEM_SCHEMA = struct(
    shop_id=BIGINT,
    item_id=TEXT,
    **dict.fromkeys(COMPARED_FIELDS, TEXT),
    patched=BOOLEAN
)


class LiveTable:
    """An item table initialized from a snapshot. Each push is a single upsert that writes only the patched items."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, _ITEM_SCHEMA, ITEM_KEY)

    def load(self, snapshot: DataFrame) -> None:
        self.table.upsert(snapshot.withColumn("patched", F.lit(False)), 0)

    def merge(self, patches: DataFrame, push_no: int) -> None:
        """Apply a push's patches without inserting or deleting rows. ``push_no`` starts at 1."""
        updated = apply_patches(self.table.read(before=push_no), patches)
        self.table.upsert(updated.withColumn("patched", F.lit(True)), push_no)

    def compare_with(self, current: DataFrame) -> DataFrame:
        """Return the table with a ``stale`` flag for items that are missing or different in ``current``."""
        values = F.struct(*COMPARED_FIELDS)
        joined = self.table.read().join(
            current.select(*ITEM_KEY, values.alias("current")), ITEM_KEY, "left"
        )
        return joined.withColumn("stale", ~F.equal_null(values, "current")).drop(
            "current"
        )
