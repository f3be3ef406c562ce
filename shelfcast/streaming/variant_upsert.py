"""Streaming upserts of each variant's latest stock and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.readings import with_item_id
from shelfcast.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    ITEM_KEY,
    TEXT,
    TIMESTAMP,
    VARIANT_UPDATES,
    struct,
)
from shelfcast.storage.tables import AppendTable, KeyedTable
from shelfcast.streaming.job import StreamJob

_LATEST_READING_SCHEMA = struct(
    shop_id=BIGINT,
    item_id=TEXT,
    update_id=BIGINT,
    observed_at=TIMESTAMP,
    first_observed_at=TIMESTAMP,
    available_for_sale=BOOLEAN,
    inventory_quantity=INT,
    inventory_policy=TEXT,
    price=TEXT,
)


class VariantUpsert(StreamJob):
    """Upserts readings by event time, so a late or duplicate reading never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = KeyedTable(
            spark,
            f"{folder}/latest",
            _LATEST_READING_SCHEMA,
            ITEM_KEY,
            merge=_get_latest_readings,
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", VARIANT_UPDATES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_item_id(stream_df).withColumn(
            "first_observed_at", F.col("observed_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df.filter("item_id IS NULL"), batch_id)
        self.latest.upsert(
            _get_latest_readings(batch_df.filter("item_id IS NOT NULL")), batch_id
        )

    def result(self) -> DataFrame:
        return self.latest.read()


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    reading = F.struct(
        "observed_at",
        "update_id",
        "available_for_sale",
        "inventory_quantity",
        "inventory_policy",
        "price",
    )
    items_df = rows.groupBy(*ITEM_KEY).agg(
        F.max(reading).alias("latest"),
        F.min("first_observed_at").alias("first_observed_at"),
    )
    return items_df.select(*ITEM_KEY, "latest.*", "first_observed_at")
