"""Exact stock reading counts that tolerate late and duplicate events.

No watermark is set, because it would drop very late rows. Past readings stay in the on-disk state store, where
each batch looks up only its own keys. This state is unbounded; to discard old readings, use a new job directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.clock import utc_hour
from shelfcast.operators.fields import is_for_sale, is_oversold
from shelfcast.operators.readings import (
    SEGMENT_SCHEMA,
    get_item_readings,
    merge_segments,
    build_slice_segments,
)
from shelfcast.schemas import BIGINT, ITEM_KEY, TEXT, TIMESTAMP, struct
from shelfcast.storage.tables import KeyedTable, materialize_to_storage
from shelfcast.streaming.job import StreamJob

LATE_AFTER_SECONDS = 600
MIN_FLIPS = 3

_HOUR_KEY = ["shop_id", "hour_start"]
_HOUR_COUNTERS = ("readings", "not_for_sale", "oversold", "late")


class HourlyStockActivity(StreamJob):
    """Counts readings per shop and UTC hour. Late readings update the hour of their event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = struct(
            shop_id=BIGINT,
            hour_start=TIMESTAMP,
            **dict.fromkeys(_HOUR_COUNTERS, BIGINT),
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, _HOUR_KEY, merge=_sum_hourly_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flag_columns = (
            condition.cast("int").alias(name)
            for name, condition in _build_hourly_conditions().items()
        )
        flagged_df = stream_df.select(
            "update_id",
            "shop_id",
            utc_hour("observed_at").alias("hour_start"),
            *flag_columns,
        )
        return flagged_df.dropDuplicates(["update_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first, so the state store is updated even if the upsert is skipped for a replayed batch.
        self.hours.upsert(
            materialize_to_storage(_sum_hourly_counts(batch_df), "hours"), batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class StockFlapping(StreamJob):
    """Counts availability flips per item in short time slices. A new reading recomputes only its own slice."""

    def __init__(self, spark: SparkSession, folder: str, min_flips: int = MIN_FLIPS):
        super().__init__(spark, folder)
        self.min_flips = min_flips
        schema = struct(
            struct(shop_id=BIGINT, item_id=TEXT, slice=TIMESTAMP), SEGMENT_SCHEMA
        )
        self.slices = KeyedTable(
            spark, f"{folder}/slices", schema, [*ITEM_KEY, "slice"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_slice_segments(get_item_readings(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slices.upsert(materialize_to_storage(batch_df, "slices"), batch_id)

    def result(self) -> DataFrame:
        """Return items with at least ``min_flips`` flips, with their counts, last flip time and current status."""
        flapping_df = merge_segments(self.slices.read(), ITEM_KEY).filter(
            F.col("flips") >= self.min_flips
        )
        return flapping_df.select(
            *ITEM_KEY, "readings", "flips", "last_flip_at", "for_sale"
        )


def _build_hourly_conditions() -> dict[str, Column]:
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("observed_at")
        > LATE_AFTER_SECONDS * 1_000_000
    )
    return dict(
        zip(
            _HOUR_COUNTERS,
            (F.lit(True), ~is_for_sale(), is_oversold(), is_late),
            strict=True,
        )
    )


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in _HOUR_COUNTERS)
    )
