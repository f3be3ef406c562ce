"""Streaming validation of feed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.outcomes import (
    REJECTED_FILTER,
    WRITTEN_FILTER,
    validate_records,
)
from shelfcast.operators.skew import repartition_if_small
from shelfcast.operators.validation import PROBLEMS_TYPE
from shelfcast.schemas import BIGINT, FEED_RECORDS, FEED_ROW, ITEM_KEY, struct
from shelfcast.storage.tables import AppendTable, KeyedTable, materialize_to_storage
from shelfcast.streaming.job import StreamJob

_CLEAN_SCHEMA = struct(
    struct(shop_id=BIGINT, record_id=BIGINT), FEED_ROW, valid_rows=BIGINT
)
_QUARANTINE_SCHEMA = struct(FEED_RECORDS, problems=PROBLEMS_TYPE)


class FeedValidation(StreamJob):
    """Quarantines invalid rows and deduplicates valid ones by lowest ``record_id``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = KeyedTable(
            spark,
            f"{folder}/clean",
            _CLEAN_SCHEMA,
            ITEM_KEY,
            merge=_deduplicate_valid_rows,
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize_to_storage(
            validate_records(repartition_if_small(batch_df, "record_id")), "screened"
        )
        self.quarantine.append(validated_df.filter(REJECTED_FILTER), batch_id)
        self.clean.upsert(
            _deduplicate_valid_rows(
                validated_df.filter(WRITTEN_FILTER).withColumn("valid_rows", F.lit(1))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the deduplicated row for each item and its number of valid duplicates."""
        output_columns = ("record_id", "title", "price", "availability")
        return self.clean.read().selectExpr(
            *ITEM_KEY, *output_columns, "valid_rows - 1 AS duplicates"
        )


def _deduplicate_valid_rows(rows: DataFrame) -> DataFrame:
    values = F.struct(
        *(name for name in _CLEAN_SCHEMA.names if name not in (*ITEM_KEY, "valid_rows"))
    )
    items_df = rows.groupBy(*ITEM_KEY).agg(
        F.min_by(values, "record_id").alias("first"),
        F.sum("valid_rows").alias("valid_rows"),
    )
    return items_df.select(*ITEM_KEY, "first.*", "valid_rows")
