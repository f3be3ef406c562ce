"""Per-shop run notifications, written to ``shop_id=<id>/notice.json`` for a chat or email relay to pick up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.paths import shop_file_path, source_file_shop_id
from shelfcast.schemas import BIGINT, DOUBLE, TEXT, TEXT_ARRAY, struct
from shelfcast.sinks.named_files import write_named_files

NOTICE_NAME = "notice.json"

_NOTICE_SCHEMA = struct(
    shop=TEXT,
    verdict=TEXT,
    detail=TEXT,
    top_reasons=ArrayType(struct(reason=TEXT, rejects=BIGINT)),
    largest_shard=BIGINT,
    oversized_files=TEXT_ARRAY,
    duration_seconds=DOUBLE,
)


def write_notices(report: DataFrame, folder: str) -> DataFrame:
    """Write a notice from the run report for each shop with a valid config, whether it published or was halted."""
    processed_shops = report.filter("verdict != 'bad_config'").withColumn(
        "top_reasons", F.col("reason_counts")
    )
    notices = processed_shops.select(
        shop_file_path(F.lit(NOTICE_NAME)).alias("path"),
        F.to_json(F.struct(*_NOTICE_SCHEMA.names)).alias("text"),
    )
    return write_named_files(notices, folder, order=[])


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    notices = spark.read.schema(_NOTICE_SCHEMA).json(
        folder, recursiveFileLookup=True, mode="FAILFAST"
    )
    return notices.select(source_file_shop_id().alias("shop_id"), "*")
