"""A short per-shop CSV report of the rows rejected from the feed, for the owner to fix in the store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.paths import shop_file_path, source_file_shop_id
from shelfcast.functions.text import truncate_text
from shelfcast.operators.skew import first_n_per_key
from shelfcast.schemas import TEXT, struct
from shelfcast.sinks.formats import CSV_READ_OPTIONS, csv_line
from shelfcast.sinks.named_files import write_named_files

MAX_REPORT_ROWS = 200
REPORT_TITLE_LIMIT = 120
REPORT_NAME = "rejects.csv"

_LINE_SCHEMA = struct(item_id=TEXT, title=TEXT, reason=TEXT)


def write_reject_reports(
    rejects: DataFrame, shops: DataFrame, folder: str
) -> DataFrame:
    """Write each given shop's first ``MAX_REPORT_ROWS`` rejects in fetch order. Shops without rejects get no file."""
    first_rejects = first_n_per_key(
        rejects, ["shop_id"], "fetch_seq", MAX_REPORT_ROWS
    ).join(shops, "shop_id", "left_semi")
    line = csv_line(
        F.struct("item_id", truncate_text("title", REPORT_TITLE_LIMIT), "reason")
    )
    header = F.when(F.col("position") == 1, ",".join(_LINE_SCHEMA.names) + "\n")
    lines = first_rejects.select(
        shop_file_path(F.lit(REPORT_NAME)).alias("path"),
        "position",
        F.concat_ws("", header, line).alias("text"),
    )
    return write_named_files(lines, folder, order=["position"])


def read_reject_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of every shop's report, with their ``position`` in the file."""
    reports = (
        spark.read.schema(_LINE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(folder, recursiveFileLookup=True)
    )
    # Each file is read sequentially by a single task, so row ids increase in file order.
    lines = reports.select(
        source_file_shop_id().alias("shop_id"),
        F.monotonically_increasing_id().alias("row_id"),
        "*",
    )
    position = F.row_number().over(Window.partitionBy("shop_id").orderBy("row_id"))
    return lines.select("shop_id", position.alias("position"), *_LINE_SCHEMA.names)
