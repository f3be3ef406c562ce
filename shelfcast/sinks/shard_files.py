"""Write each shop's feed as a fixed set of byte-reproducible files: one per shard, including empty shards."""

import posixpath
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.paths import safe_file_name, shop_file_path
from shelfcast.functions.rules import look_up
from shelfcast.operators.sharding import shard_file_name, shard_index
from shelfcast.operators.skew import join_lookup
from shelfcast.sinks import formats
from shelfcast.sinks.named_files import ROWS_PER_PART, concat_files, write_named_files
from shelfcast.spec import FEED_FIELDS
from shelfcast.storage import folders
from shelfcast.storage.tables import materialize_to_storage


def write_shard_files(
    feed: DataFrame,
    settings: DataFrame,
    folder: str,
    rows_per_part: int = ROWS_PER_PART,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write the feed of each shop in ``settings`` that has rows, and return the manifest.

    The manifest has one row per file: ``shop_id``, ``file_name``, ``path`` relative to ``folder``, ``records``,
    ``bytes``, ``file_sha256``, the ``content_sha256`` of all the shop's files, and an ``error`` if the file couldn't
    be renamed to its final path. Items must be unique. Rows of shops not in ``settings`` are ignored.

    No task sorts or gzips more than about ``rows_per_part`` rows per file: larger shards are written as part files
    and then concatenated. Compressed Parquet parts can't be concatenated, so one task compresses the whole file.
    Planning needs each shop's row count; pass ``sizes`` (shop_id, count) if it is already known.
    """
    sizes = feed.groupBy("shop_id").count() if sizes is None else sizes
    shops = materialize_to_storage(
        _plan_shops(settings.join(sizes, "shop_id"), rows_per_part), "file-plan"
    )
    file_plan = shops.select(
        "*", F.posexplode("file_names").alias("shard", "file_name")
    ).withColumn("path", _shard_path())
    with folders.staging_folder(feed.sparkSession, folder) as parts_folder:
        parts_prefix = posixpath.basename(parts_folder)
        written_files = write_named_files(
            _encode(feed, shops, file_plan, parts_prefix),
            folder,
            ["item_id"],
            list_errors=True,
        )
        part_files = written_files.filter(F.col("path").startswith(parts_prefix))
        if not part_files.isEmpty():
            target_files = file_plan.select(
                _part_name().alias("name"),
                F.col("path").alias("whole"),
                _encoding(in_parts=False),
            )
            part_files = part_files.withColumn(
                "name", F.substring_index("path", "/", -1)
            ).join(target_files, "name")
            written_files = written_files.union(
                concat_files(part_files, F.col("whole"), folder, list_errors=True)
            )
    manifest = file_plan.join(written_files, "path").selectExpr(
        "shop_id",
        "file_name",
        "path",
        "rows - 1 AS records",
        "bytes",
        "sha256 AS file_sha256",
        "error",
    )
    shop_checksums = F.sort_array(
        F.collect_list(F.struct("file_name", "file_sha256")).over(
            Window.partitionBy("shop_id")
        )
    )
    return manifest.withColumn(
        "content_sha256", F.sha2(F.array_join(shop_checksums["file_sha256"], ""), 256)
    )


def _plan_shops(shops: DataFrame, rows_per_part: int) -> DataFrame:
    return (
        shops.withColumn(
            "file_names",
            F.transform(F.expr("sequence(0, shard_count - 1)"), shard_file_name),
        )
        .withColumn(
            "paths",
            F.transform(
                "file_names", lambda name: shop_file_path(safe_file_name(name))
            ),
        )
        .withColumn(
            "part_count", F.ceil(F.col("count") / F.col("shard_count") / rows_per_part)
        )
        .select(
            "shop_id",
            "shard_count",
            "file_names",
            "paths",
            "output_format",
            "part_count",
        )
    )


def _encode(
    feed: DataFrame, shops: DataFrame, file_plan: DataFrame, parts_prefix: str
) -> DataFrame:
    def build_file_columns(part_index: Column) -> list[Column]:
        in_parts = F.col("part_count") > 1
        path = F.when(
            in_parts, F.concat_ws("/", F.lit(parts_prefix), part_index, _part_name())
        ).otherwise(_shard_path())
        return [path.alias("path"), _encoding(in_parts)]

    sharded_feed = join_lookup(
        feed, shops.drop("file_names"), ["shop_id"], spread="item_id"
    ).withColumn("shard", shard_index())
    records = sharded_feed.select(
        *build_file_columns(F.pmod(F.xxhash64("item_id"), "part_count")),
        "item_id",
        _record_text().alias("text"),
        F.when(F.col("output_format") == "parquet", formats.cells()).alias("cells"),
    )
    # One extra row per file sorts first, holds the header (if any), and ensures empty shards still get a file.
    header_rows = file_plan.select(
        *build_file_columns(F.lit(0)), _header().alias("text")
    )
    return records.unionByName(header_rows, allowMissingColumns=True)


def _shard_path() -> Column:
    return F.expr("paths[shard]")


def _part_name() -> Column:
    return F.concat_ws("-", "shop_id", "shard")


def _encoding(in_parts: Column | bool) -> Column:
    encoding = (
        F.when(F.col("output_format") != "parquet", "gzip")
        .when(F.lit(in_parts), "arrow")
        .otherwise("parquet")
    )
    return encoding.alias("encoding")


@cache
def _record_text() -> Column:
    output_format = F.col("output_format")
    text = F.when(
        output_format == "jsonl.gz", F.concat(formats.json_line(), F.lit("\n"))
    )
    for format_name, separator in formats.SEPARATORS.items():
        text = text.when(
            output_format == format_name,
            formats.csv_line(formats.cell_texts(), separator),
        )
    return text


def _header() -> Column:
    headers = {
        format_name: separator.join(FEED_FIELDS) + "\n"
        for format_name, separator in formats.SEPARATORS.items()
    }
    return look_up(F.col("output_format"), headers)
