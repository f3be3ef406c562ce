"""The outbox: one JSON file per patch request, stored as ``shop_id=<id>/<chunk_no>-<idempotency key>.json``.

The idempotency key is a hash of the payload, so rewriting the same patches produces the same files and
resending a file is safe.
"""

import posixpath
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.json_text import json_string
from shelfcast.functions.paths import path_segment, shop_file_path, source_file_shop_id
from shelfcast.operators.delta import assign_chunks
from shelfcast.operators.skew import join_lookup, with_position
from shelfcast.schemas import BOOLEAN, PRODUCT_KEY, TEXT, struct
from shelfcast.sinks.named_files import ROWS_PER_PART, concat_files, write_named_files
from shelfcast.spec import PRODUCTS_PER_PATCH
from shelfcast.storage.folders import staging_folder
from shelfcast.storage.tables import materialize_to_storage

KEY_DIGITS = 32

_VARIANT_SCHEMA = struct(
    availability=struct(available=BOOLEAN, status=TEXT), id=TEXT, title=TEXT
)
# Quotes are escaped inside JSON strings, so these delimiters can't occur in an id or a title.
_VARIANT_START = '{"availability": '
_PRODUCT_START = '{"id": '


def write_outbox(
    patches: DataFrame,
    folder: str,
    chunk_size: int = PRODUCTS_PER_PATCH,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Write the patches as request files and return one row per request with its summary, idempotency key and ``path``.

    Each patch is serialized as a payload fragment. The fragments are sorted and streamed to the file,
    so neither a request nor a product is ever aggregated into a single value. A request with more than
    ``rows_per_part`` patches is sorted and written in parallel, then hashed by a single task.
    """
    patches = materialize_to_storage(patches, "patches")
    products = materialize_to_storage(
        assign_chunks(patches, chunk_size).withColumn("path", _stem()), "chunks"
    )
    requests = products.groupBy("shop_id", "chunk_no", "path").agg(
        F.count("*").cast("int").alias("products"),
        F.sum("variants").alias("variants"),
        F.min_by("group_id", "slot").alias("first_group_id"),
        F.max_by("group_id", "slot").alias("last_group_id"),
    )
    is_oversized = F.col("chunk_variants") > rows_per_part
    written_files = write_named_files(
        _stretches(patches, products.filter(~is_oversized)),
        folder,
        ["place"],
        _name_with_idempotency_key,
    )
    if not products.filter(is_oversized).isEmpty():
        written_files = written_files.union(
            _write_in_parts(
                _stretches(patches, products.filter(is_oversized)),
                folder,
                rows_per_part,
            )
        )
    keyed_requests = requests.join(
        written_files.selectExpr(
            "path", f"left(sha256, {KEY_DIGITS}) AS idempotency_key"
        ),
        "path",
    )
    return keyed_requests.selectExpr(
        "* EXCEPT (path)", "concat(path, '-', idempotency_key, '.json') AS path"
    )


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requests under ``folder`` as one row per patch, with its ``chunk_no`` and ``push`` name.

    Requests are split before each variant, so none is held as a single value and large ones are read in parallel.
    Each variant belongs to the nearest preceding product, either in the same file block or in an earlier one.
    """
    product_json = F.concat(
        F.lit(_PRODUCT_START),
        F.substring_index("value", _PRODUCT_START, -1),
        F.lit("]}"),
    )
    fragments = spark.read.text(
        folder, lineSep=_VARIANT_START, recursiveFileLookup=True
    ).select(
        source_file_shop_id().alias("shop_id"),
        F.substring_index(path_segment(1), "-", 1).cast("bigint").alias("chunk_no"),
        path_segment(3).alias("push"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.when(
            F.col("value").endswith("["), F.from_json(product_json, "id string")["id"]
        ).alias("opened"),
        "value",
    )
    blocks = fragments.groupBy("file", "block").agg(
        F.expr("max_by(opened, nvl2(opened, place, NULL)) AS opened")
    )
    preceding_products = blocks.select(
        "file", "block", _last_opened(["file"], "block").alias("inherited")
    )
    product_fragments = fragments.join(
        preceding_products, ["file", "block"]
    ).withColumn(
        "group_id", F.coalesce(_last_opened(["file", "block"], "place"), "inherited")
    )
    variant = F.from_json(
        F.concat(F.lit(_VARIANT_START), "value"), _VARIANT_SCHEMA, {"mode": "FAILFAST"}
    )
    return (
        product_fragments.filter("group_id IS NOT NULL")
        .withColumn("variant", variant)
        .selectExpr(
            "shop_id",
            "variant.id AS item_id",
            "group_id",
            "variant.availability.status",
            "variant.availability.available",
            "variant.title",
            "chunk_no",
            "push",
        )
    )


def _last_opened(partition_cols: list[str], order_col: str) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("opened", ignorenulls=True).over(preceding_rows)


def _stretches(patches: DataFrame, products: DataFrame) -> DataFrame:
    """Return the payload fragments of the products' requests as ``text``, with ``place`` as the sort key."""
    chunked_patches = join_lookup(patches, products, PRODUCT_KEY, spread="item_id")
    variant_fragments = chunked_patches.select(
        "path",
        F.struct("slot", "item_id").alias("place"),
        _payload_fragment().alias("text"),
    )
    # A request never has more products than variants, so this slot sorts after every product's slot.
    closing_fragments = products.filter("slot = 0").selectExpr(
        "path", "struct(chunk_variants AS slot, '' AS item_id)", "']}]}'"
    )
    return variant_fragments.union(closing_fragments)


def _write_in_parts(fragments: DataFrame, folder: str, rows_per_part: int) -> DataFrame:
    with staging_folder(fragments.sparkSession, folder) as parts_folder:
        part_prefix = F.expr(
            f"format_string('{posixpath.basename(parts_folder)}/%012d/', position div {rows_per_part})"
        )
        numbered_fragments = with_position(fragments, ["path"], "place").withColumn(
            "path", F.concat(part_prefix, "path")
        )
        part_files = write_named_files(numbered_fragments, folder, ["position"])
        return concat_files(
            part_files,
            F.substring_index("path", "/", -2),
            folder,
            _name_with_idempotency_key,
        )


def _stem() -> Column:
    return shop_file_path(F.format_string("%06d", "chunk_no"))


def _name_with_idempotency_key(stem: str, sha256: str) -> str:
    return f"{stem}-{sha256[:KEY_DIGITS]}.json"


@cache
def _payload_fragment() -> Column:
    """Serialize a variant as JSON with sorted keys, prefixed by any separator or enclosing JSON that precedes it."""
    product_prefix = F.when(F.col("slot") == 0, '{"products": [').otherwise("]}, ")
    product_header = F.format_string(
        '%s{"id": %s, "variants": [', product_prefix, json_string("group_id")
    )
    variant_prefix = F.when(
        F.col("item_id") == F.col("first_item_id"), product_header
    ).otherwise(", ")
    return F.concat_ws(
        "",
        variant_prefix,
        F.format_string(
            '{"availability": {"available": %s, "status": "%s"}, "id": ',
            "available",
            "status",
        ),
        json_string("item_id"),
        F.concat(F.lit(', "title": '), json_string("title")),
        F.lit("}"),
    )
