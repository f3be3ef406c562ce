"""Assign the items of a shop's feed to a fixed set of shard files.

The receiver expects an item to stay in the same file across runs, so items are sharded by id only.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.text import ColumnOrName
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import ITEM_KEY

_EXTENSION_PATTERN = r"\.(?:{})\z".format("|".join(map(re.escape, spec.OUTPUT_FORMATS)))


def routing_byte() -> Column:
    """Return the first byte of the SHA-1 hash of ``item_id``."""
    return F.expr("int(conv(left(sha1(item_id), 2), 16, 10))")


def shard_index() -> Column:
    """Return the zero-based shard index of ``item_id`` for the given ``shard_count``."""
    return routing_byte() % F.col("shard_count")


def shard_file_name(shard: ColumnOrName = "shard") -> Column:
    """Return ``remote_filename``, with the ``shard`` index before the extension if the shop has multiple shards."""
    name = F.col("remote_filename")
    extension = F.regexp_extract(name, _EXTENSION_PATTERN, 0)
    numbered = F.format_string(
        "%s-%04d%s",
        F.left(name, F.length(name) - F.length(extension)),
        shard,
        extension,
    )
    return F.when(F.col("shard_count") > 1, numbered).otherwise(name)


def list_shards(settings: DataFrame) -> DataFrame:
    """Explode shop settings into one row per ``shard`` with its ``file_name``, skipping invalid shard counts."""
    shards = _filter_valid_shard_counts(settings).withColumn(
        "shard", F.expr("explode(sequence(0, shard_count - 1))")
    )
    return shards.withColumn("file_name", shard_file_name())


def route_items(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Assign a ``shard`` and ``file_name`` to each distinct item."""
    shops = _filter_valid_shard_counts(settings).select(
        "shop_id", "shard_count", "remote_filename"
    )
    items = join_lookup(_distinct_items(records), shops, ["shop_id"], spread="item_id")
    return items.withColumn("shard", shard_index()).select(
        *ITEM_KEY, "shard", shard_file_name().alias("file_name")
    )


def check_shard_sizes(
    records: DataFrame, settings: DataFrame, limit: int = spec.MAX_SHARD_ITEMS
) -> DataFrame:
    """Compute each shard's size and the minimum shard count that keeps all of a shop's shards within ``limit``.

    Routing uses a single hash byte, so a 256-bucket histogram per shop gives the sizes for any shard count.
    """
    histograms = (
        _distinct_items(records)
        .groupBy("shop_id", routing_byte().alias("byte"))
        .count()
        .groupBy("shop_id")
        .agg(
            F.collect_list(F.struct("byte", "count")).alias("histogram"),
            F.sum("count").alias("total"),
        )
    )

    def compute_size(shard: Column, shard_count: Column) -> Column:
        counts = F.filter(
            "histogram", lambda bucket: bucket["byte"] % shard_count == shard
        )["count"]
        return F.coalesce(
            F.aggregate(
                counts, F.lit(0).cast("bigint"), lambda total, count: total + count
            ),
            F.lit(0),
        )

    def update_min_shards(acc: Column, shard_count: Column) -> Column:
        fits = F.forall(
            F.sequence(F.lit(0), shard_count - 1),
            lambda shard: compute_size(shard, shard_count) <= limit,
        )
        return F.coalesce(acc, F.when(fits, shard_count))

    min_shards = F.aggregate(
        F.sequence(F.lit(1), F.lit(spec.MAX_SHARDS)),
        F.lit(None).cast("int"),
        update_min_shards,
    )
    return (
        list_shards(
            settings.join(histograms, "shop_id", "left").withColumn(
                "needed_shards", min_shards
            )
        )
        .withColumn("items", compute_size(F.col("shard"), F.col("shard_count")))
        .selectExpr(
            "shop_id",
            "shard",
            "items",
            "items / coalesce(total, 1) AS share",
            f"items > {limit} AS over_limit",
            "needed_shards",
        )
    )


def _filter_valid_shard_counts(settings: DataFrame) -> DataFrame:
    return settings.filter(f"shard_count BETWEEN 1 AND {spec.MAX_SHARDS}")


def _distinct_items(records: DataFrame) -> DataFrame:
    return records.filter("item_id != ''").select(*ITEM_KEY).distinct()
