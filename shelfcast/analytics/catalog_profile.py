"""Catalog profiling for tuning settings: cardinality over time, price quantiles and frequent tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfcast.functions.lists import clean_strings
from shelfcast.functions.numbers import parse_amount
from shelfcast.functions.text import fold, null_as_empty, trim
from shelfcast.operators.skew import join_lookup
from shelfcast.operators.snapshots import item_product_id
from shelfcast.schemas import BIGINT, SNAPSHOT_KEY, TIMESTAMP, struct
from shelfcast.storage.tables import AppendTable

QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A sketch with 2^14 buckets has a standard error below 1%.
SKETCH_BITS = 14
FREQUENT_TAG_SHARE = 0.005


class CatalogCardinalitySketches:
    """Per-snapshot HyperLogLog sketches of items and products, for cumulative counts without rescanning history."""

    SCHEMA = struct(
        shop_id=BIGINT,
        saved_at=TIMESTAMP,
        items=BIGINT,
        item_sketch=BinaryType(),
        product_sketch=BinaryType(),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendTable(spark, folder, self.SCHEMA)

    def catch_up(self, items: DataFrame) -> None:
        """Build sketches for the snapshots that don't have one yet."""
        new_items = join_lookup(
            items,
            self.table.read().select(*SNAPSHOT_KEY),
            SNAPSHOT_KEY,
            spread="item_id",
            how="left_anti",
        )
        self.add(new_items, self.table.next_batch_id())

    def add(self, items: DataFrame, batch_id: int) -> None:
        """Build and append sketches. ``items`` must contain complete, unpacked snapshots."""
        # Hash the ids first because the sketch ignores empty strings.
        sketches = items.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg(F.xxhash64("item_id"), SKETCH_BITS).alias("item_sketch"),
            F.hll_sketch_agg(F.xxhash64(item_product_id()), SKETCH_BITS).alias(
                "product_sketch"
            ),
        )
        self.table.append(sketches, batch_id)

    def totals(self) -> DataFrame:
        """Estimate each shop's cumulative distinct counts of published items and products as of each snapshot."""
        cumulative_window = (
            Window.partitionBy("shop_id")
            .orderBy("saved_at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        estimates = (
            F.hll_sketch_estimate(
                F.hll_union_agg(f"{name}_sketch").over(cumulative_window)
            ).alias(f"{name}s_so_far")
            for name in ("item", "product")
        )
        return self.table.read().select(*SNAPSHOT_KEY, "items", *estimates)


def compute_price_quantiles(variants: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive prices per currency and top-level category."""
    top_category = null_as_empty(
        trim(F.substring_index("product.category.full_name", ">", 1))
    )
    prices = join_lookup(
        variants,
        settings.select("shop_id", "currency"),
        ["shop_id"],
        spread="fetch_seq",
    ).select(
        "currency",
        top_category.alias("top_category"),
        parse_amount("price").cast("double").alias("amount"),
    )
    positive_amount = F.expr("if(amount > 0, amount, NULL)")
    price_stats = prices.groupBy("currency", "top_category").agg(
        F.count(positive_amount).alias("prices"),
        F.percentile_approx(
            positive_amount, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return price_stats.filter("prices > 0").selectExpr(
        "currency", "top_category", "prices", *quantile_exprs
    )


def find_frequent_tags(
    variants: DataFrame, min_share: float = FREQUENT_TAG_SHARE
) -> DataFrame:
    """Return tags that appear on at least ``min_share`` of variant rows, normalized as in exclusion rules.

    Partial aggregation shuffles only one row per tag per task, so exact counts cost no more than a sketch.
    """
    tags = variants.select(
        F.explode(F.array_distinct(clean_strings("product.tags", fold))).alias("tag")
    )
    total = variants.select(F.count("*")).scalar()
    return (
        tags.groupBy("tag")
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") / total >= min_share)
    )
