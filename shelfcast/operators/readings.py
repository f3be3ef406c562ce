"""Aggregate per-variant stock readings and count flips: transitions between for sale and sold out.

A *segment* summarizes consecutive readings of an item. Non-overlapping segments can be merged, so a long
series never has to be sorted in a single partition, and a late reading only invalidates its own segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.clock import period_start
from shelfcast.functions.identifiers import id_number
from shelfcast.operators.fields import is_for_sale
from shelfcast.schemas import BIGINT, BOOLEAN, ITEM_KEY, TIMESTAMP, struct

# An item's readings are first sorted within time slices of this length.
SLICE_SECONDS = 10

SEGMENT_SCHEMA = struct(
    first_at=TIMESTAMP,
    first_update_id=BIGINT,
    opens_for_sale=BOOLEAN,
    for_sale=BOOLEAN,
    readings=BIGINT,
    flips=BIGINT,
    last_flip_at=TIMESTAMP,
)


def with_item_id(updates: DataFrame) -> DataFrame:
    """Add ``item_id``, the numeric part of ``variant_id``, or null if there is none."""
    return updates.withColumn("item_id", id_number("variant_id"))


def get_item_readings(updates: DataFrame) -> DataFrame:
    """Return the readings that identify an item, with non-null ``item_id`` and ``for_sale`` columns."""
    return (
        with_item_id(updates)
        .filter("item_id IS NOT NULL")
        .withColumn("for_sale", is_for_sale())
    )


def build_slice_segments(readings: DataFrame) -> DataFrame:
    """Build one segment per item and time ``slice`` from the output of ``get_item_readings``.

    Duplicate readings are counted once. Also supports streaming DataFrames.
    """
    series = F.sort_array(
        F.collect_set(F.struct("observed_at", "update_id", "for_sale"))
    ).alias("series")
    slices = readings.groupBy(
        *ITEM_KEY, period_start("observed_at", SLICE_SECONDS).alias("slice")
    ).agg(series)
    flips = F.expr(
        "filter(series, (reading, place) -> reading.for_sale != get(series, place - 1).for_sale)"
    )
    return slices.withColumn("flipped", flips).selectExpr(
        *ITEM_KEY,
        "slice",
        "series[0].observed_at AS first_at",
        "series[0].update_id AS first_update_id",
        "series[0].for_sale AS opens_for_sale",
        "element_at(series, -1).for_sale AS for_sale",
        "bigint(size(series)) AS readings",
        "bigint(size(flipped)) AS flips",
        "array_max(flipped.observed_at) AS last_flip_at",
    )


def merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge segments into one per key. A state change between adjacent segments counts as an additional flip."""
    window = Window.partitionBy(*keys).orderBy("first_at", "first_update_id")
    ranked = segments.withColumns(
        {
            "place": F.row_number().over(window),
            "flipped": F.lag("for_sale").over(window) != F.col("opens_for_sale"),
        }
    )
    return ranked.groupBy(*keys).agg(
        F.expr("min(first_at) AS first_at"),
        F.expr("min_by(first_update_id, place) AS first_update_id"),
        F.expr("min_by(opens_for_sale, place) AS opens_for_sale"),
        F.expr("max_by(for_sale, place) AS for_sale"),
        F.expr("sum(readings) AS readings"),
        F.expr("sum(flips) + count_if(flipped) AS flips"),
        F.expr(
            "max(coalesce(last_flip_at, if(flipped, first_at, NULL))) AS last_flip_at"
        ),
    )
