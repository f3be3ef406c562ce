"""Measure how long a daily feed's availability is stale, based on stock readings taken between runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.clock import period_start
from shelfcast.operators.delta import is_available
from shelfcast.operators.readings import SLICE_SECONDS, get_item_readings
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import ITEM_KEY
from shelfcast.spec import ORDERABLE_AVAILABILITIES


def compute_staleness(
    baseline: DataFrame, updates: DataFrame, until: datetime
) -> DataFrame:
    """Sum the seconds of stale item availability per shop, from its last snapshot to ``until``.

    ``oversold_seconds`` covers items listed as available that weren't for sale, and ``hidden_seconds`` covers
    items listed as out of stock that were for sale. The feed is assumed correct before an item's first reading.
    """
    listed_items = baseline.filter(
        F.col("availability").isin(*ORDERABLE_AVAILABILITIES, "out_of_stock")
    ).select(*ITEM_KEY, "saved_at", is_available("availability").alias("available"))
    readings = (
        get_item_readings(updates.filter(F.col("observed_at") < until))
        .groupBy(*ITEM_KEY, "observed_at")
        .agg(F.max_by("for_sale", "update_id").alias("for_sale"))
    )
    readings = join_lookup(
        readings, listed_items, ITEM_KEY, spread="observed_at"
    ).filter("observed_at > saved_at")
    by_shop = _sum_stale_micros(readings, until).groupBy("shop_id")
    totals = by_shop.agg(
        F.expr("count_if(micros > 0) AS stale_items"),
        F.expr(
            "double(sum(if(available, CAST(micros AS decimal(28, 0)), 0))) / 1e6 AS oversold_seconds"
        ),
        F.expr(
            "double(sum(if(available, 0, CAST(micros AS decimal(28, 0))))) / 1e6 AS hidden_seconds"
        ),
    )
    return (
        listed_items.groupBy("shop_id")
        .agg(F.count("*").alias("items"))
        .join(totals, "shop_id", "left")
        .fillna(0)
    )


def _sum_stale_micros(readings: DataFrame, until: datetime) -> DataFrame:
    # A reading is valid until the next one. Compute durations within short time slices first, then across
    # slices, so no single task has to sort all the readings of a hot key.
    slice_window = Window.partitionBy(*ITEM_KEY, "slice").orderBy("observed_at")
    slices = (
        readings.withColumns(
            {
                "slice": period_start("observed_at", SLICE_SECONDS),
                "wrong": F.expr("for_sale != available"),
            }
        )
        .withColumn(
            "micros",
            _stale_duration_micros(
                "observed_at", F.lead("observed_at").over(slice_window)
            ),
        )
        .groupBy(*ITEM_KEY, "slice", "available")
        .agg(
            F.sum("micros").alias("micros"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            F.max_by("wrong", "observed_at").alias("wrong"),
        )
    )
    next_reading_at = F.coalesce(
        F.lead("first_at").over(Window.partitionBy(*ITEM_KEY).orderBy("slice")),
        F.lit(until),
    )
    slice_totals = slices.withColumn(
        "micros", F.col("micros") + _stale_duration_micros("last_at", next_reading_at)
    )
    return slice_totals.groupBy(*ITEM_KEY, "available").agg(
        F.sum("micros").alias("micros")
    )


def _stale_duration_micros(start: str, end: Column) -> Column:
    return F.coalesce(
        F.when(F.col("wrong"), F.unix_micros(end) - F.unix_micros(start)), F.lit(0)
    )
