"""Saved state: the item fields persisted by each run, packed into one fingerprint per item.

A shop's snapshots are its saved states with the current schema version, ordered by save time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.text import null_as_empty
from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import SNAPSHOT_KEY

STATE_VERSION = 2
SEPARATOR = "\x1f"
_LEGACY_SEPARATOR = r"\|"

# The fields that matter to a buyer. The product id is also stored because patches must reference it.
COMPARED_FIELDS = ("availability", "price", "sale_price", "title")
FINGERPRINT_FIELDS = (*COMPARED_FIELDS, "group_id")


def pack_state(feed: DataFrame, saved_at: datetime) -> DataFrame:
    """Convert feed rows to saved state rows."""
    return feed.select(
        "shop_id",
        F.lit(saved_at).alias("saved_at"),
        "item_id",
        F.lit(STATE_VERSION).alias("version"),
        F.concat_ws(SEPARATOR, *map(null_as_empty, FINGERPRINT_FIELDS)).alias(
            "fingerprint"
        ),
    )


def unpack_state(states: DataFrame) -> DataFrame:
    """Replace the fingerprint with its fields, leaving missing ones empty. ``legacy`` fingerprints split on ``|``."""
    is_legacy = ~F.contains("fingerprint", F.lit(SEPARATOR))
    parts = F.when(is_legacy, F.split("fingerprint", _LEGACY_SEPARATOR)).otherwise(
        F.split("fingerprint", SEPARATOR)
    )
    field_exprs = (
        f"coalesce(get(pieces, {index}), '') AS {field}"
        for index, field in enumerate(FINGERPRINT_FIELDS)
    )
    parsed = states.withColumns({"pieces": parts, "legacy": is_legacy})
    return parsed.selectExpr(
        "* EXCEPT (fingerprint, pieces, legacy)", *field_exprs, "legacy"
    )


def item_product_id() -> Column:
    """Return an unpacked item's product id: ``group_id``, or ``item_id`` if that is empty."""
    return F.expr("if(group_id = '', item_id, group_id)")


def snapshots(states: DataFrame) -> DataFrame:
    """Return the state rows with the current schema version."""
    return states.filter(f"version = {STATE_VERSION}").drop("version")


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each shop's latest state rows, regardless of schema version."""
    latest_saves = states.groupBy("shop_id").agg(F.max("saved_at").alias("saved_at"))
    return join_lookup(
        states, latest_saves, SNAPSHOT_KEY, spread="item_id", how="left_semi"
    )


def baseline(states: DataFrame) -> DataFrame:
    """Unpack each shop's latest state. If it is incompatible, omit the shop: an older state would be misleading."""
    return unpack_state(snapshots(get_latest_states(states)))


def count_snapshot_items(items: DataFrame) -> DataFrame:
    """Return one row per snapshot with its item count in ``items``."""
    return items.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("items"))


def build_snapshot_timeline(items: DataFrame) -> DataFrame:
    """Return each snapshot's item count, one-based ``snapshot_no``, ``age`` (0 = latest) and ``next_saved_at``."""
    shop_window = Window.partitionBy("shop_id").orderBy("saved_at")
    return count_snapshot_items(items).withColumns(
        {
            "snapshot_no": F.row_number().over(shop_window),
            "age": F.count("*").over(Window.partitionBy("shop_id"))
            - F.row_number().over(shop_window),
            "next_saved_at": F.lead("saved_at").over(shop_window),
        }
    )


def join_timeline(
    rows: DataFrame, timeline: DataFrame, spread: str = "item_id"
) -> DataFrame:
    """Inner join ``rows`` to ``timeline`` on the snapshot key to add each snapshot's timeline columns."""
    return join_lookup(rows, timeline.drop("items"), SNAPSHOT_KEY, spread)


def compute_snapshot_digests(items: DataFrame) -> DataFrame:
    """Return one row per snapshot with its item count and a ``digest`` of its packed items.

    Each row's SHA-256 is split into eight chunks, which are hashed to integers and summed across rows.
    The digest is the hash of the eight sums, so it is order-independent and needs no sort.
    """
    row_hash = F.sha2(
        F.concat_ws(":", F.length("item_id"), "item_id", "fingerprint"), 256
    )
    sums = (
        F.sum(F.hash(F.substring("row_hash", start, 8))) for start in range(1, 64, 8)
    )
    return (
        items.withColumn("row_hash", row_hash)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("items"),
            F.sha2(F.concat_ws(":", *sums), 256).alias("digest"),
        )
    )
