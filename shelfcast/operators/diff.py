"""Change detection between snapshots.

The shared row format is a *pair*: an item with its fingerprint fields in the structs ``old`` and ``new``.
A struct is null if the item is missing from that snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.operators.snapshots import (
    FINGERPRINT_FIELDS,
    build_snapshot_timeline,
    unpack_state,
    join_timeline,
)
from shelfcast.schemas import ITEM_KEY, SNAPSHOT_KEY
from shelfcast.storage.tables import materialize_to_storage

CHANGE_FLAGS = {
    "price_changed": "old.price != new.price OR old.sale_price != new.sale_price",
    "stock_changed": "old.availability != new.availability",
    "title_changed": "old.title != new.title",
}
_COUNTERS = {
    "added": "change = 'added'",
    "removed": "change = 'removed'",
    **{flag: flag for flag in CHANGE_FLAGS},
    "changed": "change = 'changed'",
}


def pair_items(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair two sets of unpacked items or feed rows with a full outer join. Null fields are treated as empty."""
    old_side = old.select(*ITEM_KEY, _comparison_struct().alias("old"))
    return old_side.join(
        new.select(*ITEM_KEY, _comparison_struct().alias("new")), ITEM_KEY, "full"
    )


def pair_latest_snapshots(packed_state: DataFrame) -> DataFrame:
    """Pair each shop's latest snapshot with the previous one. Older snapshots are neither unpacked nor shuffled."""
    recent = unpack_state(
        join_timeline(
            packed_state, build_snapshot_timeline(packed_state).filter("age <= 1")
        ).repartition(*ITEM_KEY)
    )
    per_item = recent.withColumn("shown", _comparison_struct()).groupBy(*ITEM_KEY)
    return per_item.agg(
        F.expr("first(shown) FILTER (WHERE age = 1) AS old"),
        F.expr("first(shown) FILTER (WHERE age = 0) AS new"),
    )


def pair_consecutive_snapshots(
    items: DataFrame, timeline: DataFrame, standing: DataFrame | None = None
) -> DataFrame:
    """Pair every snapshot of unpacked items with the previous one, using the later snapshot's ``saved_at``.

    ``standing`` is the baseline: the comparison fields of the items listed before the first of these snapshots.
    A single shuffle by item key handles any number of snapshots, and an item has at most one row per snapshot.
    """
    history = join_timeline(items, timeline).select(
        *ITEM_KEY,
        "saved_at",
        "snapshot_no",
        "next_saved_at",
        _comparison_struct().alias("shown"),
    )
    if standing is not None:
        baseline_timeline = timeline.filter("snapshot_no = 1").selectExpr(
            "shop_id", "0 AS snapshot_no", "saved_at AS next_saved_at"
        )
        baseline_items = standing.withColumn("group_id", F.lit("")).select(
            *ITEM_KEY, _comparison_struct().alias("shown")
        )
        history = history.unionByName(
            join_lookup(
                baseline_items, baseline_timeline, ["shop_id"], spread="item_id"
            ),
            allowMissingColumns=True,
        )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("snapshot_no")
    snapshot_no = F.col("snapshot_no")
    with_previous = history.withColumns(
        {
            "previous": F.when(
                F.lag(snapshot_no).over(item_window) == snapshot_no - 1,
                F.lag("shown").over(item_window),
            ),
            "stays": F.equal_null(
                F.lead(snapshot_no).over(item_window), snapshot_no + 1
            ),
        }
    )
    # Emit a pair for the row's own snapshot, plus a removal pair if the item is missing from the next snapshot.
    pairs_expr = """inline(array(
        struct(saved_at, previous AS old, shown AS new),
        struct(if(stays, NULL, next_saved_at) AS saved_at, shown AS old, NULL AS new)))"""
    return with_previous.selectExpr(*ITEM_KEY, pairs_expr).filter(
        "saved_at IS NOT NULL"
    )


def changes(pairs: DataFrame) -> DataFrame:
    """Return the pairs that differ, with ``change`` (added, removed or changed) and a flag per change type.

    Items that only moved to another product are excluded, because nothing changed for the buyer.
    """
    flagged = pairs.selectExpr(
        "*",
        *(
            f"coalesce({condition}, false) AS {flag}"
            for flag, condition in CHANGE_FLAGS.items()
        ),
    )
    changed_pairs = flagged.filter(
        " OR ".join(["old IS NULL", "new IS NULL", *CHANGE_FLAGS])
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return changed_pairs.withColumn("change", F.expr(change_type))


def summarize_changes(packed_state: DataFrame) -> DataFrame:
    """Return each snapshot's item count and the number of items added, removed and changed since the previous one."""
    timeline = materialize_to_storage(build_snapshot_timeline(packed_state), "calendar")
    per_snapshot = changes(
        pair_consecutive_snapshots(unpack_state(packed_state), timeline)
    ).groupBy(*SNAPSHOT_KEY)
    counts = per_snapshot.agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNTERS.items()
        )
    )
    summary = timeline.join(counts, SNAPSHOT_KEY, "left").fillna(0, list(_COUNTERS))
    return summary.selectExpr(
        *SNAPSHOT_KEY, "snapshot_no = 1 AS first_run", "items", *_COUNTERS
    )


def _comparison_struct() -> Column:
    return F.struct(
        *(F.expr(f"coalesce({field}, '') AS {field}") for field in FINGERPRINT_FIELDS)
    )
