"""Root cause analysis for items that would be removed from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.schemas import ITEM_KEY


def explain_delistings(
    baseline: DataFrame, outcomes: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return baseline items that the current run doesn't write, each with its first rejection reason.

    ``held_back`` is true when the shop's snapshot is rejected, in which case the item stays live for now.
    """
    current_outcomes = outcomes.groupBy(*ITEM_KEY).agg(
        F.expr("bool_or(outcome = 'written') AS written"),
        F.expr("min(struct(fetch_seq, reason)) AS first"),
    )
    shops = verdicts.filter("verdict != 'bad_config'").selectExpr(
        "shop_id", "verdict != 'ok' AS held_back"
    )
    delisted_items = baseline.join(current_outcomes, ITEM_KEY, "left").filter(
        "written IS NOT TRUE"
    )
    return join_lookup(delisted_items, shops, ["shop_id"], spread="item_id").selectExpr(
        *ITEM_KEY,
        "coalesce(first.reason, 'not_fetched') AS cause",
        "first.fetch_seq",
        "title AS last_title",
        "availability AS last_availability",
        "held_back",
    )
