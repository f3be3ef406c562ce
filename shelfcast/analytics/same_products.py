"""Entity resolution: match listings of the same physical product within and across shops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import gtin14
from shelfcast.functions.text import trim_to_null
from shelfcast.operators.components import MAX_EDGES_IN_TASK, connected_components
from shelfcast.operators.skew import join_lookup
from shelfcast.storage.tables import materialize_to_storage


def cluster_listings(
    records: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Assign each record to a cluster of records linked transitively by GTIN or by brand and part number.

    This avoids pairwise comparison. Each match key is a node, identified by its smallest record id, and a
    record with two keys is an edge between them. A key shared by millions of records is still a single node.
    """
    linked = materialize_to_storage(_link_records(records), "links")
    components = connected_components(
        linked.selectExpr("gtin_node AS a", "part_node AS b"), max_edges_in_task
    )
    with_components = join_lookup(
        linked, components, ["node"], spread="record_id", how="left"
    )
    members = with_components.selectExpr(
        "record_id", "shop_id", "coalesce(component, node) AS component"
    )
    clusters = members.groupBy("component").agg(
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("records"),
        F.count_distinct("shop_id").alias("shops"),
    )
    # Most records are singletons, which can be left out of the lookup.
    return join_lookup(
        members,
        clusters.filter("records > 1"),
        ["component"],
        spread="record_id",
        how="left",
    ).selectExpr(
        "record_id",
        "coalesce(cluster_id, record_id) AS cluster_id",
        "coalesce(records, 1) AS records",
        "coalesce(shops, 1) AS shops",
    )


def _link_records(records: DataFrame) -> DataFrame:
    """Map each record to the nodes of its shared match keys, and to the ``node`` that determines its cluster."""
    brand = F.lower(trim_to_null("brand"))
    mpn = F.lower(trim_to_null("mpn"))
    # The length prefix prevents brand "ab" with part "c" from colliding with brand "a" with part "bc".
    match_keys = {
        "gtin": gtin14("gtin"),
        "part": F.concat(F.length(brand).cast("string"), F.lit(":"), brand, mpn),
    }
    linked = keyed = materialize_to_storage(
        records.withColumns(match_keys).select("record_id", "shop_id", *match_keys),
        "codes",
    )
    for key in match_keys:
        by_key = keyed.filter(F.isnotnull(key)).groupBy(key)
        nodes = by_key.agg(
            F.min("record_id").alias(f"{key}_node"), F.count("*").alias("holders")
        )
        linked = join_lookup(
            linked,
            nodes.filter("holders > 1").drop("holders"),
            [key],
            spread="record_id",
            how="left",
        )
    return linked.drop(*match_keys).withColumn(
        "node", F.coalesce("gtin_node", "part_node", "record_id")
    )
