"""Traverse linked lists stored as rows, such as pages that reference the next page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.storage.tables import materialize_to_storage

START = ""
MAX_LINKS_IN_ROW = 1000


def follow_chains(
    links: DataFrame, keys: Sequence[str], max_links_in_row: int = MAX_LINKS_IN_ROW
) -> DataFrame:
    """Return the links of each key's chain, provided it leads from ``START`` to a terminal node.

    Each link has a ``node`` that is unique within its key, a ``next_node`` (null if terminal), a ``link_id``
    and a ``weight``. Each visited link gets a 1-based ``step`` and an ``offset``, the cumulative weight of
    the preceding links. A chain with a missing link or a cycle produces no rows.

    Keys with few links are collected and traversed within a single row. The rest use pointer doubling, which
    takes O(log n) passes and never holds a whole chain in one task.
    """
    long_keys = materialize_to_storage(
        links.groupBy(*keys).count().filter(F.col("count") > max_links_in_row),
        "long-chains",
    )
    if long_keys.isEmpty():
        return _traverse_in_row(links, keys)
    short_chains = join_lookup(links, long_keys, keys, spread="node", how="left_anti")
    long_chains = join_lookup(links, long_keys, keys, spread="node", how="left_semi")
    return _traverse_in_row(short_chains, keys).unionByName(
        _traverse_by_pointer_doubling(long_chains, keys)
    )


def _traverse_in_row(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    def find_link(node: Column) -> Column:
        index = F.array_position("nodes", node).cast("int")
        return F.when(index > 0, F.slice("links", index, 1)).otherwise(F.array())

    def get_next_node(path: Column) -> Column:
        return F.try_element_at(path, F.lit(-1))["next_node"]

    complete_path = F.aggregate(
        "links",
        find_link(F.lit(START)),
        lambda path, _: F.concat(path, find_link(get_next_node(path))),
        lambda path: F.when(get_next_node(path).isNull(), path),
    )
    offset = F.sum("link.weight").over(
        Window.partitionBy(*keys).orderBy("index")
    ) - F.col("link.weight")
    return (
        links.groupBy(*keys)
        .agg(
            F.collect_list(F.struct("node", "next_node", "link_id", "weight")).alias(
                "links"
            )
        )
        .withColumn("nodes", F.col("links.node"))
        .select(*keys, F.posexplode(complete_path).alias("index", "link"))
        .select(
            *keys,
            "link.link_id",
            F.expr("bigint(index + 1) AS step"),
            offset.alias("offset"),
        )
    )


def _traverse_by_pointer_doubling(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    # ``target`` is the node ``stride`` links ahead and ``span`` is the total weight up to it. Each pass uses the
    # first ``stride`` links of a chain to rank the next ``stride``, then doubles the distance of every pointer.
    state = links.selectExpr(
        *keys,
        "node",
        "link_id",
        "next_node IS NULL AS is_end",
        "next_node AS target",
        "bigint(weight) AS span",
        f"if(node = '{START}', struct(1L AS step, 0L AS offset), NULL) AS place",
    )
    stride, prev_ranked_count = 1, -1
    while (
        ranked_count := state.filter("place IS NOT NULL").count()
    ) > prev_ranked_count:
        state = materialize_to_storage(_double_pointers(state, keys, stride), "chains")
        stride = stride * 2
        prev_ranked_count = ranked_count
    reachable = state.filter("place IS NOT NULL")
    complete_chains = join_lookup(
        reachable,
        reachable.filter("is_end").select(*keys),
        keys,
        spread="node",
        how="left_semi",
    )
    return complete_chains.select(*keys, "link_id", "place.*")


def _double_pointers(state: DataFrame, keys: Sequence[str], stride: int) -> DataFrame:
    target_positions = (
        state.filter("place IS NOT NULL AND target IS NOT NULL")
        .groupBy(*keys, F.col("target").alias("node"))
        .agg(
            F.expr(
                f"min(struct(place.step + {stride} AS step, place.offset + span AS offset)) AS arrival"
            )
        )
    )
    next_pointers = state.selectExpr(
        *keys, "node AS target", "target AS next_target", "span AS next_span"
    )
    joined = join_lookup(
        state, next_pointers, [*keys, "target"], spread="node", how="left"
    ).join(target_positions, [*keys, "node"], "left")
    return joined.selectExpr(
        *keys,
        "node",
        "link_id",
        "is_end",
        "next_target AS target",
        "span + next_span AS span",
        "coalesce(place, arrival) AS place",
    )
