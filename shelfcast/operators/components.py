"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node
merges into the member of its neighbourhood with the lowest hash. Each pass removes a constant fraction of
the nodes regardless of graph topology, so long chains and large hubs both shrink quickly.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_lookup
from shelfcast.storage.tables import materialize_to_storage

# At or below this edge count, union-find in a single task is faster than further distributed passes.
MAX_EDGES_IN_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with bigint columns ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes that only have self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edges.count() > max_edges_in_task:
        mappings.append(
            materialize_to_storage(
                _merge_into_neighbours(edges, seed=len(mappings)), "merges"
            )
        )
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1], spread="b"),
                "b",
                mappings[-1],
                spread="a",
            )
        )
    components = materialize_to_storage(
        edges.repartition(1).mapInArrow(_union_find, "node bigint, component bigint"),
        "merges",
    )
    for mapping in reversed(mappings):
        components = materialize_to_storage(
            _relabel_nodes(mapping, "component", components, spread="node"), "merges"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize_to_storage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority_expr(node_col: str) -> str:
        return f"struct(xxhash64({node_col}, {seed}) AS hash, {node_col} AS node)"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({priority_expr('a')}, {priority_expr('b')}) AS offer",
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread: str
) -> DataFrame:
    labels = mapping.selectExpr(f"node AS {column}", "component AS new_name")
    joined = join_lookup(df, labels, [column], spread, how="left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
