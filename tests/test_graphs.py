"""Tests for chain traversal and connected components against brute-force results."""

import random
from collections import defaultdict

import pytest

from shelfcast.analytics.same_products import cluster_listings
from shelfcast.operators.chains import START, follow_chains
from shelfcast.operators.components import connected_components
from shelfcast.queries.insights import same_product_clusters
from tests.compare import stored, collect_sorted_tuples
from tests.rows import make_dataframe, make_feed_record


def merge_overlapping_groups(groups: list[set]) -> set[frozenset]:
    """Merge overlapping groups into disjoint sets."""
    merged: list[set] = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return set(map(frozenset, merged))


@pytest.mark.parametrize("max_links_in_row", [1000, 5])
def test_follow_chains_returns_only_complete_chains(spark, max_links_in_row):
    def make_chain(length: int, last_target: str | None) -> list[tuple]:
        nodes = [START, *(f"n{index}" for index in range(1, length))]
        return list(zip(nodes, [*nodes[1:], last_target], strict=True))

    unreachable_links = [("x", "n2"), ("y", "z"), ("z", "y"), ("w", None)]
    chains = {
        "single": make_chain(1, None),
        "long": make_chain(37, None) + unreachable_links,
        "circle": make_chain(9, "n3") + unreachable_links,
        "back to the start": make_chain(8, START),
        "gap": make_chain(7, "lost") + unreachable_links,
        "no start": make_chain(7, None)[1:],
    }
    links = [
        (key, *link, index, index % 3)
        for key, links in chains.items()
        for index, link in enumerate(links)
    ]
    links_df = spark.createDataFrame(
        links, "key string, node string, next_node string, link_id long, weight int"
    )
    expected_rows = [
        (key, index, index + 1, sum(prior_index % 3 for prior_index in range(index)))
        for key, length in (("single", 1), ("long", 37))
        for index in range(length)
    ]
    assert sorted(
        collect_sorted_tuples(follow_chains(links_df, ["key"], max_links_in_row))
    ) == sorted(expected_rows)


@pytest.mark.parametrize("max_edges_in_task", [10_000, 60, 0])
def test_connected_components_on_path_star_and_random_graphs(spark, max_edges_in_task):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [tuple(rng.sample(range(-150, -1), 2)) for _ in range(70)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), max_edges_in_task
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_groups(
        [set(edge) for edge in edges]
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_clusters_link_identifiers_transitively_across_shops(spark):
    records = [
        make_feed_record(5, 1, gtin="96385074"),
        make_feed_record(2, 2, gtin="0000096385074", mpn=" A1"),
        make_feed_record(9, 2, brand="WOODWORK ", mpn="a1", gtin="123"),
        make_feed_record(3, 1, gtin="123"),
        make_feed_record(4, 1, brand="Woodwor", mpn="kA1"),
        make_feed_record(6, 1, brand=" ", mpn="B2"),
        make_feed_record(7, 1, brand=" ", mpn="B2"),
    ]
    singleton_rows = [(record_id, record_id, 1, 1) for record_id in (3, 4, 6, 7)]
    linked_rows = [(record_id, 2, 3, 2) for record_id in (2, 5, 9)]
    assert collect_sorted_tuples(
        cluster_listings(make_dataframe(spark, "feed_records", records))
    ) == sorted(singleton_rows + linked_rows)


def test_clusters_match_brute_force(spark, data_dir):
    records = {row["record_id"]: row for row in stored(data_dir, "feed_records")}
    ids_by_match_key = defaultdict(set)
    for record_id, row in records.items():
        gtin = row["gtin"] or ""
        brand_mpn = tuple(
            (row[name] or "").strip().lower() for name in ("brand", "mpn")
        )
        ids_by_match_key[record_id].add(record_id)
        if all(brand_mpn):
            ids_by_match_key[brand_mpn].add(record_id)
        if len(gtin) in (8, 12, 13, 14) and gtin.isascii() and gtin.isdigit():
            if (sum(map(int, gtin[::-2])) + 3 * sum(map(int, gtin[-2::-2]))) % 10 == 0:
                ids_by_match_key[gtin.zfill(14)].add(record_id)
    expected_rows = [
        (
            record_id,
            min(cluster),
            len(cluster),
            len({records[member]["shop_id"] for member in cluster}),
        )
        for cluster in merge_overlapping_groups(list(ids_by_match_key.values()))
        for record_id in cluster
    ]
    assert sorted(
        collect_sorted_tuples(same_product_clusters(spark, data_dir))
    ) == sorted(expected_rows)
