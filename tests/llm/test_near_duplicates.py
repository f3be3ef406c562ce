import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfcast.llm import near_duplicates, queries, sql
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shelfcast.llm.stars import star_components
from shelfcast.operators import skew
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    get_max_partition_fraction,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_duckdb_query,
    make_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def compute_expected_duplicates(texts: list, threshold: Fraction) -> list[dict]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, label in enumerate(label_connected_components(len(texts), edges))
    ]


def generate_edge_case_corpus() -> list:
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(70)]
    texts += [f"{boilerplate} {generate_text(seed, 12)}" for seed in range(100, 130)]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 7)]
    # One pair is exactly at the Jaccard threshold; the other is one shingle below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("aabb", (104, 89, 104, 88))
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        base,
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("task_documents", [256, 12])
def test_groups_match_brute_force_regardless_of_partitioning(spark, task_documents):
    texts = generate_edge_case_corpus()
    groups_df = group_near_duplicates(
        documents(spark, texts), MinHash(0.85), task_documents
    )
    assert_same_rows(groups_df, compute_expected_duplicates(texts, Fraction(85, 100)))


def test_groups_match_brute_force_with_salted_joins(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    texts = generate_edge_case_corpus()
    groups_df = group_near_duplicates(
        documents(spark, texts), MinHash(0.85), task_documents=12
    )
    assert_same_rows(groups_df, compute_expected_duplicates(texts, Fraction(85, 100)))


def test_skewed_digests_buckets_and_neighbourhoods_are_spread_across_partitions(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    sketches = spark.range(4000).selectExpr(
        "id AS doc_id", "9 AS n_shingles", "id DIV 3990 AS set_digest"
    )
    sketches = sketches.selectExpr("*", "array(set_digest) AS buckets")
    duplicates = near_duplicates._find_exact_duplicates(
        sketches, near_duplicates._deduplicate_sketches(sketches)
    )
    members = near_duplicates._find_shared_buckets(sketches, task_documents=1)
    candidates = near_duplicates._with_neighbourhoods(members)
    replicas = near_duplicates._replicate_to_partitions(
        candidates.filter("doc_id = centre")
    )
    assert all(
        get_max_partition_fraction(df) < 0.3
        for df in (duplicates, members, candidates, replicas)
    )
    assert sorted(
        part
        for (part,) in collect_sorted_tuples(
            replicas.filter("neighbourhood = 0"), "part"
        )
    ) == list(range(3990))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_copy_groups(spark, sample_dir),
        run_duckdb_query(sql.NEAR_COPY_GROUPS, sample_dir),
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, nothing_is_small):
    long_text = generate_text(4, 150_000)
    texts = [
        replace_random_words(long_text, 50, 1),
        long_text,
        "same row",
        "same row",
        "no id",
        "no id",
        None,
        None,
    ]
    docs = documents(
        spark,
        texts,
        ids=[-5, 2**62, 7, 7, None, None, 8, 9],
        kept=[False] * 8,
        **make_conflicting_columns(8),
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_dicts(deduplicated_df.orderBy("doc_id"))
    assert deduplicated_df.dtypes == docs.dtypes and [
        row["doc_id"] for row in rows
    ] == [None, None, -5, 7, 8, 9]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []


def test_minhash_uses_max_rows_per_band_for_threshold():
    assert [
        (MinHash(threshold).rows, MinHash(threshold).bands) for threshold in (0.8, 0.85)
    ] == [(5, 32), (6, 26)]
    with pytest.raises(ValueError):
        MinHash(0.01)


def test_star_components_labels_paths_hubs_and_cycles(spark):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *((nodes[100], node) for node in nodes[101:300]),
    ]
    edges += [
        (nodes[300], nodes[301]),
        (nodes[301], nodes[302]),
        (nodes[302], nodes[300]),
        (nodes[303], nodes[303]),
    ]
    result = star_components(
        spark.createDataFrame([*edges, *edges[:5], (None, 3)], "a bigint, b bigint")
    )
    expected = {
        (node, label)
        for node, label in enumerate(label_connected_components(400, edges))
        if node != label
    }
    assert sorted(collect_sorted_tuples(result)) == sorted(expected)
