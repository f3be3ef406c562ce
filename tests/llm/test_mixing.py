import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, sql
from shelfcast.llm.mixing import mix_sources, plan_mix
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_duckdb_query,
    make_conflicting_columns,
    documents,
    generate_text,
)


def test_source_cutoffs_match_sequential_scan_in_key_order(spark, nothing_is_small):
    rng = random.Random(4)
    sources = rng.choices(["hot", "b", "é", None, "Z"], [60, 20, 10, 8, 2], k=3000)
    docs = documents(
        spark,
        [""] * 3000,
        source=sources,
        size=[rng.choice([0, 1, 7, 90, 800]) for _ in sources],
    )
    plan_df = plan_mix(docs, (5, 2, 1), 1.5, 2).withColumn(
        "key", F.xxhash64(F.lit(0), "doc_id")
    )
    rows = collect_dicts(plan_df.orderBy("key"))
    remainders = {
        row["source"]: int(row["target"] + 1e-6) % row["source_size"] for row in rows
    }
    for row in rows:
        last_epoch_size = min(row["size"], remainders[row["source"]])
        remainders[row["source"]] -= last_epoch_size
        assert (
            row["taken"]
            == int(row["target"] + 1e-6) // row["source_size"] * row["size"]
            + last_epoch_size
        )
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * sum(row["size"] for row in rows), abs=5
    )


@pytest.mark.parametrize(
    "weights, total_share, targets",
    [
        ((5, 2, 1), 1.5, [20, 180, 1000, 600]),
        ((1,), 9.0, [20, 180, 1600, 600]),
        ({"B": 1, None: 3, "absent": 9}, 0.05, [15, 0, 0, 45]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, weights, total_share, targets
):
    docs = documents(
        spark, [""] * 4, source=["B", "a", "é", None], size=[10, 90, 800, 300]
    )
    rows = collect_dicts(
        plan_mix(docs, weights, total_share, max_epochs=2).orderBy("doc_id")
    )
    assert [row["target"] for row in rows] == [row["taken"] for row in rows] == targets


def test_mix_repeats_documents_and_truncates_the_last(spark):
    long_text = " " + generate_text(1, 200_000).replace(" ", " \n", 5)
    docs = documents(
        spark,
        [long_text, None, " "],
        source=["a", "a", "empty"],
        size=[1] * 3,
        **make_conflicting_columns(3),
    )
    rows = collect_dicts(mix_sources(docs, (1,), total_share=1.5).orderBy("epoch"))
    assert [(row["epoch"], row["n_words"], row["size"]) for row in rows] == [
        (0, 200_000, 1),
        (1, 100_000, 1),
    ]
    assert rows[0]["text"] == long_text and long_text.startswith(rows[1]["text"] + " ")
    assert len(rows[1]["text"].split()) == 100_000 and rows[1]["n_chars"] == len(
        rows[1]["text"]
    )
    assert_conflicting_columns_preserved(rows)


def test_tied_rows_are_prorated_and_empty_input_returns_no_rows(spark):
    docs = documents(
        spark,
        [""] * 3,
        ids=[None, None, 5],
        size=[10, 30, None],
        **make_conflicting_columns(3),
    )
    assert collect_sorted_tuples(plan_mix(docs, (1,), 0.5), "size", "taken") == [
        (10, 5),
        (30, 15),
        (None, 0),
    ]
    assert collect_dicts(mix_sources(documents(spark, []), (1,))) == []


def test_query_meets_reference_sql_targets_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    assert_same_rows(
        result.drop("taken"), run_duckdb_query(sql.SOURCE_TARGETS, sample_dir)
    )
    taken_by_source = Counter()
    for row in collect_dicts(result):
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken_by_source[row["source_size"], row["target"]] += row["taken"]
    assert all(
        abs(n_words - target) < 1 for (_, target), n_words in taken_by_source.items()
    )
