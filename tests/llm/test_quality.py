import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality import (
    fit_importance,
    keep_resampled,
    select_target_documents,
    resample,
)
from tests.compare import collect_dicts, stored, collect_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
)


def labels(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int, toxic int")


def test_resampling_filters_held_out_documents_by_quality(spark, sample_dir):
    docs, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_importance(
        docs, select_target_documents(docs, labels_df.filter("doc_id % 2 = 0"))
    )
    kept_by_id = dict(collect_sorted_tuples(resample(docs, model), "doc_id", "kept"))
    held_out = [row for row in stored(sample_dir, "labels") if row["doc_id"] % 2]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if row["quality"]])
        > 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        < 0.1
    )


def test_query_classifies_every_document(spark, sample_dir):
    rows = collect_dicts(queries.document_importance(spark, sample_dir))
    assert (
        len(rows) == len(stored(sample_dir, "documents"))
        and 0.8 < np.mean([row["kept"] for row in rows]) < 0.9
    )


def test_top_k_sample_matches_target_distribution(spark, nothing_is_small):
    raw_df = documents(spark, ["cat", "dog"] * 10_000)
    model = fit_importance(raw_df, documents(spark, ["cat"] * 4000 + ["dog"] * 1000))
    assert model.weigh(pa.array(["cat"]))[0]["affinity"].as_py() == pytest.approx(
        math.log(0.8 / 0.5), abs=0.01
    )
    rows = sorted(
        collect_dicts(resample(raw_df, model, count=1000)),
        key=lambda row: -row["sample_key"],
    )
    assert [row["kept"] for row in rows] == [True] * 1000 + [False] * 19_000
    assert np.mean([row["text"] == "cat" for row in rows[:1000]]) == pytest.approx(
        0.8, abs=0.04
    )
    rerun_df = keep_resampled(raw_df.repartition(3), model, count=1000)
    assert {doc_id for (doc_id,) in collect_sorted_tuples(rerun_df, "doc_id")} == {
        row["doc_id"] for row in rows[:1000]
    }


def test_detects_spam_late_in_long_text(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(300)]
    docs = documents(
        spark,
        [
            generate_text(1, 100_000),
            generate_text(2, 20_000) + " buy" * 80_000,
            *clean_texts,
        ],
    )
    model = fit_importance(docs, documents(spark, clean_texts[:100]))
    assert collect_sorted_tuples(
        resample(docs, model).filter("NOT kept"), "doc_id"
    ) == [(1,)]


def test_target_selection_respects_limit_and_ignores_null_labels(spark):
    docs = documents(spark, ["a"] * 6)
    labels_df = labels(
        spark,
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 0, 0),
        (None, 1, 0),
    )
    assert collect_sorted_tuples(
        select_target_documents(docs, labels_df), "doc_id"
    ) == [(0,), (1,)]
    assert select_target_documents(docs, labels_df, max_documents=1).count() == 1


def test_empty_target_set_drops_only_blank_texts(spark):
    docs = documents(
        spark,
        ["same", "same", "other", None, " "],
        ids=[1, 1, None, 2, 3],
        kept=[0] * 5,
        **make_conflicting_columns(5),
    )
    sampled_df = keep_resampled(
        docs, fit_importance(docs, select_target_documents(docs, labels(spark)))
    )
    assert sampled_df.dtypes == docs.dtypes and collect_sorted_tuples(
        sampled_df, "doc_id", "kept"
    ) == [(1, 0), (1, 0), (None, 0)]
    assert_conflicting_columns_preserved(collect_dicts(sampled_df))


def test_handles_ties_out_of_range_counts_and_empty_input(spark):
    docs = documents(spark, ["same", "same"], ids=[1, 1])
    empty_df = documents(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert collect_dicts(resample(empty_df, model)) == []
    assert [keep_resampled(docs, model, count).count() for count in (0, 1, 9)] == [
        0,
        2,
        2,
    ]
