from itertools import pairwise

import pytest

import corpus_pipeline
from shelfcast.storage.tables import materialize_to_storage
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)

LEAKED_BENCHMARK_TEXT = generate_text(900, 15)
# The email address is synthetic.
INJECTED_DOCUMENTS = {
    100: "spam " * 200,
    101: None,
    102: "",
    103: generate_text(0, 200),
    104: replace_random_words(generate_text(1, 200), 2, 1),
    105: f"{generate_text(105, 100)} {LEAKED_BENCHMARK_TEXT}",
    106: f"{generate_text(106, 200)} jo@example.org",
    107: generate_text(107, 50_000),
    None: generate_text(108, 200),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    records = [
        *((seed, generate_text(seed, 200)) for seed in (*range(60), 59)),
        *INJECTED_DOCUMENTS.items(),
    ]
    sources = [("a", "b", None)[i % 3] for i in range(len(records))]
    docs = documents(
        spark,
        [text for _, text in records],
        [doc_id for doc_id, _ in records],
        source=sources,
        **make_conflicting_columns(len(records)),
    )
    docs.write.parquet(f"{path}/documents.parquet")
    spark.range(40).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(
        [(1, LEAKED_BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> list:
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize_to_storage(stage(spark, tables[-1], data_dir), name))
    return tables


def test_each_stage_affects_only_expected_documents(tables):
    ids_by_stage = [
        [row.doc_id for row in table.select("doc_id").collect()] for table in tables[:5]
    ]
    assert [set(before) - set(after) for before, after in pairwise(ids_by_stage)] == [
        {100, 101, 102},
        {103, 104},
        {105},
        set(),
    ]
    assert [ids.count(59) for ids in ids_by_stage] == [2, 2, 1, 1, 1]
    assert all(table.dtypes == tables[0].dtypes for table in tables[:5])
    changed_rows = collect_dicts(
        tables[4].select("text").exceptAll(tables[3].select("text"))
    )
    assert changed_rows == [{"text": f"{generate_text(106, 200)} [EMAIL]"}]


def test_mix_upsamples_remaining_words_to_150_percent(tables):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in collect_dicts(table))
        for table in tables[4:]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    assert_conflicting_columns_preserved(collect_dicts(tables[5]))


def test_end_to_end_run_matches_stage_by_stage_output(spark, data_dir, tables):
    columns = ["doc_id", "epoch", "text"]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select(columns),
        collect_dicts(tables[5].select(columns)),
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).count() == 0
