import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import decontamination, queries, sql
from shelfcast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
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


def benchmark(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(len(words(item_text)), ngram_size)
        ngrams = [
            words(item_text)[i : i + size]
            for i in range(len(words(item_text)) - size + 1)
            if size
        ]
        for i in range(len(tokens)):
            if tokens[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 120])
def test_single_and_multi_pass_results_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(2)

    def make_text(size: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "_", ".\n"]) for _ in range(size)
        )

    items = [(item_id, make_text(rng.randint(2, 8))) for item_id in range(8, 20)]
    items += [(8, make_text(4)), items[0], (None, make_text(3)), (30, None), (31, "?!")]
    texts = [None, "", "...", *(make_text(rng.randint(1, 40)) for _ in range(200))]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, *items), 4, broadcast_bytes
    )
    rows = collect_dicts(
        result_df.orderBy("doc_id").select("n_words", "n_hit", "item_ids")
    )
    assert [tuple(row.values()) for row in rows] == [
        compute_expected_contamination(text, items, 4) for text in texts
    ]


def test_partitioning_long_item_respects_size_limit_and_preserves_ngrams(spark):
    def extract_ngrams(items: list[tuple]) -> set:
        tokenized = [(str(item_id), words(text)) for item_id, text in items]
        return {
            (item_id, *tokens[i : i + 10])
            for item_id, tokens in tokenized
            for i in range(max(len(tokens) - 9, 1))
        }

    sizes = (3, 10, 1024, 1033, 1034, 2050, 30_000)
    items = [
        (
            size,
            f"«{generate_text(size, size, 'south').title().replace('a ', 'a_😀, ')}!",
        )
        for size in sizes
    ]
    partitions = decontamination._partition_benchmark(
        benchmark(spark, *items), width=10, limit=100_000
    )
    partitions = [collect_sorted_tuples(part, "item_id", "text") for part in partitions]
    assert (
        max(sum(len(text.encode()) for _, text in part) for part in partitions)
        <= 100_000
        < len(items[-1][1])
    )
    assert extract_ngrams(
        [chunk for part in partitions for chunk in part]
    ) == extract_ngrams(items)


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda values, width: np.zeros(len(values) - 1, np.uint64),
    )
    index = decontamination._WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "old dog"]}), 2
    )
    matches = index.occurrences(
        decontamination._NormalisedTexts(pa.array(["a red hen and old dog"]))
    )
    assert list(matches) == [(0, 4, 6, {"2"})]


def test_removes_contaminated_spans_or_documents(spark):
    leaked_text = generate_text(1, 12, "south")
    long_text = generate_text(2, 200_000)
    texts = [
        f"😀 Before: {leaked_text.replace(' ', ', ')}! After",
        f"{long_text} {leaked_text}",
        long_text,
        "same",
        "same",
        None,
        "",
    ]
    docs_df = documents(
        spark,
        texts,
        ids=[0, 1, 2, 3, 3, 4, None],
        n_hit=[9] * 7,
        **make_conflicting_columns(7),
    )
    benchmark_df = benchmark(spark, (1, leaked_text))
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert (
        filtered_df.dtypes == cleaned_df.dtypes == docs_df.dtypes
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (2,),
        (3,),
        (3,),
        (4,),
        (None,),
    ]
    assert [row["text"] for row in collect_dicts(cleaned_df.orderBy("doc_id"))] == [
        "",
        "😀 Before: ! After",
        f"{long_text} ",
        *texts[2:6],
    ]
    assert_conflicting_columns_preserved(
        collect_dicts(find_contamination(docs_df, benchmark_df))
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_sorted_tuples(
        find_contamination(documents(spark, ["a b"]), benchmark(spark)),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        collect_dicts(
            find_contamination(documents(spark, []), benchmark(spark, (1, "a")))
        )
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
