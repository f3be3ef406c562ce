import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.batches import Packed
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.run_length_index import RunLengthIndex, find_novel_windows
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    stored,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    make_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=25).map(
    bytes
)
NUMBERED_BYTE_STRINGS = st.lists(
    st.tuples(st.integers(0, 2), BYTE_STRINGS), min_size=1, max_size=6
)


def pack_strings(strings) -> Packed:
    return Packed.of(pa.array(strings, pa.binary()))


def compute_expected_repeats(texts: list, length: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows, removal_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + length] = b"x" * length
        seen.update(windows)
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": removal_mask.count(b"x"),
                "removed_spans": [
                    {"start": run.start(), "end": run.end()}
                    for run in re.finditer(b"x+", removal_mask)
                ],
                "kept_bytes": bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            }
        )
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(NUMBERED_BYTE_STRINGS, NUMBERED_BYTE_STRINGS, st.integers(1, 6))
def test_long_matches_agree_with_naive_substring_search(indexed, streamed, length):
    (collection_ids, strings), (query_collection_ids, patterns) = zip(*indexed), zip(
        *streamed
    )
    index = RunLengthIndex(pack_strings(strings), np.array(collection_ids))
    assert index.long_matches(
        pack_strings(patterns), np.array(query_collection_ids), length
    ).tolist() == [
        i + length <= len(pattern)
        and any(
            pattern[i : i + length] in text
            for collection_id, text in indexed
            if collection_id == query_collection_id
        )
        for query_collection_id, pattern in streamed
        for i in range(len(pattern))
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 12), BYTE_STRINGS),
        min_size=1,
        max_size=20,
    ),
    st.integers(2, 5),
)
def test_window_is_novel_unless_in_earlier_document_of_same_group(passages, length):
    groups, doc_ids, texts = zip(*sorted(passages))
    assert find_novel_windows(
        pack_strings(texts), np.array(groups), np.array(doc_ids), length
    ).tolist() == [
        i + length <= len(text)
        and not any(
            text[i : i + length] in other[2]
            for other in passages
            if other[0] == group and other[1] < doc_id
        )
        for group, doc_id, text in sorted(passages)
        for i in range(len(text))
    ]


def test_duplicates_add_no_runs_to_index():
    text = generate_text(1, 50).encode()
    single_index, duplicated_index = (
        RunLengthIndex(pack_strings([text] * n_copies), np.zeros(n_copies, np.int64))
        for n_copies in (1, 100)
    )
    assert len(duplicated_index.run_keys) == len(single_index.run_keys)


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, dict(block_bytes=3000, index_bytes=700, hot_documents=5)),
        (12, dict(hot_documents=20)),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, length, sizes):
    base = generate_text(1, 300, "south")
    boilerplate = generate_text(2, 15, "east")
    texts = [replace_random_words(base, seed % 9, seed) for seed in range(30)]
    texts += [
        f"{generate_text(seed, 20)} {boilerplate} {generate_text(-seed, seed % 5)}"
        for seed in range(100, 160)
    ]
    texts += [
        None,
        "",
        "a" * 49,
        "a" * 49,
        "b" * 50,
        "b" * 50,
        "b" * 5000,
        "ab" * 900,
        "ba" * 40,
        generate_text(7, 30) * 3,
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        remove_repeats(documents(spark, texts), length, **sizes),
        compute_expected_repeats(texts, length),
    )


def test_handles_very_long_texts(spark):
    long_text = generate_text(1, 120_000)
    texts = [long_text, replace_random_words(long_text, 300, 2)]
    assert_same_rows(
        remove_repeats(documents(spark, texts)), compute_expected_repeats(texts, 50)
    )


def test_handles_duplicate_and_null_ids_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark, ["z" * 60] * 4, ids=[-3, -3, 2**62, None], **make_conflicting_columns(4)
    )
    assert collect_sorted_tuples(remove_repeats(docs), "doc_id", "n_removed") == [
        (-3, 0),
        (-3, 0),
        (2**62, 60),
        (None, 60),
    ]
    assert collect_dicts(remove_repeats(documents(spark, []))) == []


def test_query_matches_brute_force_and_scans_input_once(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = compute_expected_repeats(texts, 50)
    for row in expected:
        row.update(
            n_spans=len(row.pop("removed_spans")),
            kept_sha256=hashlib.sha256(row.pop("kept_bytes")).hexdigest(),
        )
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows([row.asDict() for row in result.collect()], expected)
    assert (
        get_physical_plan(result, "simple").split("Initial Plan")[0].count("FileScan")
        == 1
    )
