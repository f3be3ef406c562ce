import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import frames
from shelfcast.llm.batches import (
    Packed,
    Words,
    broadcast_model,
    byte_classes,
    merge_ranges,
    slices,
)
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import documents, generate_text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text("a\x00é ", max_size=12), min_size=1, max_size=8))
def test_word_hash_is_independent_of_position(texts):
    byte_class_table = byte_classes(b" ", other=1)
    word_hashes = set()
    for start in range(len(texts)):
        words = Words.of(
            Packed.of(pa.array(texts, pa.string())[start:]), byte_class_table
        )
        expected = [(text or "").split(" ") for text in texts[start:]]
        assert np.diff(words.offsets).tolist() == [
            sum(map(bool, tokens)) for tokens in expected
        ]
        word_hashes.update(
            zip(
                (word for tokens in expected for word in tokens if word),
                words.hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(word_hashes)
        == len({word for word, _ in word_hashes})
        == len({value for _, value in word_hashes})
    )


def test_word_hashes_are_consistent_across_long_text():
    text = generate_text(1, 100_000)
    hashes = Words.of(Packed.of(pa.array([text])), byte_classes(b" ", other=1)).hashes
    assert (
        len(set(zip(text.split(), hashes, strict=True)))
        == len(set(hashes))
        == len(set(text.split()))
    )


def test_slices_and_merged_ranges():
    assert list(slices(np.array([0, 4, 6, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    starts, ends = merge_ranges(np.array([9, 0, 1, 5]), np.array([12, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 12])


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark, Packed.of(pa.array(["ab", "c"])))
    script = "import pickle, sys; sys.modules['shelfcast'] = None; assert len(pickle.load(sys.stdin.buffer)) == 2"
    with open(broadcast._path, "rb") as payload:
        subprocess.run(
            [sys.executable, "-c", script], stdin=payload, cwd=tmp_path, check=True
        )


def test_doc_ids_are_broadcast_only_within_threshold(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 2)
    for count, is_broadcast in [(2, True), (3, False)]:
        filtered_df = frames.filter_by_doc_ids(
            documents(spark, ["a"] * 4), spark.range(count).toDF("doc_id"), "anti"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast
        assert collect_sorted_tuples(filtered_df, "doc_id") == [
            (doc_id,) for doc_id in range(count, 4)
        ]
