import os
import random

import pytest
import sentencepiece

from shelfcast.llm import queries, tokens
from shelfcast.llm.tokens import count_tokens
from tests.compare import assert_same_rows, collect_dicts, stored
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def count():
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{tokens.MODEL_FILE}"
    )
    return lambda text: len(tokenizer.encode(text or ""))


def test_small_chunks_match_unchunked_token_count(spark, count):
    fragments = [
        " ",
        "   ",
        "\n",
        "\r\n",
        "▁",
        "𝔘",
        "😀",
        "é",
        "<s>",
        "\x00",
        "the",
        "tion",
        "aaaa",
        "日本語",
        "====",
        "12",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        *(generate_text(size, 40)[:size] for size in range(15, 60)),
    ]
    rows = collect_dicts(
        count_tokens(documents(spark, texts), stride=17, overlap=5).orderBy("doc_id")
    )
    assert [row["n_tokens"] for row in rows] == [count(text) for text in texts]


def test_overlap_grows_until_long_character_runs_align(spark, count, monkeypatch):
    overlaps, original_chunks = [], tokens._chunks
    monkeypatch.setattr(
        tokens,
        "_chunks",
        lambda text, *sizes: overlaps.append(sizes[1]) or original_chunks(text, *sizes),
    )
    texts = [
        "x" + "a" * 3001,
        f"{generate_text(1, 300)}{' ' * 70}{generate_text(2, 300)}",
        "=" * 999,
    ]
    rows = collect_dicts(
        count_tokens(documents(spark, texts), stride=33, overlap=8).orderBy("doc_id")
    )
    assert [row["n_tokens"] for row in rows] == [count(text) for text in texts]
    assert overlaps[:2] == [8, 8 * tokens.OVERLAP_GROWTH_FACTOR]


def test_widens_only_chunks_adjacent_to_misaligned_boundary(spark, count, monkeypatch):
    passes = []
    original_with_joints = tokens._with_joints
    monkeypatch.setattr(
        tokens,
        "_with_joints",
        lambda chunks: passes.append(original_with_joints(chunks)) or passes[-1],
    )
    filler = "the cat sat. " * 400
    texts = [
        f"{filler[:prefix_len]}{'=' * 70}{filler[:suffix_len]}"
        for prefix_len in range(360, 380)
        for suffix_len in (0, 140, 4000)
    ]
    rows = collect_dicts(
        count_tokens(documents(spark, texts), stride=200, overlap=12).orderBy("doc_id")
    )
    assert [row["n_tokens"] for row in rows] == [count(text) for text in texts]
    first_pass, second_pass, third_pass = (
        df.select("number", "place", "n_tokens") for df in passes
    )
    assert {
        row["place"] for row in collect_dicts(second_pass.subtract(first_pass))
    } == {1, 2}
    # A text ending inside the "=" run has no later token to align on, so only those texts are re-chunked.
    assert {row["n_tokens"] for row in collect_dicts(third_pass)} <= {
        count(text) for text in texts if text.endswith("=")
    }


def test_handles_long_duplicate_rows_and_conflicting_columns(spark, count):
    long_text = generate_text(1, 150_000, "east")
    rows = collect_dicts(
        count_tokens(
            documents(
                spark,
                [long_text, long_text, "a"],
                ids=[None] * 3,
                n_tokens=["old"] * 3,
                **make_conflicting_columns(3),
            )
        )
    )
    assert sorted(row["n_tokens"] for row in rows) == [
        1,
        count(long_text),
        count(long_text),
    ]
    assert_conflicting_columns_preserved(rows)
    assert collect_dicts(count_tokens(documents(spark, []))) == []


def test_query_counts_tokens_for_every_document(spark, sample_dir, count):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": n,
            "over_limit": n > 4096,
        }
        for row in stored(sample_dir, "documents")
        for n in [count(row["text"])]
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)
