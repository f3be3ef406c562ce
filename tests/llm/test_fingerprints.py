from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints
from shelfcast.llm.fingerprints import (
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
    text_difference,
)
from tests.compare import collect_dicts
from tests.llm.corpus import documents, generate_text

BOOK_PARAGRAPHS = [generate_text(seed, 12) for seed in range(20_000)]
VERSION_PAIRS = [
    ("a\nb\nc", "a\nc\nd"),
    ("a\n\n\nb\r\nc", "c\nb\na"),
    ("same\nsame\nsame", "same"),
    (None, ""),
    (None, "é😀"),
    (
        "\n".join(BOOK_PARAGRAPHS),
        "\n".join([*BOOK_PARAGRAPHS[:700], "a new line", *BOOK_PARAGRAPHS[701:]]),
    ),
    ("\n".join(BOOK_PARAGRAPHS[:900]), "\n".join(BOOK_PARAGRAPHS[600:2000])),
    *(
        (
            "\n".join(BOOK_PARAGRAPHS[:size]),
            "\n".join(BOOK_PARAGRAPHS[size // 2 : 2 * size]),
        )
        for size in range(1, 60)
    ),
]


def count_paragraphs(text: str | None) -> Counter:
    return Counter(line for line in (text or "").splitlines() if line)


@pytest.fixture(scope="module")
def compared(spark) -> list[dict]:
    old, new = F.col("text"), F.col("new")
    pairs_df = documents(
        spark, [old for old, _ in VERSION_PAIRS], new=[new for _, new in VERSION_PAIRS]
    )
    fingerprints_df = pairs_df.withColumns(
        {
            "old_print": fingerprint(old),
            "new_print": fingerprint(new),
            "old_digests": paragraph_digests(old),
            "new_digests": paragraph_digests(new),
            "difference": text_difference(old, new),
        }
    )
    stored_diff = fingerprint_difference(F.col("old_print"), F.col("new_print"))
    return collect_dicts(
        fingerprints_df.withColumn("stored", stored_diff).orderBy("doc_id")
    )


def test_peeling_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = count_paragraphs(row["text"])
        new = count_paragraphs(row["new"])
        diff = row["difference"]
        assert diff["removed"] == sorted(
            set(row["old_digests"]) - set(row["new_digests"])
        )
        assert diff["added"] == sorted(
            set(row["new_digests"]) - set(row["old_digests"])
        )
        assert (len(diff["removed"]), len(diff["added"])) == (
            (old - new).total(),
            (new - old).total(),
        )
        assert diff["likeness"] == (
            (old & new).total() / (old | new).total() if old | new else 1
        )


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    assert compared[5]["difference"]["width"] == fingerprints.SKETCH_WIDTH
    assert compared[6]["difference"]["width"] >= 1700 / fingerprints.SKETCH_ROWS
    assert len({len(row["old_print"]) for row in compared}) == 1


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(
    compared,
):
    for row in compared:
        fits_default_width = row["difference"]["width"] == fingerprints.SKETCH_WIDTH
        assert row["stored"] == (row["difference"] if fits_default_width else None)


def test_fingerprints_match_iff_paragraphs_match(compared):
    for row in compared:
        assert (row["old_print"] == row["new_print"]) == (
            count_paragraphs(row["text"]) == count_paragraphs(row["new"])
        )


def test_handles_null_fingerprints_duplicate_rows_and_empty_input(spark):
    text = F.col("text")
    rows = collect_dicts(
        documents(spark, ["a", "a"], ids=[None, None]).select(
            fingerprint(text).alias("print")
        )
    )
    assert rows[0] == rows[1]
    assert (
        documents(spark, [None])
        .select(fingerprint_difference(text, fingerprint(text)))
        .first()[0]
        is None
    )
    assert collect_dicts(documents(spark, []).select(text_difference(text, text))) == []
