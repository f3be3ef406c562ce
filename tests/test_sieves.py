"""Tests for splitting rows with a size-bounded Bloom filter."""

from shelfcast.operators import skew


def test_undersized_bloom_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 2)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    bloom_filter = skew.key_sieve(df.filter("id % 10 = 0"), ["key"])
    matched_ids, unmatched_ids = (
        [row.id for row in part.collect()]
        for part in skew.split_by_bloom_filter(df, bloom_filter, ["key"])
    )
    assert bloom_filter.count() == 2
    assert unmatched_ids and set(range(0, 1000, 10)) < set(matched_ids)
    assert sorted(matched_ids + unmatched_ids) == list(range(1000))
