"""Select high-quality documents by importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted, one on known high-quality text and one on the whole corpus. A document's
importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the log ratios and taking the
top k samples k documents without replacement, in proportion to their weights.

The features are hashed unigrams and bigrams. A token is a case-sensitive run of letters and digits, or a run of
punctuation. A token equal to the previous one is replaced with a repeat marker, so that consecutive repeats produce
the same feature regardless of the word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Packed,
    Words,
    broadcast_model,
    byte_classes,
    struct_array,
    text_slices,
    text_udf,
    window_hashes,
)
from shelfcast.llm.frames import filter_by_doc_ids, unwrap_rows, wrap_rows
from shelfcast.operators.skew import with_position
from shelfcast.session import run_concurrently
from shelfcast.storage.tables import materialize_to_storage

BUCKET_BITS = 14
# Cap the n-gram count used in a document's weight so that length does not dominate content.
EXCERPT_NGRAMS = 256

_PUNCTUATION = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalnum() and not bytes([byte]).isspace()
)
_TOKEN_BYTES = byte_classes(b" \t\n\v\f\r", _PUNCTUATION, other=2)
_REPEAT_MARKER = np.uint64(1)
_SMOOTHING = 4


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return the n-gram count and mean log ratio for each text."""
        text_indices, buckets = _hash_ngrams(texts)
        counts = np.bincount(text_indices, minlength=len(texts))
        sums = np.bincount(text_indices, self.log_ratios.take(buckets), len(texts))
        return struct_array(ngrams=counts, affinity=sums / np.maximum(counts, 1))


def select_target_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 100_000
) -> DataFrame:
    """Select documents with ``quality`` 1 that aren't labelled ``toxic``, up to ``max_documents`` IDs in hash order."""
    eligible_ids = (
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
        .dropna()
        .distinct()
    )
    sampled_ids = eligible_ids.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    return filter_by_doc_ids(
        docs, materialize_to_storage(sampled_ids, "target-ids"), "semi"
    )


def fit_importance(raw: DataFrame, target: DataFrame) -> ImportanceModel:
    """Fit a model on the ``text`` n-gram counts of both tables. An empty target gives all documents equal weight."""
    raw_counts, target_counts = run_concurrently(
        raw.sparkSession, lambda: _count_ngrams(raw), lambda: _count_ngrams(target)
    )
    # Scale raw counts to the target size before smoothing, so that n-grams too rare to estimate have a ratio near 1.
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return ImportanceModel(
        np.log((target_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    count: int | None = None,
    min_affinity: float = -0.2,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` (log weight plus Gumbel noise) and ``kept`` (true for the top ``count`` keys).

    ``count`` defaults to the number of documents similar to the target: those whose mean log ratio per n-gram is at
    least ``min_affinity``. High-quality text scores near 0, so almost all of a clean corpus is kept.

    Null or blank text gets a null weight and key and is never kept. The noise is derived from a hash of the ID and
    text, so results are deterministic and IDs may be null. Duplicate rows tie, and all ties at the cutoff are kept.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = text_udf(
        lambda texts: model_broadcast.value.weigh(texts),
        "ngrams bigint, affinity double",
    )
    ngram_count = F.col("weighed.ngrams")
    affinity = F.col("weighed.affinity")
    scored = (
        wrap_rows(
            docs,
            weighed=score_udf("text"),
            noise=_gumbel_noise(F.xxhash64(F.lit(seed), "doc_id", "text")),
        )
        .withColumn(
            "log_weight",
            F.when(
                ngram_count > 0, affinity * F.least(ngram_count, F.lit(EXCERPT_NGRAMS))
            ),
        )
        .withColumn("sample_key", F.col("log_weight") + F.col("noise"))
    )
    # Rank only the keys. Scoring the texts twice is cheaper than shuffling them to join with their ranks.
    keys = materialize_to_storage(
        scored.select("sample_key", affinity), "sample-keys"
    ).filter(F.col("sample_key").isNotNull())
    available_count, similar_count = keys.agg(
        F.count("*"), F.count_if(F.col("affinity") >= min_affinity)
    ).first()
    cutoff = _kth_largest(
        keys, similar_count if count is None else min(count, available_count)
    )
    is_kept = F.coalesce(F.col("sample_key") >= cutoff, F.lit(False))
    return unwrap_rows(
        scored,
        log_weight=F.col("log_weight"),
        sample_key=F.col("sample_key"),
        kept=is_kept,
    )


def keep_resampled(
    docs: DataFrame, model: ImportanceModel, count: int | None = None
) -> DataFrame:
    """Return the rows selected by ``resample``, unchanged."""
    return unwrap_rows(
        resample(
            wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text")), model, count
        ).filter("kept")
    )


def _gumbel_noise(random_bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _kth_largest(keys: DataFrame, k: int) -> float:
    if k < 1:
        return float("inf")
    ranked = with_position(
        keys.select((-F.col("sample_key")).alias("descending")), [], "descending"
    )
    return -ranked.filter(F.col("position") == k).collect()[0].descending


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = Words.of(Packed.of(texts), _TOKEN_BYTES)
    text_indices = tokens.text_numbers
    hashes = tokens.hashes
    is_same_text = text_indices[1:] == text_indices[:-1]
    hashes[1:][is_same_text & (hashes[1:] == hashes[:-1])] = _REPEAT_MARKER
    ngrams = np.concatenate(
        [window_hashes(hashes, 1), window_hashes(hashes, 2)[is_same_text]]
    )
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), (
        ngrams >> (64 - BUCKET_BITS)
    ).view(np.int64)


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch[0]):
                np.add.at(counts, _hash_ngrams(batch[0][row_slice])[1], 1)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": buckets, "count": counts[buckets]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), 1 << BUCKET_BITS)
