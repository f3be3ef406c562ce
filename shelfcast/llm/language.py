"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit has a linear classifier over hashed byte n-grams that separates
languages with that bit set from the rest. The large Hamming distance between codewords tolerates a few bit errors.
Decoding is loss-weighted: a language's distance is the exponential loss of the margins against its codeword, with
each bit weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Packed,
    broadcast_model,
    list_array,
    struct_array,
    text_slices,
    text_udf,
)
from shelfcast.llm.frames import unwrap_rows, wrap_rows
from shelfcast.storage.tables import materialize_to_storage

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
BUCKET_BITS = 17
# Limits the size of the model, which is collected and broadcast: at most 127 classifiers of 512 KB each.
MAX_LANGUAGES = 128

_BUCKETS = 1 << BUCKET_BITS
_CHUNK_SIZE = 1 << 15
_PADDING = max(ORDERS) - 1
_SMOOTHING = 0.02
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` holds 1 or -1 for each language and bit, ``trust`` holds the corresponding decoding weights, and
    ``weights`` holds one row of classifier weights per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text. Magnitudes grow logarithmically with the letter count."""
        padded = _pad_texts(texts)
        sums = np.zeros((len(self.weights), len(texts)))
        letter_counts = np.zeros(len(texts))
        for rows, starts, buckets, is_letter in _iter_ngrams(padded):
            letter_counts[rows] += np.add.reduceat(is_letter, starts, dtype=np.int64)
            for bit, weights in enumerate(self.weights):
                sums[bit, rows] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), starts, dtype=np.float64
                )
        return (
            sums * np.log10(10 + letter_counts) / (len(ORDERS) * (letter_counts + 1))
        ).T

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and a confidence score: 1 - nearest / second-nearest distance."""
        if len(self.languages) < 2:
            return np.zeros(len(margins), np.int64), np.full(
                len(margins), float(len(self.languages))
            )
        loss_if_set = np.exp(-margins.clip(-20, 20))
        is_set = self.codewords > 0
        distances = (
            loss_if_set @ (self.trust * is_set).T
            + (1 / loss_if_set) @ (self.trust * ~is_set).T
        )
        nearest, second_nearest = np.sort(distances, axis=1)[:, :2].T
        return distances.argmin(axis=1), (1 - nearest / second_nearest).round(6)


def codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of 1 and -1 per language. Any two rows differ in at least half their bits.

    Up to six languages use an exhaustive code (one bit per binary split); more use the rows of a Hadamard matrix.
    """
    indices = np.arange(num_languages)
    if num_languages <= 6:
        patterns = (1 << indices) >> 1
        num_bits = max(num_languages - 1, 0)
    else:
        patterns = indices
        num_bits = (num_languages - 1).bit_length()
    return np.where(
        np.bitwise_count(patterns[:, None] & np.arange(1, 1 << num_bits)) % 2, 1, -1
    )


def fit_language_model(
    docs: DataFrame, rows_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by hashing ``doc_id``.
    Rows are not deduplicated. If there are no usable rows, the model predicts ``und`` for every text.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    row_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    row_count = F.lit(list(row_counts.values())).cast("array<bigint>")[
        _language_index(list(row_counts))
    ]
    in_sample = F.pmod(F.xxhash64("doc_id"), row_count) < rows_per_language
    examples = materialize_to_storage(
        labelled.filter(in_sample & F.col("text").rlike(r"\p{L}")).drop("doc_id"),
        "language-examples",
    )

    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    code_matrix = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code_matrix, code_matrix, np.empty((0, _BUCKETS + 1), np.float32)
        )
    examples = examples.select(_language_index(languages).alias("language"), "text")
    weights = _fit_bit_classifiers(_count_ngrams(examples, len(languages)), code_matrix)
    model = LanguageModel(languages, code_matrix, np.ones(code_matrix.shape), weights)
    accuracy = _bit_accuracy(examples, model)
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_languages(
    docs: DataFrame, model: LanguageModel, ambiguity_threshold: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1, and an ``ambiguous`` flag for scores below ``ambiguity_threshold``.

    Predictions use the full text and no other column, so duplicate rows get the same result. Null texts and texts
    without letters get ``und`` with score 0. Ties also score 0 and resolve to the language that sorts first.
    No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        nearest, score = model_broadcast.value.decode(
            model_broadcast.value.margins(texts)
        )
        labels = pa.array([*model_broadcast.value.languages, UNDETERMINED])
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        return struct_array(
            lang=labels.take(np.where(has_letter, nearest, len(labels) - 1)),
            score=score * has_letter,
        )

    predictions = wrap_rows(
        docs, guess=text_udf(predict, "lang string, score double", 1 << 20)("text")
    )
    score = F.col("guess.score")
    return unwrap_rows(
        predictions,
        lang_pred=F.col("guess.lang"),
        score=score,
        ambiguous=score < ambiguity_threshold,
    )


def _language_index(languages: list[str]) -> Column:
    return (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")


def _pad_texts(texts: pa.Array) -> Packed:
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    return Packed.of(pc.binary_join_element_wise(" ", lowercased, " " * _PADDING, ""))


def _iter_ngrams(
    padded: Packed,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, text start offsets, hash buckets by n-gram order and position, and letter mask.

    N-grams that start with two spaces map to an extra sentinel bucket with zero weight. This covers every n-gram
    that crosses a boundary between texts.
    """
    data = _LETTERS_ONLY.take(padded.data)
    for begin in range(0, len(data) - _PADDING, _CHUNK_SIZE):
        end = min(begin + _CHUNK_SIZE, len(data) - _PADDING)
        four_grams = np.ndarray(end - begin, "<u4", data, begin, (1,)).copy()
        hashes = np.stack([(four_grams << 8 * (4 - order)) + order for order in ORDERS])
        hashes ^= hashes >> 15
        hashes *= 0x9E3779B1
        buckets = np.where(
            four_grams & 0xFFFF == 0x2020, _BUCKETS, hashes >> (32 - BUCKET_BITS)
        ).astype(np.int64)
        rows = slice(
            np.searchsorted(padded.offsets, begin, "right") - 1,
            np.searchsorted(padded.offsets, end),
        )
        yield rows, np.maximum(padded.offsets[rows] - begin, 0), buckets, data[
            begin:end
        ] != 32


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_languages, _BUCKETS + 1), np.int64)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for text_slice in text_slices(texts, 1 << 20):
                    for _, _, buckets, _ in _iter_ngrams(_pad_texts(texts[text_slice])):
                        np.add.at(counts[language], buckets.ravel(), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    totals = (
        examples.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((num_languages, _BUCKETS + 1))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[:, :_BUCKETS]


def _fit_bit_classifiers(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Compute n-gram log-odds for each bit, rescaled so the closest languages of its two classes score 1 and -1."""
    freqs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = freqs + _SMOOTHING * (
        freqs.mean(axis=0) + 1 / np.count_nonzero(freqs.any(axis=0))
    )
    weights = np.zeros((code_matrix.shape[1], _BUCKETS + 1), np.float32)
    for bit, is_set in enumerate(code_matrix.T > 0):
        log_odds = np.log(smoothed[is_set].max(axis=0) / smoothed[~is_set].max(axis=0))
        expected_scores = freqs @ log_odds
        min_positive = expected_scores[is_set].min()
        max_negative = expected_scores[~is_set].max()
        centred = np.where(
            freqs.any(axis=0), 2 * log_odds - min_positive - max_negative, 0
        )
        weights[bit, :_BUCKETS] = centred / max(min_positive - max_negative, 1e-3)
    return weights


def _bit_accuracy(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the smoothed classifier accuracy for each language and bit."""
    model_broadcast = broadcast_model(examples.sparkSession, model)

    def predict_bits(texts: pa.Array) -> pa.Array:
        margins = model_broadcast.value.margins(texts)
        return list_array(
            np.arange(len(texts) + 1) * margins.shape[1],
            pa.array((margins > 0).ravel()),
        )

    bits = F.posexplode(
        text_udf(predict_bits, "array<boolean>", 1 << 20)("text")
    ).alias("bit", "is_set")
    bit_counts = (
        examples.select("language", bits)
        .groupBy("language", "bit")
        .agg(F.count_if("is_set"), F.count("*"))
    )
    positive_rate = np.zeros(model.codewords.shape)
    for language, bit, num_positive, total in bit_counts.collect():
        positive_rate[language, bit] = (num_positive + 1) / (total + 2)
    return np.where(model.codewords > 0, positive_rate, 1 - positive_rate)
