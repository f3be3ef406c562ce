"""Detect benchmark contamination in training texts and remove the matching spans or documents.

The benchmark's word n-grams are broadcast to the executors as a hash set. Each text is scanned within its partition,
and hash matches are verified against the benchmark's words to rule out collisions. Documents are never shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Packed,
    Words,
    broadcast_model,
    byte_classes,
    slices,
    struct_array,
    text_udf,
    window_hashes,
)
from shelfcast.llm.frames import unwrap_rows, wrap_rows
from shelfcast.storage.tables import materialize_to_storage

WINDOW_WORDS = 10
# This much benchmark text produces a broadcast of about 100 MB.
BROADCAST_TEXT_BYTES = 8 << 20

_WORD_BYTES = byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), other=1
)
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_CHUNK_WORDS = 1024
_HASH_SLOTS = 1 << 16
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_HITS_SCHEMA = (
    "struct<n_words: bigint, spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,"
    " item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark n-gram), ``hit_spans`` and the sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``width`` consecutive words of an item, or the whole item
    if shorter. A span is a maximal run of matched words, given as word indices and UTF-8 byte offsets, ends exclusive.
    A benchmark larger than ``broadcast_bytes`` is split into partitions of at most that size, with one pass for each.

    A null text has no words. Rows are scanned independently, so ids may be null or duplicated. Item ids are
    deduplicated across benchmark rows; an item with a null id still produces hits, but is omitted from ``item_ids``.
    """
    wrapped = wrap_rows(docs, hits=F.lit(None).cast(_HITS_SCHEMA))
    for pass_idx, items in enumerate(
        _partition_benchmark(benchmark, width, broadcast_bytes)
    ):
        if pass_idx:
            wrapped = materialize_to_storage(wrapped, "contamination")
        wrapped = wrapped.withColumn(
            "hits", _find_hits(items, width, F.col("row.text"), F.col("hits"))
        )
    zero = F.lit(0).cast("bigint")
    return unwrap_rows(
        wrapped,
        n_words=F.col("hits.n_words"),
        n_hit=F.aggregate(
            "hits.spans", zero, lambda acc, span: acc + span.end_word - span.first_word
        ),
        hit_spans=F.col("hits.spans"),
        item_ids=F.col("hits.item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark n-gram. Other rows, including null and empty texts, are kept unchanged."""
    annotated = find_contamination(
        wrap_rows(docs, text=F.col("text")), benchmark, width
    )
    return unwrap_rows(annotated.filter(F.size("hit_spans") == 0))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched spans from ``text``, keeping every row. A null text stays null."""
    annotated = find_contamination(
        wrap_rows(docs, text=F.col("text")), benchmark, width
    )
    return unwrap_rows(
        annotated, text=text_udf(_remove_spans, "string")("text", "hit_spans")
    )


def _partition_benchmark(
    benchmark: DataFrame, width: int, limit: int
) -> list[DataFrame]:
    """Split the benchmark into one or more partitions, computing their sizes before collecting any text.

    Items are chunked and hashed into buckets, and each partition holds as many buckets as fit in ``limit`` bytes.
    A partition exceeds the limit only if a single bucket does, for example because of one extremely long word.
    """
    chunks = (
        benchmark.filter(F.length("text") > 0)
        .select(
            F.col("item_id").cast("string"),
            F.explode(_split_into_chunks(F.col("text"), width)).alias("text"),
        )
        .distinct()
        .withColumn("slot", F.pmod(F.xxhash64("item_id", "text"), F.lit(_HASH_SLOTS)))
    )
    bucket_sizes = (
        chunks.groupBy("slot")
        .agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))))
        .toArrow()
    )
    buckets, sizes = (
        column.to_numpy() for column in bucket_sizes.sort_by("slot").columns
    )
    bucket_ranges = [
        buckets[bucket_slice][[0, -1]].tolist() for bucket_slice in slices(sizes, limit)
    ]
    return [
        chunks.filter(F.col("slot").between(first, last))
        for first, last in bucket_ranges
    ] or [chunks]


def _split_into_chunks(text: Column, width: int) -> Column:
    """Split an item into overlapping chunks that preserve its exact n-grams. Items under ``width`` words stay whole."""
    word_re = f"(?:[{_SEPARATORS}]*+[^{_SEPARATORS}]++)"
    chunk_re = rf"\G(?=({word_re}{{{width},{_CHUNK_WORDS + width - 1}}}+)){word_re}{{1,{_CHUNK_WORDS}}}+"
    chunks = F.regexp_extract_all(text, F.lit(chunk_re))
    return F.when(F.size(chunks) > 0, chunks).otherwise(F.array(text))


class _NormalisedTexts:
    def __init__(self, texts: pa.Array):
        packed = Packed.of(pc.ascii_lower(texts))
        self.content = packed.data.tobytes()
        self.offsets = packed.offsets
        self.words = Words.of(packed, _WORD_BYTES)

    def window(self, first_word: int, end: int) -> bytes:
        bounds = zip(
            self.words.starts[first_word:end].tolist(),
            self.words.ends[first_word:end].tolist(),
            strict=True,
        )
        return b" ".join([self.content[start:stop] for start, stop in bounds])


class _WindowIndex:
    """An index of benchmark n-grams, sorted by hash. A bitmap prefilter rejects nearly all non-matching hashes."""

    def __init__(self, items: pa.Table, width: int):
        self.item_ids = items["item_id"].to_pylist()
        self.texts = _NormalisedTexts(items["text"])
        words = self.texts.words
        self.item_widths = np.minimum(np.diff(words.offsets), width)
        self.widths = np.unique(self.item_widths[self.item_widths > 0]).tolist()

        item_idx = words.text_numbers
        starts = np.flatnonzero(
            np.arange(len(item_idx)) + self.item_widths[item_idx]
            <= words.offsets[item_idx + 1]
        )
        hashes = np.empty(len(starts), np.uint64)
        for item_width in self.widths:
            has_width = self.item_widths[item_idx[starts]] == item_width
            hashes[has_width] = window_hashes(words.hashes, item_width)[
                starts[has_width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.firsts = starts[order]
        self.items = item_idx[starts[order]]

        bits = len(hashes).bit_length() + 4
        self.shift = 64 - bits
        self.screen = np.zeros(1 << bits, bool)
        self.screen[self.hashes >> self.shift] = True

    def occurrences(
        self, texts: _NormalisedTexts
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the text index, start and end word indices, and item ids of each verified match."""
        words, match_cache = texts.words, {}
        for width in self.widths:
            hashes = window_hashes(words.hashes, width)
            starts = np.flatnonzero(
                self.screen.take((hashes >> self.shift).view(np.int64))
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            is_candidate = (low < high) & (starts + width <= words.offsets[rows + 1])
            for row, start, *entry_range in np.column_stack([rows, starts, low, high])[
                is_candidate
            ].tolist():
                ngram = texts.window(start, start + width)
                if ngram not in match_cache:
                    match_cache[ngram] = self._items_with(ngram, slice(*entry_range))
                if match_cache[ngram]:
                    yield row, start, start + width, match_cache[ngram]

    def _items_with(self, ngram: bytes, entry_range: slice) -> frozenset:
        return frozenset(
            self.item_ids[item_idx]
            for start, item_idx in zip(
                self.firsts[entry_range], self.items[entry_range], strict=True
            )
            if self.texts.window(start, start + self.item_widths[item_idx]) == ngram
        )


def _find_hits(
    items: DataFrame, width: int, text: Column, previous_hits: Column
) -> Column:
    broadcast_index = broadcast_model(
        items.sparkSession, _WindowIndex(items.toArrow(), width)
    )

    def scan_batch(
        texts: pa.Array, previous_spans: pa.Array, previous_ids: pa.Array
    ) -> pa.Array:
        normalised = _NormalisedTexts(texts)
        words = normalised.words
        spans = [row_spans or [] for row_spans in previous_spans.to_pylist()]
        item_ids = [row_item_ids or [] for row_item_ids in previous_ids.to_pylist()]
        ranges = defaultdict(list)
        id_sets = defaultdict(set)
        for row, start, end, ids in broadcast_index.value.occurrences(normalised):
            word_base = words.offsets[row]
            byte_base = normalised.offsets[row]
            ranges[row].append(
                (
                    start - word_base,
                    end - word_base,
                    words.starts[start] - byte_base,
                    words.ends[end - 1] - byte_base,
                )
            )
            id_sets[row].add(ids)
        for row, row_ranges in ranges.items():
            spans[row] = _merge_spans(
                row_ranges + [tuple(span.values()) for span in spans[row]]
            )
            item_ids[row] = sorted(set(item_ids[row]).union(*id_sets[row]) - {None})
        return struct_array(
            n_words=np.diff(words.offsets),
            spans=pa.array(spans, _SPANS_TYPE),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    return text_udf(scan_batch, _HITS_SCHEMA)(
        text, previous_hits["spans"], previous_hits["item_ids"]
    )


def _merge_spans(ranges: list[tuple[int, int, int, int]]) -> list[dict]:
    spans = []
    for first_word, end_word, start, end in sorted(ranges):
        if not spans or first_word > spans[-1]["end_word"]:
            spans.append(
                {
                    "first_word": first_word,
                    "end_word": end_word,
                    "start": start,
                    "end": end,
                }
            )
        elif end_word > spans[-1]["end_word"]:
            spans[-1].update(end_word=end_word, end=end)
    return spans


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    contents = texts.cast(pa.large_binary()).to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            gaps = zip(
                [0, *(span["end"] for span in row_spans)],
                [*(span["start"] for span in row_spans), None],
                strict=True,
            )
            contents[row] = b"".join(contents[row][start:end] for start, end in gaps)
    return pa.array(contents, texts.type)
