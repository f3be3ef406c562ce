"""Exact substring deduplication: remove long byte strings found in earlier documents, using run-length indexes.

The corpus is too large to index in one task, so sliding windows are partitioned to co-locate identical ones:

1. The texts are shuffled once, into blocks of a few megabytes. A window's *anchor* (minimizer) is the minimum hash of
   its shorter substrings. Identical windows have the same anchor, and about a dozen adjacent windows share one.
2. Each block emits its distinct anchors. Windows whose anchor occurs in only one document are pruned, which
   eliminates most of the corpus. Every other anchor is assigned to a group keyed by one of the document segments
   containing it, so that a duplicated passage stays contiguous.
3. Each group's passages are shuffled to one task, where later documents are streamed against indexes of earlier ones.

To avoid skew, hot anchors (those found in very many documents) are not assigned a group. Their passages are matched
within each block, and the few windows that are new to the block are then partitioned individually by their own hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Packed,
    list_array,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    struct_array,
    text_slices,
    window_hashes,
)
from shelfcast.llm.run_length_index import (
    find_novel_windows,
    true_ranges,
    window_starts,
)

MATCH_BYTES = 50
BLOCK_BYTES = 4 << 20
INDEX_BYTES = 1 << 20
# An anchor is hot if its document frequency exceeds either this fraction of the corpus or this absolute count.
HOT_SHARE, HOT_DOCUMENTS = 0.02, 10_000

_UNSHARED, _HOT = -2, -1
_HASH_CHUNK_SIZE = 1 << 15
# Split long documents into segments ("places") of this many bytes to keep groups small.
_PLACE_BYTES = 1 << 14
_ANCHORS_SCHEMA = (
    "bucket bigint, block bigint, hashes binary, places binary, counts binary"
)
_ROUTES_SCHEMA = "block bigint, bucket bigint, hashes binary, groups binary"
_PASSAGES_SCHEMA = "group bigint, document bigint, block bigint, start bigint, end bigint, content binary"
_MATCHES_SCHEMA = "block bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>,"
    " kept_bytes binary"
)


def remove_repeats(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    index_bytes: int = INDEX_BYTES,
    hot_documents: int = HOT_DOCUMENTS,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length), ``n_removed``, the merged
    ``removed_spans`` and ``kept_bytes``, which may split a multi-byte character. Other columns are ignored. Matches
    are computed against the original input. ``block_bytes``, ``index_bytes`` and ``hot_documents`` affect only
    performance, not the result.

    Null text is treated as empty. Duplicates within a document, or between rows with the same ID, are preserved.
    Null IDs sort last.
    """
    if length < 2:
        raise ValueError("a repeat has at least two bytes")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    doc_count, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    block_count = max(
        math.ceil((total_bytes or 0) / block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    hot_threshold = min(hot_documents, max(HOT_SHARE * doc_count, 100))
    steps = _DeduplicationSteps(
        length, math.ceil(block_count / 2), hot_threshold, index_bytes
    )

    # All three steps that read the texts reuse this shuffle.
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count))
    ).groupBy("block")
    anchors = blocks.applyInArrow(
        lambda rows: steps.report_anchors(rows), _ANCHORS_SCHEMA
    )
    routes = anchors.groupBy("bucket").applyInArrow(
        lambda anchor_stats: steps.route_anchors(anchor_stats), _ROUTES_SCHEMA
    )
    cogrouped = blocks.cogroup(routes.groupBy("block"))
    passages = cogrouped.applyInArrow(
        lambda rows, block_routes: steps.cut_passages(rows, block_routes),
        _PASSAGES_SCHEMA,
    )
    sorted_passages = passages.repartition("group").sortWithinPartitions(
        "group", "document"
    )
    matches = sorted_passages.mapInArrow(steps.match_passages, _MATCHES_SCHEMA)
    return blocks.cogroup(matches.groupBy("block")).applyInArrow(
        _remove_matches, _RESULT_SCHEMA
    )


class _Block:
    """A block's rows, sorted deterministically so that byte offsets are stable across steps and task retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.texts = Packed.of(rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def passages(
        self, groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        doc_ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).take(
            self.rows_at(starts)
        )
        columns = [groups, doc_ids, np.full(len(starts), self.number), starts, ends]
        names = ["group", "document", "block", "start", "end", "content"]
        return pa.table([*columns, self.texts.cut(starts, ends).to_arrow()], names)


@dataclass(frozen=True)
class _DeduplicationSteps:
    length: int
    buckets: int
    hot: float
    index_bytes: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors by bucket, with their first segment and count (1 if in one document)."""
        block = _Block(rows)
        starts, _, anchors = self._stretches(block.texts)
        row_indices = block.rows_at(starts)
        segments = offsets_to_parent_indices(
            run_offsets(
                row_indices, (starts - block.texts.offsets[row_indices]) // _PLACE_BYTES
            )
        )
        order = np.argsort(anchors)
        anchors = anchors[order]
        row_indices = row_indices[order]
        segments = segments[order]
        run_bounds = run_offsets(anchors)
        run_starts = run_bounds[:-1]
        is_shared = np.minimum.reduceat(row_indices, run_starts) < np.maximum.reduceat(
            row_indices, run_starts
        )
        counts = np.where(is_shared, np.minimum(np.diff(run_bounds), 0xFFFF), 1)
        anchors = anchors[run_starts]
        bucket_offsets = run_offsets(anchors >> 32)
        return pa.table(
            {
                "bucket": anchors[bucket_offsets[:-1]] >> 32,
                "block": np.full(len(bucket_offsets) - 1, block.number),
                "hashes": _to_binary(anchors.astype(np.uint32), bucket_offsets),
                "places": _to_binary(
                    np.minimum.reduceat(segments, run_starts).astype(np.uint16),
                    bucket_offsets,
                ),
                "counts": _to_binary(counts.astype(np.uint16), bucket_offsets),
            }
        )

    def route_anchors(self, anchor_stats: pa.Table) -> pa.Table:
        """Assign each block's shared anchors to groups. A hash collision only adds an extra candidate passage."""
        hashes, offsets = _from_binary(anchor_stats["hashes"], np.uint32)
        segments = (
            anchor_stats["block"].to_numpy()[offsets_to_parent_indices(offsets)] << 16
            | _from_binary(anchor_stats["places"], np.uint16)[0]
        )
        order = np.argsort(hashes)
        run_bounds = run_offsets(hashes[order])
        counts = np.add.reduceat(
            _from_binary(anchor_stats["counts"], np.uint16)[0][order],
            run_bounds[:-1],
            dtype=np.int64,
        )
        first_segments = np.minimum.reduceat(segments[order], run_bounds[:-1])
        groups = np.empty(len(hashes), np.int64)
        groups[order] = np.select(
            [counts == 1, counts > self.hot], [_UNSHARED, _HOT], first_segments
        )[offsets_to_parent_indices(run_bounds)]
        shared_indices = np.flatnonzero(groups != _UNSHARED)
        offsets = np.searchsorted(shared_indices, offsets)
        routes = anchor_stats.select(["block", "bucket"]).append_column(
            "hashes", _to_binary(hashes[shared_indices], offsets)
        )
        return routes.append_column(
            "groups", _to_binary(groups[shared_indices], offsets)
        ).filter(np.diff(offsets) > 0)

    def cut_passages(self, rows: pa.Table, routes: pa.Table) -> pa.Table:
        """Extract a block's candidate duplicate passages with their groups. Null content marks a confirmed match."""
        block = _Block(rows)
        starts, ends, anchors = self._stretches(block.texts)
        hashes, offsets = _from_binary(routes["hashes"], np.uint32)
        routed_anchors = pa.array(
            routes["bucket"].to_numpy()[offsets_to_parent_indices(offsets)] << 32
            | hashes
        )
        groups = pa.array(_from_binary(routes["groups"], np.int64)[0]).take(
            pc.index_in(anchors, routed_anchors)
        )
        groups = groups.fill_null(_UNSHARED).to_numpy()
        run_bounds = run_offsets(groups, block.rows_at(starts))
        groups, starts, ends = (
            groups[run_bounds[:-1]],
            starts[run_bounds[:-1]],
            ends[run_bounds[1:] - 1] + self.length - 1,
        )

        regular_passages, hot_passages = (
            block.passages(groups[mask], starts[mask], ends[mask])
            for mask in (groups >= 0, groups == _HOT)
        )
        matches, contents, is_novel = self._match(hot_passages)
        novel_starts = np.flatnonzero(is_novel)
        windows = _slice_passages(
            hot_passages, contents, novel_starts, novel_starts + self.length
        )
        windows = windows.set_column(
            0,
            "group",
            [window_hashes(contents.data, self.length)[novel_starts].view(np.int64)],
        )
        matches = matches.set_column(0, "group", matches["start"])
        return pa.concat_tables(
            [regular_passages, windows, matches], promote_options="default"
        )

    def match_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Match sorted passages in chunks, carrying only the last group's novel windows into the next chunk."""
        carryover = []
        for batch in batches:
            yield batch.filter(batch["content"].is_null()).select(
                ["block", "start", "end"]
            )
            batch = batch.drop_null()
            for row_slice in text_slices(batch["content"], self.index_bytes):
                passages = pa.concat_tables([*carryover, pa.table(batch[row_slice])])
                matches, contents, is_novel = self._match(passages)
                yield from matches.select(["block", "start", "end"]).to_batches()
                is_novel[
                    : contents.offsets[run_offsets(passages["group"].to_numpy())[-2]]
                ] = False
                starts, ends = true_ranges(is_novel)
                carryover = [
                    _slice_passages(passages, contents, starts, ends + self.length - 1)
                ]

    def _match(self, passages: pa.Table) -> tuple[pa.Table, Packed, np.ndarray]:
        """Return the matched ranges, the packed passage contents, and a mask of unmatched window starts."""
        contents = Packed.of(passages["content"])
        is_novel = find_novel_windows(
            contents,
            passages["group"].to_numpy(),
            passages["document"].to_numpy(),
            self.length,
        )
        starts, ends = true_ranges(window_starts(contents, self.length) & ~is_novel)
        return (
            _slice_passages(
                passages.drop_columns("content"),
                contents,
                starts,
                ends + self.length - 1,
            ),
            contents,
            is_novel,
        )

    def _stretches(self, texts: Packed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor (packed bucket and 32-bit hash) of each run of windows sharing an anchor."""
        anchor_bytes = max(1, self.length * 9 // 16)
        is_window_start = window_starts(texts, self.length)
        run_chunks = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(texts.data) - self.length + 1, _HASH_CHUNK_SIZE):
            hashes = window_hashes(
                texts.data[offset : offset + _HASH_CHUNK_SIZE + self.length - 1],
                anchor_bytes,
            )
            minima = _sliding_minima(hashes, self.length - anchor_bytes + 1)
            run_bounds = run_offsets(
                minima, is_window_start[offset : offset + len(minima)]
            )
            run_chunks.append(
                np.stack(
                    [
                        offset + run_bounds[:-1],
                        offset + run_bounds[1:],
                        mix64(minima[run_bounds[:-1]]).view(np.int64),
                    ]
                )
            )
        runs = np.concatenate(run_chunks, axis=1)
        starts, ends, hashes = runs.compress(is_window_start[runs[0]], axis=1)
        return starts, ends, (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF


def _remove_matches(rows: pa.Table, matches: pa.Table) -> pa.Table:
    block = _Block(rows)
    texts = block.texts
    # Add a one-byte gap after each row so that spans from adjacent rows are not merged.
    gaps = block.rows_at(matches["start"].to_numpy())
    starts, ends = merge_ranges(
        matches["start"].to_numpy() + gaps, matches["end"].to_numpy() + gaps
    )
    span_offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    row_indices = offsets_to_parent_indices(span_offsets)
    starts = starts - row_indices
    ends = ends - row_indices

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    spans = struct_array(
        start=starts - texts.offsets[row_indices], end=ends - texts.offsets[row_indices]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": texts.lengths,
            "n_removed": np.diff(cumulative_removed),
            "removed_spans": list_array(span_offsets, spans),
            "kept_bytes": Packed(
                texts.data[is_kept], texts.offsets - cumulative_removed
            ).to_arrow(),
        }
    )


def _slice_passages(
    passages: pa.Table, contents: Packed, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Extract byte ranges of the packed contents as new passages with the same columns."""
    passage_indices = np.searchsorted(contents.offsets, starts, "right") - 1
    shifts = (passages["start"].to_numpy() - contents.offsets[:-1])[passage_indices]
    slices = passages.select(["group", "document", "block"]).take(passage_indices)
    slices = slices.append_column("start", [starts + shifts]).append_column(
        "end", [ends + shifts]
    )
    if "content" in passages.column_names:
        slices = slices.append_column("content", contents.cut(starts, ends).to_arrow())
    return slices


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into binary values, which is much cheaper than one row per number."""
    return Packed(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    packed = Packed.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize
