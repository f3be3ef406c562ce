"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (IBLTs).

Each paragraph digest is added to one cell in each row of a small table. Subtracting the tables of two versions
cancels their shared paragraphs, regardless of length. Decoding, or peeling, repeatedly extracts digests from cells
that contain only one (Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?", 2011).

A paragraph is a non-empty line. Paragraph order is ignored, but duplicates count. Null text is treated as empty. These
are column functions: they need no shuffle, give duplicate rows the same result, and don't affect other columns.
"""

import base64
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from shelfcast.llm.batches import (
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    struct_array,
    text_udf,
)

SKETCH_ROWS = 3
SKETCH_WIDTH = 8
DIFFERENCE_SCHEMA = (
    "removed array<bigint>, added array<bigint>, likeness double, width int"
)

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_SLICE_BYTES = 2 << 20


def fingerprint(text: Column, width: int = SKETCH_WIDTH) -> Column:
    """Return the text's Base64-encoded IBLT of ``SKETCH_ROWS`` by ``width`` cells. Equal texts have equal fingerprints.

    Up to ``2 * width`` differing paragraphs can usually be decoded from two fingerprints.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tables = _Paragraphs.of(texts).tables(np.arange(len(texts)), width)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return text_udf(compute_fingerprints, "string", _SLICE_BYTES)(text)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Compute a ``DIFFERENCE_SCHEMA`` struct from two stored fingerprints of the same width, without the texts.

    Returns null if too many paragraphs differ or either fingerprint is null; fall back to ``text_difference`` then.
    """

    def compute_diffs(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        valid_rows = np.flatnonzero(
            np.asarray(old_batch.is_valid()) & np.asarray(new_batch.is_valid())
        )
        is_decoded, diffs = _compare_tables(
            _decode_fingerprints(old_batch.take(valid_rows)),
            _decode_fingerprints(new_batch.take(valid_rows)),
        )
        return _restore_row_order([valid_rows[is_decoded]], [diffs], len(old_batch))

    return text_udf(compute_diffs, DIFFERENCE_SCHEMA, _SLICE_BYTES)(old, new)


def text_difference(old: Column, new: Column, width: int = SKETCH_WIDTH) -> Column:
    """Return the digests of the ``removed`` and ``added`` paragraphs, and the similarity of the two versions.

    ``likeness`` is the Jaccard similarity of the paragraphs, or 1 if neither text has any. Tables start at ``width``
    and are rebuilt at double the width whenever decoding fails; the result includes the ``width`` that succeeded.
    """

    def compute_diffs(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        old_paragraphs = _Paragraphs.of(old_batch)
        new_paragraphs = _Paragraphs.of(new_batch)
        pending = np.arange(len(old_batch))
        table_width = width
        row_indices = []
        results = []
        while len(pending):
            is_decoded, diffs = _compare_tables(
                old_paragraphs.tables(pending, table_width),
                new_paragraphs.tables(pending, table_width),
            )
            row_indices.append(pending[is_decoded])
            results.append(diffs)
            pending = pending[~is_decoded]
            table_width = table_width * 2
        return _restore_row_order(row_indices, results, len(old_batch))

    return text_udf(compute_diffs, DIFFERENCE_SCHEMA, _SLICE_BYTES)(old, new)


def paragraph_digests(text: Column) -> Column:
    """Return each paragraph's digest in order, for mapping the digests in a diff back to paragraphs."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        paragraphs = _Paragraphs.of(texts)
        return list_array(paragraphs.offsets, paragraphs.digests.view(np.int64))

    return text_udf(compute_digests, "array<bigint>", _SLICE_BYTES)(text)


@dataclass(frozen=True)
class _Paragraphs:
    digests: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Paragraphs":
        digests, counts = [], []
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            doc_digests = [
                xxhash.xxh3_64_intdigest(line) for line in text.splitlines() if line
            ]
            digests += (
                doc_digests
                if len(set(doc_digests)) == len(doc_digests)
                else _disambiguate_digests(doc_digests)
            )
            counts.append(len(doc_digests))
        return cls(mix64(np.array(digests, np.uint64)), lengths_to_offsets(counts))

    def tables(self, text_indices: np.ndarray, width: int) -> np.ndarray:
        """Build one IBLT per selected text. ``text_indices`` must be in ascending order."""
        parent_indices = offsets_to_parent_indices(self.offsets)
        mask = np.isin(parent_indices, text_indices)
        tables = np.zeros((len(text_indices), SKETCH_ROWS, width), _CELL_DTYPE)
        _update_tables(
            tables,
            np.searchsorted(text_indices, parent_indices[mask]),
            self.digests[mask],
            np.int32(1),
        )
        return tables


def _disambiguate_digests(digests: list[int]) -> list[int]:
    # Duplicate digests would cancel out under XOR, so give each occurrence a distinct digest.
    occurrences, unique_digests = Counter(), []
    for digest in digests:
        unique_digests.append(digest ^ occurrences[digest])
        occurrences[digest] += 1
    return unique_digests


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _update_tables(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    counts: np.ndarray,
) -> None:
    width = tables.shape[2]
    cells = tables.reshape(-1)
    checksums = _checksum(digests)
    for row in range(SKETCH_ROWS):
        columns = mix64(digests + (width * SKETCH_ROWS + row)) % width
        cell_indices = (table_indices * SKETCH_ROWS + row) * width + columns.astype(
            np.int64
        )
        np.add.at(cells["count"], cell_indices, counts)
        np.bitwise_xor.at(cells["digests"], cell_indices, digests)
        np.bitwise_xor.at(cells["checks"], cell_indices, checksums)


def _peel(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decode the tables in place as far as possible. Return each recovered entry's table index, digest and sign."""
    recovered = []
    for _ in range(SKETCH_ROWS * tables.shape[2]):
        # A digest maps to one cell per row, so processing one row at a time never removes it twice.
        for row in range(SKETCH_ROWS):
            table_indices, columns = np.nonzero(np.abs(tables["count"][:, row]) == 1)
            cells = tables[table_indices, row, columns]
            is_pure = _checksum(cells["digests"]) == cells["checks"]
            table_indices, digests, signs = (
                table_indices[is_pure],
                cells["digests"][is_pure],
                cells["count"][is_pure],
            )
            _update_tables(tables, table_indices, digests, -signs)
            recovered.append((table_indices, digests, signs))
        if not any(
            len(table_indices) for table_indices, _, _ in recovered[-SKETCH_ROWS:]
        ):
            break
    return tuple(np.concatenate(arrays) for arrays in zip(*recovered, strict=True))


def _compare_tables(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the table pairs that were fully decoded, and the diffs for those pairs."""
    delta = old.copy()
    delta["count"] -= new["count"]
    delta["digests"] ^= new["digests"]
    delta["checks"] ^= new["checks"]
    table_indices, digests, signs = _peel(delta)
    order = np.lexsort((digests.view(np.int64), table_indices))
    table_indices, digests, is_removed = (
        table_indices[order],
        digests.view(np.int64)[order],
        signs[order] > 0,
    )

    n_removed, n_added = (
        np.bincount(table_indices[mask], minlength=len(old))
        for mask in (is_removed, ~is_removed)
    )
    n_old = old["count"][:, 0].sum(axis=1)
    n_union = n_old + n_added
    diffs = struct_array(
        removed=list_array(lengths_to_offsets(n_removed), digests[is_removed]),
        added=list_array(lengths_to_offsets(n_added), digests[~is_removed]),
        likeness=np.divide(
            n_old - n_removed, n_union, out=np.ones(len(old)), where=n_union > 0
        ),
        width=np.full(len(old), old.shape[2], np.int32),
    )
    is_decoded = ~np.any(
        [delta[field].any(axis=(1, 2)) for field in _CELL_DTYPE.names], axis=0
    )
    return is_decoded, diffs.filter(is_decoded)


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    tables = [
        np.frombuffer(base64.b64decode(encoded), _CELL_DTYPE).reshape(SKETCH_ROWS, -1)
        for encoded in fingerprints.to_pylist()
    ]
    return (
        np.stack(tables)
        if tables
        else np.zeros((0, SKETCH_ROWS, SKETCH_WIDTH), _CELL_DTYPE)
    )


def _restore_row_order(
    row_indices: list[np.ndarray], results: list[pa.Array], n_rows: int
) -> pa.Array:
    result_indices = np.full(n_rows, -1)
    row_indices = np.concatenate(row_indices)
    result_indices[row_indices] = np.arange(len(row_indices))
    return pa.concat_arrays(results).take(
        pa.array(result_indices, mask=result_indices < 0)
    )
