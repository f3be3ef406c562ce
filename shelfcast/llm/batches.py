"""NumPy helpers for processing text batches within a task: byte buffers, tokenization and rolling hashes."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text to process at a time, so that intermediate arrays stay in the CPU cache.
SLICE_BYTES = 1 << 17

_HASH_CHUNK_WORDS = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


@dataclass(frozen=True)
class Packed:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Packed":
        """Pack the texts as UTF-8 bytes, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        if not offsets[-1]:
            return cls(np.empty(0, np.uint8), offsets)
        _, offsets_buffer, data = texts.buffers()
        start = np.frombuffer(offsets_buffer, np.int64)[texts.offset]
        return cls(np.frombuffer(data, np.uint8, offsets[-1], start), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Packed":
        """Extract the given ranges of ``data`` as separate strings."""
        data = memoryview(self.data)
        joined = b"".join(
            [
                data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
        )
        return Packed(
            np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class Words:
    """Word boundaries and hashes for packed texts. Text ``i`` has the words at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Packed, byte_classes: np.ndarray) -> "Words":
        """Tokenize the texts. A word is a maximal run of bytes with the same non-zero class."""
        classes = byte_classes.take(texts.data)
        is_boundary = np.empty(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes.take(boundaries[:-1]) > 0)
        starts = boundaries.take(word_runs)
        ends = boundaries.take(word_runs + 1)
        hashes = np.empty(len(starts), np.uint64)
        for first_word in range(0, len(starts), _HASH_CHUNK_WORDS):
            chunk = slice(first_word, first_word + _HASH_CHUNK_WORDS)
            base = starts[first_word]
            hashes[chunk] = _hash_ranges(
                texts.data[base : ends[chunk][-1]],
                starts[chunk] - base,
                ends[chunk] - base,
            )
        return cls(starts, ends, hashes, np.searchsorted(starts, texts.offsets))

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)


def byte_classes(*byte_groups: bytes, other: int) -> np.ndarray:
    """Build a byte-to-class lookup table: ``i`` for bytes in ``byte_groups[i]``, and ``other`` for the rest."""
    classes = np.full(256, other, np.uint8)
    for class_id, byte_group in enumerate(byte_groups):
        classes[list(byte_group)] = class_id
    return classes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert string lengths to start offsets in a packed buffer, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent string for each element of a packed buffer."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in order."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` values. Only the high bits are well mixed.

    The window width doubles on each pass, so the cost is logarithmic in the width.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        next_hashes = hashes[:-step] * pow(_HASH_MULTIPLIER, current_width, _MODULUS)
        next_hashes += hashes[step:]
        hashes = next_hashes
        current_width = current_width + step
    hashes *= _HASH_MULTIPLIER
    return hashes


def slices(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total length of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``max_bytes`` of text."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of each batch, sized by the first column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = text_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors don't need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # Compute polynomial hashes from prefix-sum differences, rescaled as if each range started at position 0.
    powers = np.full(len(data) + 1, _HASH_MULTIPLIER, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(powers[:-1], data, out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    scales = powers.take(len(data) - starts) * pow(
        _HASH_MULTIPLIER, -len(data), _MODULUS
    )
    return mix64(
        (prefix_sums.take(ends) - prefix_sums.take(starts)) * scales
        + (ends - starts).astype(np.uint64)
    )
