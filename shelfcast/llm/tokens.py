"""Exact token counts for texts of any length, by encoding overlapping chunks and splicing them.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair, encoded on its own, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). If two chunks have the same
token at the same offset, splicing them at that token therefore gives the encoding of their combined text, because
each adjacent pair comes from one valid encoding. If an overlap has no such splice point, for example inside a long
run of one character, the two adjacent chunks are re-encoded with a wider overlap. The whole document is split
again, into longer chunks, only when that overlap would exceed the stride.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import lengths_to_offsets, struct_array, text_slices
from shelfcast.llm.frames import unwrap_rows, wrap_rows
from shelfcast.storage.tables import materialize_to_storage

MODEL_FILE = "piece_bpe_32k.model"
OVERLAP_GROWTH_FACTOR = 16

_SPACE_MARK = "▁"
_CHUNK_KEY = ["number", "place"]
_ENCODED_CHUNK_SCHEMA = "n_tokens bigint, head array<bigint>, tail array<bigint>"


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    stride: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding BOS and EOS tokens.

    ``model_path`` is a SentencePiece BPE model with byte fallback and no text normalization; it defaults to
    ``MODEL_FILE`` in ``TOKENIZER_DIR``. A chunk starts every ``stride`` code points and overlaps the next by
    ``overlap``. Chunks of long texts are repartitioned across the cluster; short texts are never shuffled.

    A null or empty text has 0 tokens. Rows are counted independently, so ids may be null or duplicated.
    """
    if not 0 < overlap <= stride:
        raise ValueError("the overlap must be positive and at most the stride")
    model_file = Path(model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    model = docs.sparkSession.sparkContext.broadcast(model_file.read_bytes())
    text = F.col("row.text")
    is_long = F.coalesce(F.octet_length(text) > stride + overlap, F.lit(False))

    rows = wrap_rows(docs)
    count_udf = _tokenizer_udf(model, _Tokenizer.count, "bigint")
    short_docs = unwrap_rows(rows.filter(~is_long), n_tokens=count_udf(text))
    long_docs = materialize_to_storage(
        rows.filter(is_long).withColumn("number", F.monotonically_increasing_id()),
        "long-texts",
    )
    counts = _count_tokens_chunked(
        long_docs.select("number", text.alias("text")), model, stride, overlap
    )
    return short_docs.union(
        unwrap_rows(long_docs.join(counts, "number"), n_tokens=F.col("n_tokens"))
    )


def _count_tokens_chunked(
    texts: DataFrame, model: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``number`` and ``n_tokens`` for each text, widening each overlap until it has a splice point."""

    def encode_chunks(
        df: DataFrame, current_overlap: int, chunk_keys: DataFrame | None = None
    ) -> DataFrame:
        encode_udf = _tokenizer_udf(
            model,
            partial(_Tokenizer.encode, stride=stride, overlap=current_overlap),
            _ENCODED_CHUNK_SCHEMA,
        )
        exploded = F.posexplode(
            _chunks(F.col("text"), stride, current_overlap, overlap)
        ).alias("place", "chunk")
        chunks = df.select("number", exploded)
        if chunk_keys is not None:
            chunks = chunks.join(chunk_keys, _CHUNK_KEY, "semi")
        repartitioned = chunks.repartition(*_CHUNK_KEY)
        return repartitioned.withColumn("encoded", encode_udf("chunk")).select(
            *_CHUNK_KEY, "encoded.*"
        )

    alignments, current_overlap = _with_joints(encode_chunks(texts, overlap)), overlap
    while not (unaligned := alignments.filter("NOT aligned")).isEmpty():
        retry_texts, current_overlap = (
            texts.join(unaligned, "number", "semi"),
            current_overlap * OVERLAP_GROWTH_FACTOR,
        )
        if current_overlap > stride:
            completed_counts = _sum_token_counts(
                alignments.join(unaligned, "number", "anti")
            )
            return completed_counts.union(
                _count_tokens_chunked(
                    retry_texts, model, 4 * current_overlap, current_overlap
                )
            )
        retry_keys = unaligned.selectExpr(
            "number", "explode(array(place, place + 1)) AS place"
        )
        unchanged_chunks = alignments.join(retry_keys, _CHUNK_KEY, "anti").drop(
            "aligned", "surplus"
        )
        alignments = _with_joints(
            unchanged_chunks.unionByName(
                encode_chunks(retry_texts, current_overlap, chunk_keys=retry_keys)
            )
        )
    return _sum_token_counts(alignments)


def _with_joints(chunks: DataFrame) -> DataFrame:
    """Add ``aligned`` (whether a chunk can be spliced with the next) and ``surplus`` (the number of tokens dropped)."""
    next_head = F.lead("head").over(Window.partitionBy("number").orderBy("place"))
    splice_token = F.array_min(F.array_intersect("tail", "next_head"))
    alignments = chunks.withColumn("next_head", next_head).withColumns(
        {
            "aligned": splice_token.isNotNull() | F.col("next_head").isNull(),
            "surplus": F.size("tail")
            - F.array_position("tail", splice_token)
            + F.array_position("next_head", splice_token),
        }
    )
    return materialize_to_storage(alignments.drop("next_head"), "token-seams")


def _sum_token_counts(alignments: DataFrame) -> DataFrame:
    return alignments.groupBy("number").agg(
        F.expr("sum(n_tokens - coalesce(surplus, 0)) AS n_tokens")
    )


def _chunks(text: Column, stride: int, overlap: int, first_overlap: int) -> Column:
    """Split a text into chunks. ``first_overlap`` fixes their count, so indices stay stable as ``overlap`` grows."""
    # Extract all chunks in one scan; substring would rescan from the start of the text for each chunk.
    pattern = F.lit(
        rf"(?s)\G(?=(.{{{first_overlap + 1},{stride + overlap}}})).{{1,{stride}}}"
    )
    return F.when(F.length(text) <= stride + first_overlap, F.array(text)).otherwise(
        F.regexp_extract_all(text, pattern)
    )


class _Tokenizer:
    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(self, texts: pa.Array) -> pa.Array:
        encoded = self.processor.encode(texts.fill_null("").to_pylist(), num_threads=1)
        return pa.array([len(ids) for ids in encoded], pa.int64())

    def encode(self, chunks: pa.Array, stride: int, overlap: int) -> pa.Array:
        """Return each chunk's token count and its head and tail overlap tokens, packed as ``offset << 32 | id``."""
        counts, heads, tails = [], [], []
        for chunk in chunks.to_pylist():
            chunk = chunk.replace(_SPACE_MARK, " ")
            ids = np.array(self.processor.encode(chunk), np.int64)
            # The model prepends one space to the text.
            offsets = lengths_to_offsets(self._piece_bytes[ids]) - 1
            if offsets[-1] != len(chunk.encode()):
                raise ValueError(
                    "this model's tokens don't spell out the text, so they have no offsets to splice at"
                )
            starts = offsets[:-1]
            tail_start = len(chunk[:stride].encode())
            counts.append(len(ids))
            heads.append((starts << 32 | ids)[starts < len(chunk[:overlap].encode())])
            tails.append(((starts - tail_start) << 32 | ids)[starts >= tail_start])
        list_type = pa.list_(pa.int64())
        return struct_array(
            n_tokens=pa.array(counts),
            head=pa.array(heads, list_type),
            tail=pa.array(tails, list_type),
        )

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        ids = list(range(len(self.processor)))
        lengths = [
            len(piece.replace(_SPACE_MARK, " ").encode())
            for piece in self.processor.id_to_piece(ids)
        ]
        return np.where(self.processor.is_byte(ids), 1, lengths)


def _tokenizer_udf(
    model: Broadcast,
    batch_fn: Callable[[_Tokenizer, pa.Array], pa.Array],
    result_type: str,
) -> Callable[..., Column]:
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _Tokenizer(model.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    batch_fn(tokenizer, texts[batch_slice])
                    for batch_slice in text_slices(texts)
                ]
            )

    return F.arrow_udf(tokenize_batches, result_type)
