"""Write files with exact names and deterministic bytes, which Spark's built-in writers don't guarantee.

Spark encodes, shuffles and sorts the rows. Tasks only stream them to the output file, so memory usage is
independent of file size and a retried task produces identical bytes.
"""

import gzip
import posixpath
import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.schemas import BIGINT, TEXT, struct
from shelfcast.storage import folders
from shelfcast.storage.tables import materialize_to_storage
from shelfcast.storage.task_io import (
    iter_rows,
    open_filesystem,
    commit_staged_file,
    stage_file,
)

# Above this row count, callers write a file in parts and concatenate them.
ROWS_PER_PART = 100_000
ROW_GROUP_ROWS = 20_000
_GZIP_LEVEL = 6
_WRITE_RESULT_SCHEMA = struct(
    path=TEXT, rows=BIGINT, bytes=BIGINT, sha256=TEXT, error=TEXT
)

FileNamer = Callable[[str, str], str]


def _identity_name(path: str, sha256: str) -> str:
    return path


def write_named_files(
    rows: DataFrame,
    folder: str,
    order: Sequence[str],
    naming: FileNamer = _identity_name,
    list_errors: bool = False,
) -> DataFrame:
    """Write one file per ``path`` and return each file's ``path``, ``rows``, ``bytes``, ``sha256`` and ``error``.

    The ``encoding`` column selects the format: ``text`` (the default) and ``gzip`` write the ``text`` column, while
    ``parquet`` and ``arrow`` write ``cells``, a struct of strings. Nulls are skipped, so a single row with null
    content produces an empty file. ``naming`` can derive the final name from the path and checksum. A failure to
    commit a file to its final name fails the job, unless ``list_errors`` is set.
    """
    content_cols = [name for name in ("text", "cells") if name in rows.columns]
    sorted_rows = (
        rows.repartition("path")
        .sortWithinPartitions("path", *order)
        .select("path", _encoding(rows), *content_cols)
    )
    return _run_write_task(sorted_rows, folder, _write_files, naming, list_errors)


def concat_files(
    parts: DataFrame,
    output_path: Column,
    folder: str,
    naming: FileNamer = _identity_name,
    list_errors: bool = False,
) -> DataFrame:
    """Concatenate part files from ``write_named_files``, in path order, into one file per ``output_path``.

    Text parts and gzip members are appended unchanged. A file whose ``encoding`` is ``parquet`` requires a single
    writer, which reads ``arrow`` parts and compresses the data once.
    """
    files = parts.groupBy(output_path.alias("whole"), _encoding(parts)).agg(
        F.sort_array(F.collect_list("path")).alias("parts"),
        F.sum("rows").alias("rows"),
        F.min("error").alias("error"),
    )
    repartitioned = files.repartition(
        parts.sparkSession.sparkContext.defaultParallelism, "whole"
    )
    return _run_write_task(repartitioned, folder, _concat_files, naming, list_errors)


@dataclass(frozen=True)
class _WriteTarget:
    uri: str
    staging: str
    naming: FileNamer
    list_errors: bool

    @cached_property
    def folder(self) -> fs.FileSystem:
        return open_filesystem(self.uri)

    def write(self, path: str, write_content: Callable[[BinaryIO], object]) -> dict:
        staged = stage_file(self.folder, self.staging, write_content)
        try:
            commit_staged_file(
                self.folder, staged.path, self.naming(path, staged.sha256)
            )
        except OSError as exc:
            if not self.list_errors:
                raise
            return {"error": f"{path}: {exc}"}
        return {"bytes": staged.bytes, "sha256": staged.sha256}


def _encoding(rows: DataFrame) -> Column:
    return (
        F.col("encoding")
        if "encoding" in rows.columns
        else F.lit("text").alias("encoding")
    )


def _run_write_task(
    rows: DataFrame, folder: str, task: Callable, naming: FileNamer, list_errors: bool
) -> DataFrame:
    spark = rows.sparkSession
    with folders.staging_folder(spark, folder) as staging:
        target = _WriteTarget(
            folders.qualify_path(spark, folder),
            posixpath.basename(staging),
            naming,
            list_errors,
        )
        return materialize_to_storage(
            rows.mapInArrow(partial(task, target=target), _WRITE_RESULT_SCHEMA),
            "written-files",
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], target: _WriteTarget
) -> Iterator[pa.RecordBatch]:
    encoders = {
        "text": _write_text,
        "gzip": _write_gzip,
        "parquet": _write_parquet,
        "arrow": _write_arrow,
    }
    row_counts = Counter()

    def split_batches_by_path() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
            ):
                row_counts[batch["path"][start].as_py()] += end - start
                yield batch[start:end]

    files = groupby(
        split_batches_by_path(),
        key=lambda run: (run["path"][0].as_py(), run["encoding"][0].as_py()),
    )
    for (path, encoding), runs in files:
        write_result = target.write(path, partial(encoders[encoding], runs))
        yield _build_result_batch(path, row_counts.pop(path), write_result)


def _concat_files(
    batches: Iterator[pa.RecordBatch], target: _WriteTarget
) -> Iterator[pa.RecordBatch]:
    def open_parts(parts: list[str]) -> Iterator[BinaryIO]:
        for part in parts:
            with target.folder.open_input_file(part) as stream:
                yield stream

    for file in iter_rows(batches):
        append_parts = partial(
            _append_as_parquet if file["encoding"] == "parquet" else _append_bytes,
            open_parts(file["parts"]),
        )
        write_result = (
            {"error": file["error"]}
            if file["error"]
            else target.write(file["whole"], append_parts)
        )
        yield _build_result_batch(file["whole"], file["rows"], write_result)


def _build_result_batch(path: str, rows: int, write_result: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"path": path, "rows": rows} | write_result],
        to_arrow_schema(_WRITE_RESULT_SCHEMA),
    )


def _write_text(runs: Iterable[pa.RecordBatch], stream: BinaryIO) -> None:
    for run in runs:
        stream.write(
            b"".join(
                run["text"]
                .drop_null()
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
        )


def _write_gzip(runs: Iterable[pa.RecordBatch], stream: BinaryIO) -> None:
    # Omit the file name and timestamp from the gzip header to keep the output deterministic.
    with gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0) as gzip_stream:
        _write_text(runs, gzip_stream)


def _write_parquet(runs: Iterable[pa.RecordBatch], stream: BinaryIO) -> None:
    _write_row_groups(_cell_tables(runs), stream)


def _write_arrow(runs: Iterable[pa.RecordBatch], stream: BinaryIO) -> None:
    tables = _cell_tables(runs)
    first_table = next(tables)
    with pa.ipc.new_stream(stream, first_table.schema) as writer:
        for table in chain([first_table], tables):
            writer.write_table(table)


def _cell_tables(runs: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (pa.Table.from_struct_array(run["cells"].drop_null()) for run in runs)


def _append_bytes(parts: Iterable[BinaryIO], stream: BinaryIO) -> None:
    for part in parts:
        shutil.copyfileobj(part, stream)


def _append_as_parquet(parts: Iterable[BinaryIO], stream: BinaryIO) -> None:
    _write_row_groups(
        (pa.table(batch) for part in parts for batch in pa.ipc.open_stream(part)),
        stream,
    )


def _write_row_groups(tables: Iterator[pa.Table], stream: BinaryIO) -> None:
    """Write fixed-size row groups so that the output bytes don't depend on input batch boundaries."""
    buffer = next(tables)
    with pq.ParquetWriter(
        stream, buffer.schema, compression="zstd", store_schema=False
    ) as writer:
        for table in tables:
            buffer = pa.concat_tables([buffer, table])
            if rows_to_flush := len(buffer) - len(buffer) % ROW_GROUP_ROWS:
                writer.write_table(
                    buffer.slice(0, rows_to_flush).combine_chunks(), ROW_GROUP_ROWS
                )
                buffer = buffer.slice(rows_to_flush)
        if len(buffer):
            writer.write_table(buffer.combine_chunks(), ROW_GROUP_ROWS)
