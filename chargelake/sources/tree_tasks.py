"""Executor-side functions for listing folders, decompressing logs and reading small Parquet files."""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import repeat
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_PER_WALK = 256
PIECE_BYTES = 1024 * 1024
_BATCH_ROWS = 20_000

PIECE_COLUMNS = (
    "file_path string, header binary, n_lines long, is_rectangular boolean, "
    "is_first boolean, lines_before long, text binary"
)


def walk(
    root_uri: str,
    suffix: str,
    batches: Iterator[pa.RecordBatch],
    hidden: re.Pattern | None = None,
) -> Iterator[pa.RecordBatch]:
    """Walk relative folder paths breadth-first, yielding files with their sizes and unvisited folders with nulls."""
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for start_folder in (
        folder for batch in batches for folder in batch.column(0).to_pylist()
    ):
        queue, sizes = deque([start_folder]), {}
        for _ in range(FOLDERS_PER_WALK):
            folder = queue.popleft()
            for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}")):
                name = entry.base_name
                if hidden and hidden.search(name):
                    continue
                path = f"{folder}/{name}".lstrip("/")
                if entry.type == fs.FileType.Directory:
                    queue.append(path)
                elif entry.is_file and path.endswith(suffix):
                    sizes[path] = entry.size
            if not queue:
                break
        sizes.update(dict.fromkeys(queue))
        yield pa.record_batch(
            {
                "file_path": pa.array(sizes.keys(), pa.string()),
                "n_bytes": pa.array(sizes.values(), pa.int64()),
            }
        )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the log for each (root URI, relative path) row into rows of :data:`PIECE_COLUMNS`."""
    resolve_uri = cache(fs.FileSystem.from_uri)
    column_names = [column.split()[0] for column in PIECE_COLUMNS.split(",")]
    rows, n_bytes = [], 0
    for root_uri, path in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        filesystem, root = resolve_uri(root_uri)
        try:
            with filesystem.open_input_file(f"{root}/{path}") as gzip_file, gzip.open(
                gzip_file
            ) as log_file:
                for piece in _iter_log_pieces(log_file):
                    rows.append((path, *piece))
                    n_bytes += len(path) + len(piece[-1])
                    if n_bytes >= PIECE_BYTES:
                        yield pa.record_batch(
                            list(map(pa.array, zip(*rows))), column_names
                        )
                        rows, n_bytes = [], 0
        except (OSError, EOFError, zlib.error) as error:
            raise OSError(f"cannot unpack {path}: {error}") from error
    if rows:
        yield pa.record_batch(list(map(pa.array, zip(*rows))), column_names)


def read_tables(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet file for each (root URI, relative path, label) row, appending ``label`` as a column."""
    resolve_uri = cache(fs.FileSystem.from_uri)
    buffered_batches = []
    labels = []
    for root_uri, path, label in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        filesystem, root = resolve_uri(root_uri)
        for file_batch in _iter_parquet_batches(filesystem, f"{root}/{path}"):
            if buffered_batches and (
                len(labels) >= _BATCH_ROWS
                or file_batch.schema != buffered_batches[0].schema
            ):
                yield _conform_to_schema(buffered_batches, labels, schema)
                buffered_batches, labels = [], []
            buffered_batches.append(file_batch)
            labels += [label] * len(file_batch)
    if buffered_batches:
        yield _conform_to_schema(buffered_batches, labels, schema)


def _iter_parquet_batches(
    filesystem: fs.FileSystem, path: str
) -> Iterator[pa.RecordBatch]:
    try:
        with filesystem.open_input_file(path) as file:
            parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            yield from parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)
    except (OSError, pa.ArrowInvalid) as error:
        raise OSError(f"cannot read {path}: {error}") from error


def _conform_to_schema(
    batches: list[pa.RecordBatch], labels: list[str], schema: pa.Schema
) -> pa.RecordBatch:
    """Cast ``batches`` to ``schema``, matching names case-insensitively and filling missing columns with nulls."""
    combined_batch = pa.concat_batches(batches)
    columns_by_name = dict(
        zip(map(str.lower, combined_batch.schema.names), combined_batch.columns)
    )
    columns = [
        columns_by_name.get(field.name.lower(), pa.nulls(len(combined_batch))).cast(
            field.type
        )
        for field in schema
    ]
    return pa.record_batch(
        [*columns, pa.array(labels, pa.string())], [*schema.names, "label"]
    )


def _iter_log_pieces(log_file: BinaryIO) -> Iterator[tuple]:
    """Yield a log's pieces. File-level metadata needs a full pass, so every block but the first is read twice."""
    header = log_file.readline().replace(b"\r\n", b"\n").removesuffix(b"\n")
    first_lines = next(_iter_line_blocks(log_file), [])
    resume_offset = log_file.tell()
    n_lines = len(first_lines)
    comma_counts = set(map(bytes.count, [header, *first_lines], repeat(b",")))
    for lines in _iter_line_blocks(log_file):
        n_lines += len(lines)
        comma_counts.update(map(bytes.count, lines, repeat(b",")))

    file_metadata = (header, n_lines, len(comma_counts) == 1)
    lines_before = len(first_lines)
    yield *file_metadata, True, 0, b"\n".join(first_lines)
    log_file.seek(resume_offset)
    for lines in _iter_line_blocks(log_file):
        yield *file_metadata, False, lines_before, b"\n".join(lines)
        lines_before += len(lines)


def _iter_line_blocks(log_file: BinaryIO) -> Iterator[list[bytes]]:
    while block := log_file.read(PIECE_BYTES) + log_file.readline():
        yield list(filter(None, block.replace(b"\r\n", b"\n").split(b"\n")))
