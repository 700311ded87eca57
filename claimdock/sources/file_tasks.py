"""File I/O inside Spark tasks, for cases that Spark's built-in file sources do not support.

The built-in sources cannot split a file without line breaks, and they skip empty files and names
starting with '.' or '_'. Locations are paths shared by all executors or URIs supported by
`pyarrow.fs`. This module is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import codecs
import os
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import batched
from typing import Any, NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "file_name string, file_path string, modified_at timestamp, size_bytes bigint"
)
MEASURE_TYPE = "struct<n_chars: bigint, read_failure: string>"

# Sentinel for a part that was measured but later failed to read. Valid text has no line breaks.
FAILED_PART_MARKER = "\n"

_LINE_BREAKS = b"\r\n"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_CONTINUATION = 3
_LISTING_BATCH = 10_000
_OUTPUT_BYTES = 8 * 1024**2


class FileChangedError(OSError):
    """A file changed after it was listed; the next listing treats it as a new delivery."""


_FILE_ERRORS = (FileNotFoundError, PermissionError, FileChangedError)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(location).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))


class FileEntry(NamedTuple):
    name: str
    modified_us: int
    size: int


def _decode_file_name(name: bytes) -> str:
    """Decode a file name, escaping invalid UTF-8 bytes.

    An escaped name cannot be opened, so only that file fails rather than the whole listing.
    """
    return name.decode(errors="backslashreplace")


def _list_local_entries(path: str) -> Iterator[FileEntry]:
    with os.scandir(os.fsencode(path)) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_file():
                    file_stat = entry.stat()
                    yield FileEntry(
                        _decode_file_name(entry.name),
                        file_stat.st_mtime_ns // 1000,
                        file_stat.st_size,
                    )


def _list_remote_entries(filesystem: fs.FileSystem, path: str) -> Iterator[FileEntry]:
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if entry.is_file:
            try:
                name = entry.base_name
            except UnicodeDecodeError as error:
                name = _decode_file_name(error.object)
            yield FileEntry(name, entry.mtime_ns // 1000, entry.size)


def list_folder_entries(folder: str) -> Iterator[FileEntry]:
    """List the files in a folder non-recursively, in no guaranteed order."""
    filesystem, path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return _list_local_entries(path)
    return _list_remote_entries(filesystem, path)


def listing_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Yield a folder listing as bounded-size Arrow batches matching `LISTING_SCHEMA`."""
    for entries in batched(list_folder_entries(folder), _LISTING_BATCH):
        names, modified_at, sizes = zip(*entries)
        yield pa.RecordBatch.from_pydict(
            {
                "file_name": names,
                "file_path": [f"{folder.rstrip('/')}/{name}" for name in names],
                "modified_at": pa.array(modified_at, pa.timestamp("us", "UTC")),
                "size_bytes": sizes,
            }
        )


def _open(part: dict) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(part["file_path"])
    file = filesystem.open_input_file(path)
    modified_us = (filesystem.get_file_info(path).mtime_ns or 0) // 1000
    if (file.size(), modified_us) != (part["size_bytes"], part["modified_us"]):
        file.close()
        raise FileChangedError(f"{part['file_path']} has changed since it was listed")
    return file


def _next_char_boundary(data: bytes, offset: int) -> int:
    """Return the first UTF-8 character boundary at or after `offset`."""
    lookahead = data[offset : offset + _MAX_CONTINUATION]
    return (
        min(offset, len(data))
        + len(lookahead)
        - len(lookahead.lstrip(_CONTINUATION_BYTES))
    )


def _read_part_bytes(file: pa.NativeFile, part: dict) -> bytes:
    """Read the bytes of all characters that start in a part's byte range, and seek to their end."""
    data = file.read_at(part["part_bytes"] + _MAX_CONTINUATION, part["first_byte"])
    start = _next_char_boundary(data, 0) if part["first_byte"] else 0
    end = _next_char_boundary(data, part["part_bytes"])
    file.seek(part["first_byte"] + end)
    return data[start:end]


def measure(part: dict) -> dict:
    """Return a part's character count excluding CR and LF (`n_chars`), or its `read_failure`.

    Errors not handled here may be transient, so they fail the task rather than the file.
    """
    try:
        with _open(part) as file:
            data = _read_part_bytes(file, part)
        return {"n_chars": len(data.decode()) - data.count(b"\r") - data.count(b"\n")}
    except UnicodeDecodeError:
        return {"read_failure": "undecodable"}
    except _FILE_ERRORS:
        return {"read_failure": "unreadable"}


def whole_records(part: dict, record_length: int) -> str:
    """Return the text of the records starting in a part, reading past its end to complete the last.

    Returns `FAILED_PART_MARKER` if the file was modified or deleted after it was measured.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        with _open(part) as file:
            part_text = (
                _read_part_bytes(file, part).translate(None, _LINE_BREAKS).decode()
            )
            text = part_text[-part["chars_before"] % record_length :]
            n_missing, tail = -len(text) % record_length, ""
            while len(tail) < n_missing and (chunk := file.read(2 * record_length)):
                tail += decoder.decode(chunk.translate(None, _LINE_BREAKS))
    except (*_FILE_ERRORS, UnicodeDecodeError):
        return FAILED_PART_MARKER
    return text + tail[:n_missing]


def read_file_bytes(location: str) -> bytes:
    """Read a small file, such as a workbook, fully into memory."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        return file.read()


def move_into(file: dict, folder: str) -> bool:
    """Move a file into `folder` unless the target exists, and return whether it was moved.

    Idempotent: a retried task also returns True for a file that has already been moved.
    """
    filesystem, source = _resolve_filesystem(file["file_path"])
    _, target_folder = _resolve_filesystem(folder)
    target = f"{target_folder}/{file['file_name']}"
    source_exists, target_exists = (
        entry.type != fs.FileType.NotFound
        for entry in filesystem.get_file_info([source, target])
    )
    if target_exists or not source_exists:
        return target_exists and not source_exists
    filesystem.create_dir(target_folder)
    filesystem.move(source, target)
    return True


def with_task_result(
    df: DataFrame, column_name: str, type_ddl: str, row_fn: Callable[[dict], Any]
) -> DataFrame:
    """Add a column computed by applying `row_fn`, which performs file I/O, to each row."""
    data_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for n_processed, row in enumerate(batch.to_pylist(), start=1):
                results.append(row_fn(row))
                buffered_bytes += sys.getsizeof(results[-1])
                if buffered_bytes >= _OUTPUT_BYTES or n_processed == batch.num_rows:
                    batch_slice = batch.slice(n_processed - len(results), len(results))
                    yield batch_slice.append_column(
                        column_name, pa.array(results, arrow_type)
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(
        process_batches, StructType([*df.schema, StructField(column_name, data_type)])
    )
