"""``file_tail``: a resumable stream of complete lines from growing files.

Each file ``<shard>.txt`` in a folder grows by appends.  The stream's offset
is a JSON map from shard to file size.  A micro-batch covers the bytes
between two offsets and emits exactly the lines whose ``\\n`` lies in that
range; a reader whose range starts inside a line looks back to the line's
start, so lines cut by a batch border come out whole in the batch that
completes them.  Bytes after a file's last ``\\n`` wait for the next batch.
Offsets are logged in the query checkpoint before a batch runs, so a
restart resumes exactly where the last committed batch ended.  A file that
shrinks fails the query.

Reading happens on the executors, one input partition per byte range of at
most ``maxBytesPerPartition`` per file, so the folder must be on a file
system all executors can read: a mounted path, or a URI that
``pyarrow.fs.FileSystem.from_uri`` knows, such as ``hdfs://`` or ``s3://``.

Usage::

    spark.dataSource.register(FileTailSource)
    lines = spark.readStream.format("file_tail").option("path", folder).load()
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "shard int, offset bigint, value string"
NAME = re.compile(r"^(-?[0-9]+)\.txt$")
LOOK_BACK = 1 << 16


class TailRange(InputPartition):
    """Bytes ``[start, end)`` of one shard file."""

    def __init__(self, path: str, shard: int, start: int, end: int):
        self.path, self.shard, self.start, self.end = path, shard, start, end


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system, and its path there."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def _shards(folder: str) -> dict[str, fs.FileInfo]:
    files, path = _place(folder)
    named = ((NAME.match(info.base_name), info) for info in files.get_file_info(fs.FileSelector(path)))
    return {str(int(m.group(1))): info for m, info in named if m}


def _line_start(f, pos: int) -> int:
    """Position just after the last ``\\n`` before ``pos`` (0 if none)."""
    at = pos
    while at > 0:
        step = min(LOOK_BACK, at)
        f.seek(at - step)
        block = f.read(step)
        i = block.rfind(b"\n")
        if i >= 0:
            return at - step + i + 1
        at -= step
    return 0


def _after_breaks(data: bytes) -> np.ndarray:
    """The position after each ``\\n``."""
    return np.flatnonzero(np.frombuffer(data, "uint8") == ord("\n")) + 1


def read_range(f, shard: int, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """Complete lines whose ``\\n`` lies in ``[start, end)`` of the open file ``f``."""
    begin = _line_start(f, start)
    f.seek(begin)
    data = f.read(end - begin)
    text = data.decode("utf-8", errors="replace").encode()
    ends = _after_breaks(text)
    if not len(ends):
        return
    bounds = pa.py_buffer(np.concatenate([[0], ends]).astype("int32"))
    lines = pa.StringArray.from_buffers(len(ends), bounds, pa.py_buffer(text))
    offsets = begin + np.concatenate([[0], _after_breaks(data)[:-1]])
    yield pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(shard, pa.int32()), len(ends)), pa.array(offsets, pa.int64()), pc.replace_substring_regex(lines, r"\r?\n\z", "")],
        names=["shard", "offset", "value"],
    )


class FileTailReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.max_bytes = int(options.get("maxBytesPerPartition", 64 << 20))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        return {"files": {shard: info.size for shard, info in _shards(self.folder).items()}}

    def partitions(self, start: dict, end: dict) -> list[TailRange]:
        before, after = start.get("files", {}), end.get("files", {})
        found = _shards(self.folder)
        parts = []
        for shard, stop in sorted(after.items(), key=lambda kv: int(kv[0])):
            begin = int(before.get(shard, 0))
            if stop < begin:
                raise RuntimeError(f"file of shard {shard} shrank from {begin} to {stop} bytes")
            pos = begin
            while pos < stop:
                nxt = min(stop, pos + self.max_bytes)
                parts.append(TailRange(found[shard].path, int(shard), pos, nxt))
                pos = nxt
        for shard, begin in before.items():
            if shard not in after:
                raise RuntimeError(f"file of shard {shard} disappeared after {begin} bytes")
        return parts

    def read(self, partition: TailRange) -> Iterator[pa.RecordBatch]:
        files, _ = _place(self.folder)
        with files.open_input_file(partition.path) as f:
            if f.size() < partition.end:
                raise RuntimeError(f"file {partition.path} shrank below {partition.end} bytes")
            yield from read_range(f, partition.shard, partition.start, partition.end)

    def commit(self, end: dict) -> None:
        return None


class FileTailSource(DataSource):
    """Stream complete lines of ``<shard>.txt`` files with shard and byte offset."""

    @classmethod
    def name(cls) -> str:
        return "file_tail"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> FileTailReader:
        return FileTailReader(self.options)
