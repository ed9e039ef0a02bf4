"""Raw files as a Spark data source: written whole or not at all, and read in ranges of bytes.

Spark reads files of bytes only whole, up to 2 GiB, and cannot write them.
``RawFiles`` does both with pyarrow's file systems:

- ``df.write.format("raw_files").mode("append").save(folder)`` makes one file of
  each row of ``name string, data binary``. Tasks write to a folder beside the
  target, which takes the target's name once all are done. A failed job leaves no file.
- ``spark.read.format("raw_files").load(path)`` gives ``path, start, data`` for
  consecutive ranges of a file, or of all files below a folder, spread over many
  tasks. The option ``from`` leaves out the bytes before that place of each file.
  With the option ``whole`` each row is a whole file, and tasks list the folders.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from quire.sources.files import local_uri

_UNSAFE = re.compile(r"[\x00-\x1f\x7f\\:*?\"<>|%]")


def safe_relative_path(name: str) -> str:
    """A relative path for a stored name: '/' separates folders, nothing escapes the root.

    Control and reserved characters, '%' itself and a '.' or '_' that would hide
    a file from Spark are percent-encoded, and an empty segment becomes '%'.
    Folders end in '%2F', so that a file may have the name of a folder. Different
    names thus never share a path, and none points outside the target folder.
    """
    def segment(part: str) -> str:
        encoded = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", part)
        return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[:1] in (".", "_") else encoded or "%"

    if not name:
        raise ValueError("not a usable file name: ''")
    return "%2F/".join(map(segment, name.split("/")))


@dataclass
class ByteRange(InputPartition):
    """The bytes of a file that one task reads."""

    path: str
    start: int
    end: int


class RangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.uri, self.first = local_uri(options["path"]), int(options.get("from", 0))
        self.per_row, self.per_task = int(options.get("bytesPerRow", 8 << 20)), int(options.get("bytesPerTask", 128 << 20))

    def partitions(self) -> list[ByteRange]:
        fs, base = pafs.FileSystem.from_uri(self.uri)
        found = fs.get_file_info(base)
        files = [found] if found.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(base, recursive=True))
        return [ByteRange(file.path, start, min(start + self.per_task, file.size))
                for file in files if file.type == pafs.FileType.File
                for start in range(self.first, file.size, self.per_task)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.uri)
        with fs.open_input_file(partition.path) as file:
            for start in range(partition.start, partition.end, self.per_row):
                data = file.read_at(min(self.per_row, partition.end - start), start)
                yield pa.RecordBatch.from_arrays([pa.array([partition.path]), pa.array([start]), pa.array([data], pa.binary())],
                                                 names=["path", "start", "data"])


@dataclass
class Folder(InputPartition):
    """A folder that one task lists and reads, with the folders in it if ``deep``."""

    path: str
    deep: bool


class FolderReader(DataSourceReader):
    """Whole files that are neither empty nor hidden. The driver knows the folders only, however many files they hold."""

    def __init__(self, options: dict[str, str]):
        self.uri, self.per_batch = local_uri(options["path"]), int(options.get("bytesPerBatch", 8 << 20))

    def partitions(self) -> list[Folder]:
        fs, base = pafs.FileSystem.from_uri(self.uri)
        return [Folder(base, False)] + [Folder(found.path, True) for found in fs.get_file_info(pafs.FileSelector(base))
                                        if found.type == pafs.FileType.Directory]

    def read(self, partition: Folder) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.uri)
        paths, contents, size = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([0] * len(paths), pa.int64()),
                                               pa.array(contents, pa.binary())], names=["path", "start", "data"])

        for found in fs.get_file_info(pafs.FileSelector(partition.path, recursive=partition.deep)):
            if found.type != pafs.FileType.File or not found.size or found.base_name.startswith((".", "_")):
                continue
            with fs.open_input_file(found.path) as file:
                contents.append(file.read())
            paths.append(found.path)
            size += found.size
            if size >= self.per_batch:
                yield batch()
                paths, contents, size = [], [], 0
        if paths:
            yield batch()


@dataclass
class Written(WriterCommitMessage):
    files: int


class FolderWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.uri = local_uri(options["path"].rstrip("/"))
        self.staged = f"{self.uri}.staged-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, base = pafs.FileSystem.from_uri(self.staged)
        made, files = set(), 0
        for batch in iterator:
            for name, data in zip(batch.column("name").to_pylist(), batch.column("data"), strict=True):
                target = f"{base}/{safe_relative_path(name)}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                # Renamed once complete, so that two attempts at a task do not write into one file.
                part = f"{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(part) as out:
                    if data.is_valid:
                        out.write(data.as_buffer())
                fs.move(part, target)
                files += 1
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, target = pafs.FileSystem.from_uri(self.uri)
        _, staged = pafs.FileSystem.from_uri(self.staged)
        fs.create_dir(staged, recursive=True)
        if fs.get_file_info(target).type != pafs.FileType.NotFound:
            self.abort(messages)
            raise FileExistsError(f"{self.uri} is there already")
        fs.move(staged, target)

    def abort(self, messages: list[Written | None]) -> None:
        fs, staged = pafs.FileSystem.from_uri(self.staged)
        if fs.get_file_info(staged).type != pafs.FileType.NotFound:
            fs.delete_dir(staged)


class RawFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "raw_files"

    def schema(self) -> str:
        return "path string, start bigint, data binary"

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options) if self.options.get("whole") == "true" else RangeReader(self.options)

    def writer(self, schema, overwrite: bool) -> FolderWriter:
        if overwrite:
            raise ValueError("raw files are never overwritten; name a new folder")
        if schema.names != ["name", "data"]:
            raise ValueError("raw files are written from the columns name and data")
        return FolderWriter(self.options)
