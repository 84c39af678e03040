"""A data source that writes lines into files of given names.

Spark's own writers name their files themselves. This one takes rows of
``file``, a path below the target folder, and ``line``, with the rows of each
file together and in order. Tasks write into a hidden folder; once all have
succeeded, every file moves to its place, so that none is ever seen unfinished.
A failed job leaves no files, but for hidden ones of tasks that were killed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "named_lines"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path there."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """The files of one task, below its hidden folder."""

    folder: str
    files: list[str]


class NamedLinesWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.hidden = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = file_system(self.path)
        done = Written(f"{self.hidden}/{TaskContext.get().taskAttemptId()}", [])
        rows = ((file, line) for batch in iterator
                for file, line in zip(batch["file"].to_pylist(), batch["line"].to_pylist(), strict=True))
        for file, lines in groupby(rows, lambda row: row[0]):
            target = f"{root}/{done.folder}/{file}"
            system.create_dir(target.rpartition("/")[0], recursive=True)
            with system.open_output_stream(target) as out:
                for _, line in lines:
                    out.write(line.encode() + b"\n")
            done.files.append(file)
        return done

    def commit(self, messages: list[Written | None]) -> None:
        system, root = file_system(self.path)
        for folder in {f"{root}/{file}".rpartition("/")[0] for m in messages if m for file in m.files}:
            system.create_dir(folder, recursive=True)
        for message in filter(None, messages):
            for file in message.files:
                system.move(f"{root}/{message.folder}/{file}", f"{root}/{file}")
        self._forget(system, root)

    def abort(self, messages: list[Written | None]) -> None:
        self._forget(*file_system(self.path))

    def _forget(self, system: fs.FileSystem, root: str) -> None:
        """Remove this writer's own hidden folder."""
        if system.get_file_info(f"{root}/{self.hidden}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.hidden}")


class NamedLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> NamedLinesWriter:
        return NamedLinesWriter(self.options["path"])


def write_named_lines(rows: DataFrame, folder: str) -> None:
    """Write ``file, line`` rows below ``folder``; the rows of a file stand together in one partition."""
    spark = rows.sparkSession
    spark.dataSource.register(NamedLines)
    rows.select("file", "line").write.format(FORMAT).mode("append").save(folder)
