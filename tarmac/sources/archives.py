"""ZIP archives of on-time CSV files, as a Spark data source.

The archives' directories are read when the scan is planned: each member becomes one
partition, so the members of an archive are read side by side. A task unpacks its member as
a stream and passes lines on in chunks, whatever the member's size. Files are opened with
:mod:`pyarrow.fs`, from any store that it reaches (local or mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES = "archive_path string, member_name string, line_no long, line string, error string"
ARROW_LINES = pa.schema([("archive_path", pa.string()), ("member_name", pa.string()), ("line_no", pa.int64()),
                         ("line", pa.string()), ("error", pa.string())])
CHUNK = 50_000
#: The size of an archive without members, in bytes.
EMPTY_ARCHIVE = 22


def _open(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``root``, and the path in it."""
    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def _rows(archive: str, member: str | None, start: int, lines: list[str], error: Exception | None = None) -> pa.RecordBatch:
    n = max(len(lines), error is not None)
    return pa.RecordBatch.from_arrays([
        pa.array([archive] * n, pa.string()), pa.array([member] * n, pa.string()),
        pa.array([None] * n if error else range(start, start + n), pa.int64()),
        pa.array([None] * n if error else lines, pa.string()),
        pa.array([f"{type(error).__name__}: {error}" if error else None] * n, pa.string())], schema=ARROW_LINES)


class Member(InputPartition):
    """One member of an archive, or an archive whose directory can't be read."""

    def __init__(self, archive: str, name: str | None, error: Exception | None = None):
        super().__init__((archive, name))
        self.archive, self.name, self.error = archive, name, error


class MemberReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Member]:
        store, base = _open(self.root)
        found = store.get_file_info(fs.FileSelector(base, recursive=True))
        archives = {posixpath.relpath(f.path, base): f.size for f in found if f.is_file and f.path.endswith(".zip")}

        def members(archive: str) -> list[Member]:
            if archives[archive] < EMPTY_ARCHIVE:
                return [Member(archive, None, zipfile.BadZipFile("File is not a zip file"))]
            try:
                with store.open_input_file(posixpath.join(base, archive)) as file, zipfile.ZipFile(file) as opened:
                    return [Member(archive, info.filename) for info in opened.infolist() if not info.is_dir()]
            except (zipfile.BadZipFile, OSError) as error:
                return [Member(archive, None, error)]

        with ThreadPoolExecutor(16) as pool:
            return [member for of_archive in pool.map(members, sorted(archives)) for member in of_archive]

    def read(self, member: Member | None) -> Iterator[pa.RecordBatch]:
        if not isinstance(member, Member):
            return  # no archive was found
        if member.error:
            yield _rows(member.archive, None, 0, [], member.error)
            return
        store, base = _open(self.root)
        try:
            with (store.open_input_file(posixpath.join(base, member.archive)) as file,
                  zipfile.ZipFile(file) as archive, archive.open(member.name) as data):
                text = io.TextIOWrapper(data, "utf-8", "replace", newline="\n")
                start = 1
                while lines := [line.removesuffix("\n").removesuffix("\r") for line in islice(text, CHUNK)]:
                    yield _rows(member.archive, member.name, start, lines)
                    start += len(lines)
        except Exception as error:  # the member is reported, and the others still load
            yield _rows(member.archive, member.name, 0, [], error)


class ZipLines(DataSource):
    """The lines of the members of all ``*.zip`` files below a folder."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return LINES

    def reader(self, schema) -> MemberReader:
        return MemberReader(self.options["path"].rstrip("/"))


def scan_zip_archives(spark: SparkSession, root: str) -> DataFrame:
    """archive_path (relative to ``root``), member_name, line_no, line for every member
    of every ``*.zip`` below ``root``, nested folders included.

    An archive that can't be read gives one row without a line, with the reason in ``error``;
    a damaged member gives such a row after the lines before the damage."""
    spark.dataSource.register(ZipLines)
    return spark.read.format("zip_lines").load(root)
