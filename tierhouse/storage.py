"""Small-file access on any file system that Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

import re
import threading
import uuid
from bisect import bisect_left
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import ConcurrentWriteError


class Storage:
    """File system operations for managing metadata. Table data is always read and written by Spark."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._on_disk_by_default = self._settings.get("fs.defaultFS").startswith(
            "file:"
        )
        self._own_folders: set[str] = set()
        self._publishing = threading.Lock()

    def exists(self, path: str) -> bool:
        if local_path := self._on_disk(path):
            return local_path.exists()
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, so other libraries resolve it to the same location as Spark."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or below `path` and their total size in bytes."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def changed_at(self, path: str) -> datetime:
        """Return the modification time of a file or folder, in UTC."""
        fs, hadoop_path = self._locate(path)
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
        )

    def count_matching(self, pattern: str) -> int:
        """Count the files and folders that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return len(fs.globStatus(hadoop_path) or ())

    def folders_in(self, folder: str) -> list[str]:
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        if local_path := self._on_disk(path):
            return local_path.read_text("utf-8")
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> None:
        """Create a file atomically, never overwriting an existing one."""
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        target_path = f"{folder}/{name}"
        if not (
            self._linked(temp_path, target_path, text)
            or self._renamed(temp_path, target_path, text)
        ):
            raise ConcurrentWriteError(f"{target_path} was written by someone else")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path under `parent`, so that writes never need to overwrite."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def discard(self, path: str) -> bool:
        """Delete `path` if it is at or below a folder that this process allocated with `new_folder`.

        For any other path, delete nothing and return False.
        """
        segments = path.split("/")
        ancestors = ("/".join(segments[:end]) for end in range(1, len(segments) + 1))
        if ".." in segments or self._own_folders.isdisjoint(ancestors):
            return False
        fs, hadoop_path = self._locate(path)
        return fs.delete(hadoop_path, True)

    def _linked(self, temp_path: str, target_path: str, text: str) -> bool:
        """Try to publish a local file by hard link, which fails if the target exists. A rename would overwrite it."""
        if not (temp_file := self._on_disk(temp_path)):
            return False
        temp_file.parent.mkdir(parents=True, exist_ok=True)
        temp_file.write_text(text, "utf-8")
        try:
            self._on_disk(target_path).hardlink_to(temp_file)
        except OSError:
            return False
        finally:
            temp_file.unlink()
        return True

    def _renamed(self, temp_path: str, target_path: str, text: str) -> bool:
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with self._publishing:
            renamed = not self.exists(target_path) and fs.rename(
                hadoop_path, self._path(target_path)
            )
        if not renamed:
            fs.delete(hadoop_path, False)
        return renamed

    def _on_disk(self, path: str) -> Path | None:
        stripped = re.sub(r"\Afile:(//)?", "", path)
        return (
            Path(stripped)
            if stripped.startswith("/")
            and (stripped != path or self._on_disk_by_default)
            else None
        )

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


@cache
def storage_of(spark: SparkSession) -> Storage:
    return Storage(spark)


def input_file_count(df: DataFrame) -> int:
    """Return `len(df.inputFiles())` without fetching potentially millions of paths from the JVM."""
    return len(df._jdf.inputFiles())


class NumberedJsonLog:
    """A log of immutable JSON files, numbered consecutively from 0 and stored 100 per folder to keep listings short."""

    _PER_FOLDER = 100

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._storage = storage_of(spark)
        self._known = 0

    def count(self) -> int:
        """Return the number of files, using exponential search to limit existence checks."""
        low, step = self._known, 1
        while not self._missing(low + step - 1):
            low, step = low + step, step * 2
        file_count = low + bisect_left(
            range(low, low + step - 1), True, key=self._missing
        )
        self._known = file_count
        return file_count

    def read(self, number: int) -> str:
        return self._storage.read_text("/".join(self._place(number)))

    def read_all(self, numbers: range, schema: str) -> DataFrame:
        """Read one or more consecutive files as JSON Lines."""
        folders = sorted({self._place(number)[0] for number in numbers})
        in_range = F.col("_metadata.file_name").between(
            self._place(numbers[0])[1], self._place(numbers[-1])[1]
        )
        return self._spark.read.json(folders, schema, mode="FAILFAST").where(in_range)

    def write(self, number: int, text: str) -> None:
        """Write log entry `number`. Raises `ConcurrentWriteError` if it already exists."""
        self._storage.publish_text(*self._place(number), text)

    def _missing(self, number: int) -> bool:
        return not self._storage.exists("/".join(self._place(number)))

    def _place(self, number: int) -> tuple[str, str]:
        return f"{self._folder}/{number // self._PER_FOLDER}", f"{number:012d}.json"
