"""Metadata operations on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from os import PathLike
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# File system calls are I/O-bound.
_MAX_CONCURRENT_CALLS = 16


class Location:
    """A file or directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: "AnyPath"):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._path_class(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(unqualified).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        """Return a child path, reusing the file system handle to avoid a JVM call."""
        child = Location.__new__(Location)
        vars(child).update(vars(self), _text=f"{self._text.removesuffix('/')}/{name}")
        return child

    @property
    def _path(self):
        return self._path_class(self._text)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._fs.isFile(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return matching paths relative to this directory, or an empty list if it does not exist."""
        statuses = (
            self._fs.globStatus(self._path_class(f"{escape_glob(self)}/{pattern}"))
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{self}/") for status in statuses
        ]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically overwrite a small file so that readers never see a partial write."""
        temp_file = Location(self.spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_file._path, self._path, options)


AnyPath = str | PathLike | Location


class TemporaryFolder(Location):
    """A uniquely named directory that is deleted on ``discard`` or application exit.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: AnyPath, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def for_each_concurrently(action: Callable[[str], None], paths: Iterable[str]) -> None:
    """Run ``action`` on each path in a thread pool, propagating any failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, paths))


def arrow_uri(path: Column) -> Column:
    """Convert a path listed by Spark to a URI that Arrow file systems can resolve."""
    uri = F.url_encode(F.regexp_replace(path, r"\As3[an]:", "s3:"))
    # ``url_encode`` uses form encoding, so convert its output to path encoding.
    for encoded, replacement in {
        "+": "%20",
        "%2F": "/",
        "%3A": ":",
        "%40": "@",
    }.items():
        uri = F.replace(uri, F.lit(encoded), F.lit(replacement))
    return uri


def percent_decode(name: Column) -> Column:
    """Percent-decode a file name, leaving it unchanged if it contains an invalid escape."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def escape_glob(path: AnyPath) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))
