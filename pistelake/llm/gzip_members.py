"""Files of independently compressed gzip members, which executors write in full and read by byte range."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import quote

from pyarrow.fs import FileSystem

_LEVEL = 4


class GzipMemberStore:
    """A folder of multi-member gzip files on any Arrow-supported file system, addressed by its Spark-style path."""

    def __init__(self, path: str):
        self._files, self._root = FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")
        )
        self._opened = lru_cache(64)(self._files.open_input_file)

    def write(self, members: Iterable[bytes], suffix: str) -> tuple[str, list[int]]:
        """Write one file and return its name and member offsets, including the end-of-file offset.

        The file is content-addressed and only becomes visible once complete, so writes are idempotent. A retried task
        leaves a single copy and can never change the bytes at offsets reported by an earlier attempt.
        """
        temp_path = f"{self._root}/.{uuid.uuid4().hex}.pending"
        digest = hashlib.sha256()
        offsets = [0]
        with self._files.open_output_stream(temp_path, compression=None) as file:
            for member in members:
                compressed = gzip.compress(member, _LEVEL, mtime=0)
                digest.update(compressed)
                offsets.append(offsets[-1] + file.write(compressed))
        file_name = digest.hexdigest()[:32] + suffix
        self._files.move(temp_path, f"{self._root}/{file_name}")
        return file_name, offsets

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at the given byte range of a file."""
        return gzip.decompress(
            self._opened(f"{self._root}/{file_name}").read_at(length, offset)
        )
