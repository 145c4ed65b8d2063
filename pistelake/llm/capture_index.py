"""A two-level index of web captures in the ZipNum layout used by web archives.

Each line starts with a URL key whose host is reversed, so the pages of a site and its subdomains sort together. Lines
are sorted and compressed in blocks, and a sparse directory holds the first line of each block. A lookup is a binary
search of the directory, a range read of a block, and a binary search of that block.

The index is range-partitioned, and each range has its own block file and directory, so no task holds more than one
range's directory regardless of the index size.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.llm.gzip_members import GzipMemberStore
from pistelake.llm.workers import map_rows
from pistelake.sources.files import Location, escape_glob

_RANGES = "first_line string, blocks string, directory string, directory_length long"


def surt_key(url: Column) -> Column:
    """Convert a URL to its sortable SURT key.

    For example, ``https://www.Blog.Example.org:443/a?b=1#top`` becomes ``org,example,blog)/a?b=1``. The scheme, user
    info, ``www``, default port and fragment are dropped, query parameters are sorted, and whitespace is escaped.
    """
    text = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20"))
    pattern = r"(?s)\A(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)([^/?#]*+)/?([^?#]*+)\??([^#]*+)"
    host, port, path, query = (
        F.regexp_extract(text, pattern, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        path,
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


class CaptureIndex:
    """A ZipNum capture index stored in a folder."""

    def __init__(self, folder: Location):
        self._folder = folder

    def exists(self) -> bool:
        """Return whether an index has been written to the folder."""
        return (self._folder / "ranges").exists()

    def write(self, lines_df: DataFrame, block_lines: int = 1_000) -> None:
        """Sort and write the ``line`` column. Spark commits the ranges table only after all range files are written."""
        path = str(self._folder)

        def write_range(rows: Iterator[dict]) -> Iterator[dict]:
            if (first := next(rows, None)) is None:
                return
            remaining = (row["line"] for row in chain([first], rows))
            first_lines = []

            def iter_blocks() -> Iterator[bytes]:
                while block := list(islice(remaining, block_lines)):
                    first_lines.append(block[0])
                    yield "".join(f"{line}\n" for line in block).encode()

            store = GzipMemberStore(path)
            name, offsets = store.write(iter_blocks(), ".cdx.gz")
            directory, (_, length) = store.write(
                [json.dumps([first_lines, offsets]).encode()], ".idx.gz"
            )
            yield {
                "first_line": first["line"],
                "blocks": name,
                "directory": directory,
                "directory_length": length,
            }

        self._folder.make_folder()
        sorted_df = (
            lines_df.select("line")
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        map_rows(sorted_df, write_range, _RANGES).write.parquet(f"{path}/ranges")

    def find(self, prefixes_df: DataFrame) -> DataFrame:
        """Return each ``line`` that starts with a ``prefix``, once per distinct matching prefix.

        Block reads are rebalanced, so a prefix that covers a large part of the index is spread across many tasks.
        """
        path = str(self._folder)
        spark = self._folder.spark
        # One row for each task that wrote the index.
        ranges = sorted(
            spark.read.schema(_RANGES).parquet(escape_glob(f"{path}/ranges")).collect()
        )
        range_starts = [part.first_line for part in ranges]

        def plan_block_reads(rows: Iterator[dict]) -> Iterator[dict]:
            store = GzipMemberStore(path)
            load_directory = lru_cache(2)(
                lambda part: json.loads(
                    store.read(part.directory, 0, part.directory_length)
                )
            )
            for row in rows:
                for part in map(
                    ranges.__getitem__,
                    _find_candidate_runs(range_starts, row["prefix"]),
                ):
                    first_lines, offsets = load_directory(part)
                    for block_index in _find_candidate_runs(first_lines, row["prefix"]):
                        start, end = offsets[block_index : block_index + 2]
                        yield row | {
                            "file": part.blocks,
                            "offset": start,
                            "length": end - start,
                        }

        def read_matching_lines(rows: Iterator[dict]) -> Iterator[dict]:
            store = GzipMemberStore(path)
            load_block = lru_cache(1)(
                lambda *location: store.read(*location).decode().split("\n")[:-1]
            )
            for row in rows:
                lines = load_block(row["file"], row["offset"], row["length"])
                yield from (
                    {"line": lines[i]} for i in _find_prefix_range(lines, row["prefix"])
                )

        sorted_df = prefixes_df.select("prefix").dropna().distinct().orderBy("prefix")
        reads_df = map_rows(
            sorted_df,
            plan_block_reads,
            "prefix string, file string, offset long, length long",
        )
        reads_df = reads_df.hint("rebalance", "file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_rows(reads_df, read_matching_lines, "line string")


def _find_prefix_range(lines: Sequence[str], prefix: str) -> range:
    start = bisect_left(lines, prefix)
    return range(
        start,
        bisect_left(lines, True, start, key=lambda line: not line.startswith(prefix)),
    )


def _find_candidate_runs(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of sorted runs whose first line matches, plus the previous run, which may end with matches."""
    matches = _find_prefix_range(first_lines, prefix)
    return range(max(matches.start - 1, 0), matches.stop)
