"""Write web pages to WARC 1.1 files (ISO 28500) and look them up by URL through a capture index."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, pairwise

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.llm.capture_index import CaptureIndex, surt_key
from pistelake.llm.gzip_members import GzipMemberStore
from pistelake.llm.workers import map_rows, prepare_workers, short_lived_shuffles
from pistelake.operators.joins import lookup_join
from pistelake.session import get_shuffle_partitions
from pistelake.sources.files import AnyPath, Location
from pistelake.sources.scratch import ScratchSpace

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
# Offsets are bucketed by dropping this many low bits, so nearby records in a file are read by the same task.
_READ_SPAN_BITS = 18


class WebArchive:
    """A folder with WARC files in ``warc`` and their capture index in ``index``.

    Each index line contains the URL key, the page ID, and the record's file, offset and length. Lines for revisit
    records also contain the file, offset and length of the response record that stores the payload.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self._folder = Location(prepare_workers(spark), folder)
        self._records = self._folder / "warc"
        self._index = CaptureIndex(self._folder / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 256 << 20,
        block_lines: int = 1_000,
    ) -> None:
        """Write ``pages`` (``page_id``, ``url``, ``html``) to a new archive. Fails if the folder already contains one.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is stored as a response
        and the others as revisits of it. Each record is a gzip member, and files roll over after ``file_bytes`` of
        uncompressed records.

        A null html becomes an empty payload, and a null or empty url becomes ``about:blank``. A page with a null ID is
        always a response and is never referenced by a revisit. Duplicate rows produce duplicate records, and all rows
        tied for the smallest ID are responses. Other columns are ignored, and empty input produces an empty archive.
        """
        if self._index.exists():
            raise FileExistsError(f"there is an archive in {self._folder} already")
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        pages = pages.select(
            F.col("page_id").cast("long"),
            _target_uri(F.col("url")).alias("url"),
            payload,
        )
        pages = pages.withColumn("digest", F.sha2("payload", 256))
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        self._records.make_folder()

        with ScratchSpace(pages.sparkSession) as scratch, short_lived_shuffles(
            pages.sparkSession
        ):
            eligible_pages = pages.filter(
                F.col("page_id").isNotNull()
                & (F.length("payload") >= min_revisit_bytes)
            )
            first_page = F.min(F.struct("page_id", "url")).alias("first")
            has_duplicates = (F.count("*") > 1).alias("repeated")
            first_pages = scratch.write(
                eligible_pages.groupBy("digest")
                .agg(first_page, has_duplicates)
                .filter("repeated")
            )
            original = F.when(F.col("first.page_id") < F.col("page_id"), F.col("first"))
            pages = pages.join(first_pages, "digest", "left").withColumn(
                "original", original
            )

            # Sort for deterministic output, so a retried task writes the same files.
            records = pages.sortWithinPartitions("url", "page_id", "digest").select(
                _page_prefix(F.col("url")).alias("prefix"),
                "digest",
                F.col("original").isNotNull().alias("is_revisit"),
                _serialise_record(date),
            )
            write_partition = partial(
                _write_records, path=str(self._records), file_bytes=file_bytes
            )
            schema = "prefix string, digest string, is_revisit boolean, place string"
            captures = scratch.write(map_rows(records, write_partition, schema))
            self._index.write(scratch.write(_index_lines(captures)), block_lines)

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return each record that matches a ``url`` and ``page_id`` pair in ``wanted`` once. Matching is null-safe.

        The result has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page ID that a revisit references),
        ``payload`` (read from the referenced response for a revisit) and the payload's ``declared_digest``.
        """
        return self._read(
            wanted.select(_page_prefix(_target_uri(F.col("url"))).alias("prefix"))
        )

    def search(self, wanted: DataFrame, below: bool = False) -> DataFrame:
        """Like ``fetch``, but match only on the SURT key of each ``url``: exactly, or as a prefix if ``below`` is set."""
        key = surt_key(_target_uri(F.col("url")))
        return self._read(
            wanted.select((key if below else F.concat(key, F.lit(" "))).alias("prefix"))
        )

    def _read(self, prefixes: DataFrame) -> DataFrame:
        fields = F.split("line", " ")
        file, offset = fields[2], fields[3].cast("long")
        lines = self._index.find(prefixes).distinct()
        # Index lines are much smaller than their records, so Spark must not coalesce these partitions by size.
        lines = lines.repartition(
            get_shuffle_partitions(lines.sparkSession),
            file,
            F.shiftright(offset, _READ_SPAN_BITS),
        )
        schema = "page_id long, url string, record_type string, refers_to long, payload binary, declared_digest string"
        read_partition = partial(_read_records, path=str(self._records))
        return map_rows(
            lines.sortWithinPartitions(file, offset), read_partition, schema
        )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP message body."""
    header, _, content = record.partition(_BLANK_LINE.encode())
    version, *lines = header.decode().split(_LINE_END)
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or content[length:] != _BLANK_LINE.encode():
        raise ValueError("these bytes are not one whole WARC record")
    return fields, content[:length].partition(_BLANK_LINE.encode())[2]


def _target_uri(url: Column) -> Column:
    """Sanitise a URL, percent-encoding whitespace to prevent header injection."""
    uri = F.coalesce(
        F.nullif(F.make_valid_utf8(url.cast("string")), F.lit("")), F.lit("about:blank")
    )
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _page_prefix(url: Column) -> Column:
    page_id = F.coalesce(F.col("page_id").cast("long").cast("string"), F.lit("-"))
    return F.concat_ws(" ", surt_key(url), page_id, F.lit(""))


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", page_id, url, "digest", F.lit(date)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialise_record(date: str) -> Column:
    """Serialise a page as a WARC record. Revisit records include the HTTP header but omit the payload."""
    original = F.col("original")
    is_revisit = F.col("original").isNotNull()
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: ",
    ]
    http_header = F.concat(
        F.lit(_LINE_END.join(http_lines)), F.length("payload"), F.lit(_BLANK_LINE)
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(original.page_id, original.url, date)
        ),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original.page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    headers = F.concat(
        F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines),
        F.lit(_BLANK_LINE),
        http_header,
    )
    return F.concat(headers.cast("binary"), body, F.lit(_BLANK_LINE.encode())).alias(
        "record"
    )


def _write_records(rows: Iterator[dict], path: str, file_bytes: int) -> Iterator[dict]:
    """Write a partition's records and yield the location of each as ``place``.

    File names include a sequence number because two files may have identical content.
    """

    def iter_file_records(first_row: dict, captures: list[dict]) -> Iterator[bytes]:
        remaining_bytes = file_bytes
        for row in chain([first_row], rows):
            record = row.pop("record")
            captures.append(row)
            yield record
            if (remaining_bytes := remaining_bytes - len(record)) <= 0:
                return

    store = GzipMemberStore(path)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_row in enumerate(rows):
        captures = []
        file_name, offsets = store.write(
            iter_file_records(first_row, captures),
            f"-{partition_id}-{file_index}.warc.gz",
        )
        for capture, (start, end) in zip(captures, pairwise(offsets), strict=True):
            yield capture | {"place": f"{file_name} {start} {end - start}"}


def _index_lines(captures: DataFrame) -> DataFrame:
    responses = captures.filter(~F.col("is_revisit"))
    payload_locations = responses.groupBy("digest").agg(
        F.min("place").alias("payload_place")
    )
    revisits = lookup_join(captures.filter("is_revisit"), payload_locations, ["digest"])
    entries = responses.unionByName(revisits, allowMissingColumns=True)
    return entries.select(
        F.concat("prefix", F.concat_ws(" ", "place", "payload_place")).alias("line")
    )


def _read_records(rows: Iterator[dict], path: str) -> Iterator[dict]:
    store = GzipMemberStore(path)

    def read_record(
        file: str, offset: str, length: str
    ) -> tuple[dict[str, str], bytes]:
        return parse_record(store.read(file, int(offset), int(length)))

    read_response = lru_cache(8)(read_record)
    for row in rows:
        location_fields = row["line"].split(" ")[2:]
        fields, payload = read_record(*location_fields[:3])
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload": (
                read_response(*location_fields[3:])[1]
                if location_fields[3:]
                else payload
            ),
            "declared_digest": fields["WARC-Payload-Digest"],
        }
