import gzip
import hashlib
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from pistelake.llm.capture_index import CaptureIndex, surt_key
from pistelake.llm.gzip_members import GzipMemberStore
from pistelake.llm.warc import WebArchive, parse_record
from pistelake.sources.files import Location
from tests.support import assert_same_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADERS = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_surt_key_normalises_url_and_reverses_host(spark):
    expected_keys = {
        "https://user@www.Blog.Example.org:443/A/b?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        "example.org/a b\n": "org,example)/a%20b%20",
        None: ")/",
    }
    assert_same_rows(
        create_df(spark, zip(expected_keys), "url string").select(
            "url", surt_key(F.col("url"))
        ),
        expected_keys.items(),
    )


def test_index_lookup_matches_full_scan(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("ab é￿😀", k=rng.randrange(1, 7))) for _ in range(900)
    ] + ["hot"] * 400
    index = CaptureIndex(Location(spark, tmp_path))
    index.write(create_df(spark, zip(lines), "line string"), block_lines=7)
    prefixes = {"", "\x01", "hot", "hotter", "\U0010ffff", *rng.sample(lines, 60)}
    matches_df = index.find(
        create_df(spark, zip([*prefixes, "hot", None]), "prefix string")
    )
    assert_same_rows(
        matches_df,
        [(line,) for prefix in prefixes for line in lines if line.startswith(prefix)],
    )


def test_index_lookup_reads_only_matching_block(spark, tmp_path):
    index = CaptureIndex(Location(spark, tmp_path))
    index.write(
        spark.range(1_000, 2_000).select(F.col("id").cast("string").alias("line")),
        block_lines=10,
    )
    # Deliberately truncate each file to its first block.
    for file in tmp_path.glob("*.cdx.gz"):
        file.write_bytes(
            file.read_bytes()[: file.read_bytes().index(b"\x1f\x8b\x08", 1)]
        )
    assert index.find(create_df(spark, [("1003",)], "prefix string")).collect() == [
        ("1003",)
    ]


def test_pages_round_trip_through_archive(spark, tmp_path):
    # Pairs of (page, ID of the original page if this one is a revisit).
    pages = [
        ((5, "http://a.example/x", EMBEDDED_WARC_HEADERS), 3),
        ((3, "http://b.example/é", EMBEDDED_WARC_HEADERS), None),
        ((3, "http://b.example/é", EMBEDDED_WARC_HEADERS), None),
        ((9, None, EMBEDDED_WARC_HEADERS), 3),
        ((None, "http://a.example/x", EMBEDDED_WARC_HEADERS), None),
        ((0, "http://a.example/x\r\nWARC-Type: revisit", None), None),
        ((-1, "", ""), None),
        *(((n, "http://sub.a.example/", "é" * 49 + "a"), None) for n in (20, 21)),
        *(
            ((n, "http://a.example/hot", "é" * 50), 30 if n > 30 else None)
            for n in range(30, 60)
        ),
    ]
    pages_df = create_df(spark, [page for page, _ in pages], PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "prefix"], F.lit(1))
    )
    archive = WebArchive(spark, tmp_path / "odd [name] 100%")
    archive.write(
        pages_df, datetime(2026, 1, 2, tzinfo=UTC), file_bytes=2_000, block_lines=4
    )

    expected = []
    for (page_id, _, html), original_id in pages:
        payload = (html or "").encode()
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected.append(
            (
                page_id,
                "revisit" if original_id else "response",
                original_id,
                payload,
                digest,
            )
        )
    assert_same_rows(archive.fetch(pages_df).drop("url"), expected)
    assert (
        archive.search(
            create_df(spark, [("https://www.A.example/x#top",)], "url string")
        ).count()
        == 2
    )
    assert (
        archive.search(
            create_df(spark, [("a.example",), ("a.example/h",)], "url string"),
            below=True,
        ).count()
        == 33
    )

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Date: 2026-01-02T00:00:00Z\r\n") == len(pages)
    assert content.count(("é" * 50).encode()) == 1
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", content)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", content)
    )


def test_empty_archive_returns_no_records_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(create_df(spark, [], PAGES_SCHEMA))
    assert (
        archive.fetch(
            create_df(spark, [(1, "http://a.example/", "")], PAGES_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        archive.write(create_df(spark, [], PAGES_SCHEMA))


def test_gzip_member_write_is_idempotent(tmp_path):
    store = GzipMemberStore(f"file:{tmp_path}")
    (name, (_, start, end)), _ = (
        store.write([b"one", b"two"], ".gz") for _ in range(2)
    )
    assert [file.name for file in tmp_path.iterdir()] == [name]
    assert store.read(name, start, end - start) == b"two"


def test_parse_record_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nHTTP/1.1 200 OK\r\n\r\n")


@pytest.mark.parametrize(("tasks", "file_bytes"), [(3, 1 << 20), (1, 1)])
def test_duplicate_rows_are_preserved_when_output_files_are_identical(
    spark, tmp_path, tasks, file_bytes
):
    pages_df = spark.range(0, 3, 1, tasks).selectExpr(
        "1 AS page_id", "'https://example.org/' AS url", "'<p>' AS html"
    )
    archive = WebArchive(spark, tmp_path)
    archive.write(pages_df, file_bytes=file_bytes)
    assert [row.payload for row in archive.fetch(pages_df).collect()] == [b"<p>"] * 3
