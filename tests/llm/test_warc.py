"""Tests for lossless WARC round trips, compatibility with an independent decoder, and corrupt archives."""

import struct
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
import zstandard

from carelake.llm import queries
from carelake.llm.sql import CAPTURE_INDEX
from carelake.llm.warc import (
    ArchiveError,
    build_capture_index,
    parse_archive,
    read_archives,
    write_archives,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_tables_equal, create_df, collect_sorted_rows, run_sql

# Synthetic WARC record, deliberately corrupted in the error cases below.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-date:\r\n 2020-01-01T00:00:00Z\r\n"
    b"WARC-Payload-Digest: sha256:%b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    % sha256(b"hello").hexdigest().encode()
)


def test_round_trip_preserves_pages(spark, tmp_path):
    rng = Random(0)
    duplicate_html = "ñ" * 50
    short_html = "x" * 99
    htmls = [
        None,
        "",
        duplicate_html,
        duplicate_html,
        short_html,
        short_html,
        "\0\r\n\r\nWARC/1.1\r\n",
        generate_text(rng, 200_000),
        duplicate_html,
    ]
    htmls += [generate_text(rng, 100) for _ in range(300)]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/ñ",
    ]
    rows = [(n, urls[n % 4], html) for n, html in enumerate(htmls)]
    rows += [rows[2], rows[3], (None, None, duplicate_html)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    write_archives(pages_df, f"{tmp_path}/crawl", archive_bytes=20_000)

    records_df = read_archives(spark, f"{tmp_path}/crawl")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        dedup_fields = ("revisit", 2) if page_id in (3, 8) else ("response", None)
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *dedup_fields)
        )
    assert Counter(
        collect_sorted_rows(build_capture_index(records_df).drop("url"))
    ) == Counter(expected)

    record = records_df.filter("page_id = 6").first()
    content = (tmp_path / "crawl" / record.archive.rpartition("/")[2]).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    )
    assert magic == 0x184D2A5D and record.payload == htmls[6].encode()
    assert (
        decoder.decompressobj()
        .decompress(content[record.offset :])
        .endswith(record.payload + b"\r\n\r\n")
    )
    assert (
        decoder.stream_reader(content, read_across_frames=True)
        .read()
        .startswith(b"WARC/1.1\r\n")
    )


def test_parses_third_party_archives():
    dictionary = zstandard.compress(RECORD)
    frame_with_dictionary = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    ).compress(RECORD)
    archive_with_dictionary = (
        struct.pack("<II", 0x184D2A5D, len(dictionary))
        + dictionary
        + frame_with_dictionary * 2
    )
    for content in (archive_with_dictionary, zstandard.compress(RECORD) * 2):
        actual = [
            (record["page_id"], record["payload"])
            for record in parse_archive("a", memoryview(content))
        ]
        assert actual == [(None, b"hello")] * 2


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (zstandard.compress(RECORD)[:-3], "cut short"),
        (struct.pack("<II", 0x184D2A5D, 99) + b"short", "cut short"),
        (b"this is not an archive", "at byte 0"),
        (zstandard.compress(RECORD * 2), "one record"),
        (
            zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 6")),
            "Content-Length of 6",
        ),
        (zstandard.compress(RECORD.replace(b"hello", b"jello")), "digest"),
        (zstandard.compress(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (
            zstandard.compress(RECORD.replace(b"WARC-Type:", b"WARC-Kind:")),
            "lacks warc-type",
        ),
        (zstandard.compress(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "no colon"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_error(content, complaint):
    with pytest.raises(ArchiveError, match=f"broken.warc.zst .*{complaint}"):
        list(parse_archive("broken.warc.zst", memoryview(content)))


def test_round_trip_matches_reference_sql_on_sample_pages(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_tables_equal(
        queries.warc_round_trip(spark, data_dir), run_sql(data_dir, CAPTURE_INDEX)
    )
