"""Read and write Zstandard-compressed WARC 1.1 archives on executors through Spark's file systems.

Each archive starts with a skippable frame containing its compression dictionary, followed by one frame per record.
A task holds one archive at a time, so memory usage scales with archive size rather than crawl size.
"""

import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carelake.llm.arrays import each, batch_by_weight
from carelake.sources.filesystem import FileSystem, for_each_file
from carelake.sources.scratch import materialize, scratch_scope

# Constants defined by the Zstandard and WARC specifications.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?\d+):\w+>")
_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_TRAINING_RECORDS = 256
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or is not a Zstandard WARC file."""


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.zst` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets the response record
    and the others get revisit records. Null `html` becomes an empty payload, and a null or empty URL becomes
    `about:blank`. Duplicate rows are all written, and a page with a null ID is always a response. Other columns are
    ignored. Archives roll over after `archive_bytes` of uncompressed records, but a record is never split, regardless
    of size. Empty input produces no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.selectExpr(
        "page_id", "url", "coalesce(binary(html), X'') AS payload"
    ).selectExpr(
        "*",
        "sha2(payload, 256) AS digest",
        "format_string('<urn:page:%s:%x>', page_id, xxhash64(url, payload)) AS record_id",
    )
    dedup_candidates = records.where(
        f"length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id")).alias("first"), F.count("*")
    )
    originals = materialize(originals.where("`count(1)` > 1").select("digest", "first"))
    output_records = records.join(originals, "digest", "left").selectExpr(
        "record_id",
        "url",
        "payload",
        "digest",
        "if(page_id > first.page_id, first.record_id, NULL) AS refers_to",
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (
            _serialize_record(warc_date, *row)
            for batch in batches
            for row in zip(*map(each, batch.columns))
        )
        for chunk in batch_by_weight(serialized, len, archive_bytes):
            yield pa.record_batch(
                {"archive": pa.array([_compress_archive(chunk)], pa.binary())}
            )

    # The text writer writes bytes unchanged and commits them safely. Its line separator is set to an
    # empty skippable frame, which every Zstandard reader ignores.
    archives = output_records.mapInArrow(build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    separator = struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, 0).decode()
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=separator
    )
    fs = FileSystem(pages.sparkSession, folder)
    part_paths = [f"{folder}/{name}" for name in fs.names_under(folder, "part-*.txt")]
    for_each_file(
        lambda path: fs.move(path, path.removesuffix(".txt") + ".warc.zst"), part_paths
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc.zst` files in `folder` as one row per record, with its `archive` path and frame `offset`.

    `payload` is the record block without HTTP headers, so it is empty for revisits. `page_id` is null for records from
    other writers. An invalid frame, header, length or SHA-256 digest fails the job, reporting the file and offset.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(each(batch["path"]), batch["content"]):
                records = parse_archive(path, memoryview(content.as_buffer()))
                for chunk in batch_by_weight(
                    records, lambda record: 512 + len(record["payload"]), _BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, resolving revisits to their original page (`refers_to`).

    The size is null for a revisit with no matching response in `records`.
    """
    index = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = index.where("record_type = 'revisit'").drop("payload_bytes")
    resolved_revisits = revisits.join(
        materialize(responses.distinct()), "refers_to_record", "left"
    )
    captures = resolved_revisits.unionByName(
        index.where("record_type <> 'revisit'"), allowMissingColumns=True
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def parse_archive(path: str, content: memoryview) -> Iterator[dict]:
    """Decode and validate the records of one archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(content):
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, content, offset)
            if magic & ~0xF == _SKIPPABLE_MAGIC:
                end = offset + struct.calcsize(_SKIPPABLE_HEADER) + size
                if end > len(content):
                    raise ArchiveError("a skippable frame is cut short")
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(
                        bytes(content[end - size : end])
                    )
            else:
                record, end = _decode_frame(decompressor, content, offset)
                yield {"archive": path, "offset": offset, **_parse_record(record)}
            offset = end
    except (ArchiveError, struct.error, zstandard.ZstdError) as error:
        raise ArchiveError(f"{path} at byte {offset}: {error}") from error


def _serialize_record(
    warc_date: str,
    record_id: str,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: str | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _BLANK_LINE + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
            if refers_to
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _compress_archive(records: list[bytes]) -> bytes:
    # Dictionary training needs a minimum number of samples, so records are repeated for small archives.
    samples = [
        records[n * len(records) // _DICTIONARY_TRAINING_RECORDS][:_DICTIONARY_BYTES]
        for n in range(_DICTIONARY_TRAINING_RECORDS)
    ]
    dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    serialized_dict = dictionary.as_bytes()
    frame_header = struct.pack(
        _SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(serialized_dict)
    )
    return b"".join([frame_header, serialized_dict, *map(compressor.compress, records)])


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary, _ = _decode_frame(
            zstandard.ZstdDecompressor(), memoryview(dictionary), 0
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, content: memoryview, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and the offset of the next frame."""
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        compressed = content[offset : offset + _READ_BYTES]
        if not compressed:
            raise ArchiveError("a frame is cut short")
        parts.append(frame.decompress(compressed))
        offset += len(compressed)
    return b"".join(parts), offset - len(frame.unused_data)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header(header.decode(errors="replace"))
    length = fields["content-length"]
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ArchiveError(
            f"the frame does not hold one record with a Content-Length of {length}"
        )
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
    )
    digest = (
        (declared_digest and declared_digest[1])
        if fields["warc-type"] == "revisit"
        else sha256(payload).hexdigest()
    )
    if declared_digest and declared_digest[1] != digest:
        raise ArchiveError("the payload does not match its digest")
    page_id_match = _PAGE_RECORD_ID.fullmatch(fields["warc-record-id"])
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": page_id_match and int(page_id_match[1]),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError("the record does not start with a WARC version")
    if not all(":" in line for line in lines):
        raise ArchiveError("a header line has no colon")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in _REQUIRED_FIELDS if name not in fields]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    return fields
