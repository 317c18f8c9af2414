"""Write WARC files and scan them record by record, tolerating corruption.

Files are written as WARC/1.1 with one gzip member per record, so a record can be read from its
offset alone. On local disks, HDFS, S3 and GCS, tasks stream through Arrow file systems and never
hold a whole file in memory. Other Hadoop file systems fall back to Spark's writer and reader,
which requires a shuffle when writing and loads each whole file into memory when scanning.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import Batches, map_to_rows, slice_by_bytes
from encore.storage.locations import Location
from encore.storage.scratch import materialize, scratch_scope

MAX_FILE_BYTES = 1 << 30
BUFFER_BYTES = 4 << 20
CHUNK_BYTES = 8 << 10

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

# Maps supported Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
}

_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(WARC_MAGIC))

_INDEX_SCHEMA = "file string, offset bigint, length bigint, page_id bigint"
_EXTENTS_SCHEMA = "file string, offset bigint, length bigint, digest string, record_id string, url string"


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(quote(f"{ARROW_SCHEMES[scheme]}:{rest}", safe=":/@"))


def _qualify_path(folder: Location) -> str:
    return folder.file_system.makeQualified(folder.hadoop_path).toString()


def _is_arrow_supported(folder: Location) -> bool:
    return _qualify_path(folder).partition(":")[0] in ARROW_SCHEMES


def _encode_record(page: dict, date: str) -> bytes:
    body = page["html"] or b""
    url = quote(page["url"] or b"about:blank", safe=punctuation)
    digest = hashlib.sha256(body).hexdigest()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {page['page_id']} {date} {digest}"
    )
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {url}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    return zlib.compress(header.encode() + body + BLANK_LINE, GZIP_LEVEL, GZIP_WBITS)


def _encode_indexed_records(
    batches: Batches, date: str, max_bytes: int, end_in_zero: bool = False
) -> Iterator[tuple]:
    """Yield the index fields and encoded record for each page in a partition."""
    partition_id = TaskContext.get().partitionId()
    file_number = 0
    offset = 0
    slices = (
        rows for batch in batches for rows in slice_by_bytes(batch, batch["html"])
    )
    for page in (page for rows in slices for page in rows.to_pylist()):
        record = _encode_record(page, date)
        # A gzip member ends with the high byte of its uncompressed size, so only very large
        # records need an empty member appended to end in a zero byte.
        if end_in_zero and record[-1]:
            record += zlib.compress(b"", wbits=GZIP_WBITS)
        yield f"pages-{partition_id:06d}-{file_number:04d}.warc.gz", offset, len(
            record
        ), page["page_id"], record
        if (offset := offset + len(record)) >= max_bytes:
            file_number, offset = file_number + 1, 0


def _write_files(
    batches: Batches, folder: str, date: str, max_bytes: int
) -> Iterator[tuple]:
    """Write a partition's pages. Files are renamed into place once complete, so retries are safe."""
    file_system, root = open_file_system(folder)
    for name, records in groupby(
        _encode_indexed_records(batches, date, max_bytes), itemgetter(0)
    ):
        temp_path = f"{root}/_{name}.{TaskContext.get().taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for *index_row, record in records:
                file.write(record)
                yield index_row
        file_system.move(temp_path, f"{root}/{name}")


def _write_with_spark(
    pages: DataFrame, folder: Location, date: str, max_bytes: int
) -> DataFrame:
    """Write WARC files with Spark's text writer and return the index.

    The writer preserves arbitrary bytes, and its NUL line separator supplies each record's last byte.
    """
    encode = partial(
        _encode_indexed_records, date=date, max_bytes=max_bytes, end_in_zero=True
    )
    with scratch_scope(folder.spark) as persist_result, (
        folder / "_draft"
    ).as_temporary_folder() as staging_dir:
        records = materialize(
            map_to_rows(pages, encode, f"{_INDEX_SCHEMA}, record binary")
        )
        sorted_records = records.repartition("file").sortWithinPartitions(
            "file", "offset"
        )
        lines = sorted_records.select(
            "file", F.expr("string(substring(record, 1, length - 1))")
        )
        lines.write.partitionBy("file").text((staging_dir / "files").path, lineSep="\0")
        for path, *_ in list(staging_dir.file_stamps()):
            if match := re.search(r"/file=([^/]+)/part-[^/]+$", path):
                part_path = Location(folder.spark, path).hadoop_path
                if not folder.file_system.rename(
                    part_path, (folder / match[1]).hadoop_path
                ):
                    raise OSError(f"could not create {folder / match[1]}")
        return persist_result(records.drop("record"))


def write_warc(
    pages: DataFrame,
    folder: Location,
    captured_at: datetime,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC files in a new folder.

    Returns an index with each record's `file`, `offset`, `length` and `page_id`. Every row becomes
    a record, including duplicates. Null HTML becomes an empty body, a null or empty URL becomes
    `about:blank`, and whitespace and non-ASCII characters in URLs are percent-encoded. Empty input
    produces an empty folder. Other columns are ignored. No shuffle is needed on file systems that
    Arrow supports.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.file_system.mkdirs(folder.hadoop_path)
    options = {
        "date": captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "max_bytes": max_file_bytes,
    }
    typed_pages = pages.selectExpr(
        "bigint(page_id) page_id", "binary(url) url", "binary(html) html"
    )
    if not _is_arrow_supported(folder):
        return _write_with_spark(typed_pages, folder, **options)
    write = partial(_write_files, folder=_qualify_path(folder), **options)
    return materialize(map_to_rows(typed_pages, write, _INDEX_SCHEMA))


def _read_gzip_member(file: BinaryIO) -> tuple[int, str, bytes] | None:
    """Read a gzip member and return its length, digest and full WARC header, or None if invalid."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    digest = hashlib.sha256()
    length = 0
    header, in_header = bytearray(), True
    while not decompressor.eof:
        if not (chunk := file.read(CHUNK_BYTES)):
            return None
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if in_header:
            header += decompressed
            header_complete = (
                BLANK_LINE in header[-len(decompressed) - len(BLANK_LINE) :]
            )
            in_header = not header_complete and WARC_MAGIC.startswith(
                header[: len(WARC_MAGIC)]
            )
        consumed = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:consumed])
        length += consumed
    return length, digest.hexdigest(), bytes(header)


def _read_uncompressed_record(file: BinaryIO) -> tuple[int, str, bytes] | None:
    """Read an uncompressed record and return its length, digest and header.

    Returns None unless the record ends where its Content-Length header specifies.
    """
    header = bytearray()
    while not header.endswith(BLANK_LINE) and (line := file.readline()).endswith(
        b"\r\n"
    ):
        header += line
    length_match = re.fullmatch(
        "[0-9]{1,18}", _get_header_field(header, b"Content-Length") or ""
    )
    if not length_match or not header.endswith(BLANK_LINE):
        return None
    digest = hashlib.sha256(header)
    remaining = int(length_match[0])
    while remaining and (chunk := file.read(min(remaining, BUFFER_BYTES))):
        digest.update(chunk)
        remaining -= len(chunk)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    digest.update(BLANK_LINE)
    return (
        len(header) + int(length_match[0]) + len(BLANK_LINE),
        digest.hexdigest(),
        bytes(header),
    )


def _read_corrupt_span(file: BinaryIO, offset: int) -> tuple[int, str, bytes]:
    """Return the length and digest of the bytes from `offset` to the next possible record start."""
    digest = hashlib.sha256()
    length = 0
    consumed = CHUNK_BYTES
    while consumed == CHUNK_BYTES:
        file.seek(offset + length)
        chunk = file.read(CHUNK_BYTES + len(WARC_MAGIC) - 1)
        match = _RECORD_START.search(chunk, 0 if length else 1)
        consumed = match.start() if match else min(len(chunk), CHUNK_BYTES)
        digest.update(chunk[:consumed])
        length += consumed
    return length, digest.hexdigest(), b""


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(
        rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", header.partition(BLANK_LINE)[0]
    )
    return match[1].decode(errors="replace") if match else None


def _open(file_entry: pa.StructScalar) -> pa.NativeFile:
    if "content" in file_entry:
        return pa.BufferReader(file_entry["content"].as_buffer())
    file_system, path = open_file_system(file_entry["path"].as_py())
    return file_system.open_input_file(path)


def _scan_files(batches: Batches, root: str) -> Iterator[tuple]:
    for file_entry in (row for batch in batches for row in batch.to_struct_array()):
        relative_path = file_entry["path"].as_py().removeprefix(f"{root}/")
        with _open(file_entry) as raw:
            size, file, offset = raw.size(), io.BufferedReader(raw, BUFFER_BYTES), 0
            while offset < size:
                file.seek(offset)
                read = (
                    _read_uncompressed_record
                    if file.read(len(WARC_MAGIC)) == WARC_MAGIC
                    else _read_gzip_member
                )
                file.seek(offset)
                length, digest, header = read(file) or _read_corrupt_span(file, offset)
                record_id = _get_header_field(header, b"WARC-Record-ID")
                url = _get_header_field(header, b"WARC-Target-URI")
                yield relative_path, offset, length, digest, record_id, url
                offset += length


def scan_warc(folder: Location) -> DataFrame:
    """Split every file under `folder` into extents that cover each byte exactly once.

    The columns are `file` (relative to the folder), `offset`, `length`, the SHA-256 `digest` of
    the stored bytes, `record_id` and `url`. Records may be gzipped or uncompressed, and of any
    length. Corrupt bytes produce an extent with a null `record_id` and `url`, and the scan resumes
    at the next record. Files are scanned in parallel. As usual in Spark, empty files and names
    starting with `_` or `.` are skipped.
    """
    listing = folder.spark.read.format("binaryFile").load(
        folder.path, recursiveFileLookup=True
    )
    columns = ["path"] if _is_arrow_supported(folder) else ["path", "content"]
    scan = partial(_scan_files, root=_qualify_path(folder))
    return map_to_rows(listing.select(columns), scan, _EXTENTS_SCHEMA)
