"""Read and write WARC files on the executors.

Executors open files through PyArrow, so the directory must be on a supported filesystem, such as
S3, GCS, HDFS or a shared mount. Files are streamed: a task holds one record at a time. A .warc.gz
file must have one gzip member per record, as is standard for crawler output.
"""

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import materialize

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_ROWS_PER_BATCH = 256
_FILE_SUMMARY_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = """file string, offset long, length long, sound boolean, type string, record_id string,
    url string, content binary"""


@dataclass(frozen=True)
class Record:
    """A WARC record or a corrupt byte range, starting at `offset` in its file.

    A corrupt range has no `fields` and no `content`. Header field names are lowercased.
    """

    offset: int
    stored: bytes
    fields: dict[str, str]
    content: bytes | None

    @property
    def sound(self) -> bool:
        """Whether the record was parsed and matches its declared digest, if any."""
        algorithm, _, expected_digest = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        if self.content is None or algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return self.content is not None
        digest = hashlib.new(algorithm, self.content).digest()
        return expected_digest.rstrip("=") in (digest.hex(), _base32(digest).lower())


def write_warc(
    pages: DataFrame, output_dir: str, date: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write `pages` (page_id, url, html) to `output_dir` and return (file, n_records, n_bytes).

    Each row becomes a gzipped resource record with the ISO 8601 `date`, even if its id is null or
    duplicated. Null HTML is written as empty, a null URL is omitted, and control characters in a URL
    are percent-encoded. Each task writes files of about `file_bytes` and renames them into place on
    completion, so a retry overwrites its own output. Empty input produces no files.
    """
    file_system, root = locate(output_dir)
    if file_system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system.create_dir(root)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        members = (_encode_gzip_member(*row, date) for row in rows)
        for file_index, member in enumerate(members):
            file_name = (
                f"part-{TaskContext.get().partitionId():06}-{file_index:03}.warc.gz"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            n_records = 1
            with file_system.open_output_stream(temp_path, None, _READ_BYTES) as stream:
                n_bytes = stream.write(member)
                while n_bytes < file_bytes and (member := next(members, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            file_system.move(temp_path, f"{root}/{file_name}")
            yield file_name, n_records, n_bytes

    url = make_valid_utf8(col("url").cast("string")).alias("url")
    df = pages.select("page_id", url, col("html").cast("binary"))
    return materialize(_map_rows(df, write_partition, _FILE_SUMMARY_SCHEMA))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the WARC files under `input_dir`, with one row per record or corrupt byte range.

    The columns are file, offset, length, sound, type, record_id, url and content.
    """

    def records_to_rows(file: str, records: Iterator[Record]) -> Iterator[tuple]:
        for record in records:
            header_values = map(
                record.fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            yield file, record.offset, len(
                record.stored
            ), record.sound, *header_values, record.content

    return map_files(spark, input_dir, records_to_rows, _RECORD_SCHEMA)


def map_files(
    spark: SparkSession,
    input_dir: str,
    process_file: Callable[[str, Iterator[Record]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows from `process_file(relative_path, records)` for each file in `input_dir`."""
    file_system, root = locate(input_dir)

    def process_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in paths:
            file = unquote(uri).partition(f"{root}/")[2]
            with file_system.open_input_stream(
                f"{root}/{file}", compression=None
            ) as stream:
                yield from process_file(
                    file, iter_records(stream, gzipped=file.endswith(".gz"))
                )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return _map_rows(reader.load(input_dir).select("path"), process_partition, schema)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a PyArrow filesystem and a path within it."""
    uri = path if ":/" in path else os.path.abspath(path)
    file_system, root = fs.FileSystem.from_uri(uri)
    return file_system, root.rstrip("/")


def iter_records(stream: BinaryIO, gzipped: bool) -> Iterator[Record]:
    """Yield records and any corrupt ranges between them, covering every byte of the stream.

    After corrupt data, parsing resumes at the next possible start of a record.
    """
    reader, offset = _PeekableStream(stream), 0
    while reader.peek(0, 1):
        parsed = (
            _read_gzip_member(reader) if gzipped else _read_plain_record(reader.peek)
        )
        if not parsed:
            marker = _GZIP_START if gzipped else _RECORD_START
            lookahead = reader.peek(0, _READ_BYTES + len(marker))
            next_start = lookahead.find(marker, 1)
            parsed = (
                next_start if next_start > 0 else min(len(lookahead), _READ_BYTES),
                {},
                None,
            )
        length, fields, content = parsed
        yield Record(offset, reader.take(length), fields, content)
        offset += length


class _PeekableStream:
    """Buffered stream wrapper that can look ahead without consuming bytes."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._buffer = stream, bytearray()

    def peek(self, start: int, length: int) -> bytes:
        while len(self._buffer) < start + length and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._buffer += chunk
        return bytes(self._buffer[start : start + length])

    def take(self, length: int) -> bytes:
        data = self.peek(0, length)
        del self._buffer[:length]
        return data


def _read_gzip_member(
    reader: _PeekableStream,
) -> tuple[int, dict[str, str], bytes] | None:
    """Parse the next gzipped record as (compressed length, fields, content), or None if invalid."""
    decompressor, decompressed, length = zlib.decompressobj(_GZIP_WBITS), bytearray(), 0
    while not decompressor.eof:
        if not (chunk := reader.peek(length, _INFLATE_BYTES)):
            return None
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error:
            return None
        length += len(chunk) - len(decompressor.unused_data)
    parsed = _read_plain_record(
        lambda start, size: bytes(decompressed[start : start + size])
    )
    return (length, *parsed[1:]) if parsed and parsed[0] == len(decompressed) else None


def _read_plain_record(
    peek: Callable[[int, int], bytes],
) -> tuple[int, dict[str, str], bytes] | None:
    """Parse the next uncompressed record as (length, fields, content), or None if invalid."""
    if peek(0, len(_RECORD_START)) != _RECORD_START:
        return None
    size = 1024
    while (header_end := peek(0, size).find(_BLANK_LINE)) < 0:
        if len(peek(0, size)) < size:
            return None
        size *= 4
    lines = (
        line.partition(":")
        for line in peek(0, header_end).decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")):
        return None
    content_start = header_end + len(_BLANK_LINE)
    size = int(fields["content-length"])
    if peek(content_start + size, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return content_start + size + len(_BLANK_LINE), fields, peek(content_start, size)


def _encode_gzip_member(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    content = html or b""
    digest = _base32(hashlib.sha256(content).digest())
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub("[\0-\x1f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
    return zlib.compress(header + content + _BLANK_LINE, level=1, wbits=_GZIP_WBITS)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's rows as tuples, transferring them in Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(transform_partition, schema)
