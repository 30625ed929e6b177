"""Split WARC files (ISO 28500) into records and parse their WARC and HTTP headers."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallyloom.operators.joins import stack

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})")
_BATCH_BYTES = 8 << 20

_URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|gclid|fbclid)="


class _ReassembledStream(io.RawIOBase):
    """A stream that lazily reassembles a file from chunks that were split on blank lines."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = (
            _BLANK_LINE.encode() + chunk if i else chunk
            for i, chunk in enumerate(chunks)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            headers = line + b"".join(takewhile(bytes.strip, stream))
            length_match = _CONTENT_LENGTH.search(headers)
            yield headers + b"\r\n" + stream.read(
                int(length_match[1]) if length_match else 0
            )


def _batch_records(records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= _BATCH_BYTES:
            yield pa.record_batch({"record": batch})
            batch, size = [], 0
    yield pa.record_batch({"record": pa.array(batch, pa.binary())})


def split_records(
    content: bytes | pa.NativeFile, skip_damaged: bool = False
) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file, given as bytes or a stream. Bytes between records are skipped."""
    with io.BufferedReader(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as stream:
        try:
            yield from _iter_records(
                gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            if not skip_damaged:
                raise


def _open_stream(uri: str) -> pa.NativeFile:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return file_system.open_input_stream(path, compression=None)


def read_records(
    spark: SparkSession,
    path: str,
    *,
    skip_damaged: bool = False,
    max_held_bytes: int = 64 << 20,
) -> DataFrame:
    """Read WARC files of any size under ``path`` into a binary ``record`` column.

    Each ``*.gz`` file is streamed through one task a few megabytes at a time. Spark would split other files at offsets
    where a record is indistinguishable from a payload that quotes one. Those files are therefore loaded whole up to
    ``max_held_bytes``, and larger ones are streamed directly by the task through Arrow's file systems.
    A truncated or corrupt gzip file fails the job; with ``skip_damaged``, the records before the error are returned.
    """

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"].to_pylist())
        )
        files = (
            _ReassembledStream(map(itemgetter(1), chunks))
            for _, chunks in groupby(rows, itemgetter(0))
        )
        return _batch_records(
            record
            for file in files
            for record in _iter_records(io.BufferedReader(file))
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["uri"].to_pylist(), batch["content"])
        )
        contents = (
            content.as_py() if content.is_valid else _open_stream(uri)
            for uri, content in rows
        )
        return _batch_records(
            record
            for content in contents
            for record in split_records(content, skip_damaged)
        )

    is_gzip = col("_metadata.file_name").endswith(".gz")
    lines = (
        spark.read.option("ignoreCorruptFiles", skip_damaged)
        .text(path, lineSep=_BLANK_LINE)
        .filter(is_gzip)
    )
    chunks = lines.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("piece"),
    )
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzip)
        .withColumn("uri", col("_metadata.file_path"))
    )
    is_small = col("length") <= max_held_bytes
    contents = stack(
        [
            files.filter(is_small).select("uri", "content"),
            files.filter(~is_small).select("uri"),
        ]
    )
    return chunks.mapInArrow(read_chunks, "record binary").union(
        contents.mapInArrow(read_files, "record binary")
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return the first value of a header by case-insensitive name, or null if it is missing or empty."""
    return nullif(
        trim(regexp_extract(headers, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)), lit("")
    )


def parse_headers(headers: Column | str) -> Column:
    """Parse a header block into an array of ``name`` and ``value`` structs, preserving order."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"), trim(substr(line, length(name) + 2)).alias("value")
        )

    return transform(
        regexp_extract_all(headers, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lower-cases the scheme and host, replaces an empty path with ``/``, sorts the query parameters, and removes the
    default port, tracking parameters and fragment.
    """
    origin, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    canonical_origin = regexp_replace(
        lower(origin), "^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER)
    )
    base_url = concat(canonical_origin, coalesce(nullif(path, lit("")), lit("/")))
    canonical_url = concat_ws(
        "?", base_url, nullif(array_join(sort_array(parameters), "&"), lit(""))
    )
    return when(origin != "", canonical_url)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Fields missing from a null or corrupt record are null or empty.

    ``record_key`` is a digest of the whole record. ``warc_head`` and ``http_head`` are the unfolded header blocks, and
    ``payload`` is the raw HTTP body. ``is_whole`` is false if the record is truncated or marked ``WARC-Truncated``.
    """
    record = col("record")
    text = col("record").cast("string")
    with_headers = records.select(
        record.cast("binary").alias("record"),
        substring_index(text, _BLANK_LINE, 1).alias("warc_head"),
        octet_length(substring_index(text, _BLANK_LINE, 2)).alias("heads_end"),
    )
    block_start = octet_length("warc_head") + len(_BLANK_LINE)
    payload_start = col("heads_end") + len(_BLANK_LINE)
    block_end = block_start + get_header("warc_head", "Content-Length").try_cast(
        "int"
    ).cast("bigint")
    http_headers = substring(
        record, block_start + 1, col("heads_end") - block_start
    ).cast("string")
    is_complete = (block_end <= length(record)) & get_header(
        "warc_head", "WARC-Truncated"
    ).isNull()
    payload_length = least(block_end, length(record)).cast("int") - payload_start
    return with_headers.select(
        unhex(sha2(record, 256)).alias("record_key"),
        get_header("warc_head", "WARC-Record-ID").alias("record_id"),
        lower(get_header("warc_head", "WARC-Type")).alias("warc_type"),
        btrim(get_header("warc_head", "WARC-Target-URI"), lit("<>")).alias(
            "target_uri"
        ),
        get_header("warc_head", "WARC-Date").try_cast("timestamp").alias("captured_at"),
        coalesce(is_complete, lit(False)).alias("is_whole"),
        "warc_head",
        regexp_extract(http_headers, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        regexp_replace(http_headers, r"\r\n[ \t]+", " ").alias("http_head"),
        substring(record, payload_start + 1, payload_length).alias("payload"),
    )
