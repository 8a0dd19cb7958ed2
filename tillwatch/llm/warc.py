"""Write pages to WARC 1.1 archives and read them back, reassembling segmented records.

Executors stream the files, so archive size is unbounded. Segments are regrouped with a shuffle and may appear
in any file and in any order; unsegmented records are never shuffled. A reassembled record must fit in a single
binary value. Directories may be on any file system that pyarrow supports.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.words import iter_text_chunks, encode_utf8
from tillwatch.operators.bags import repeat_rows
from tillwatch.operators.skew import broadcast_if_small, lookup_join
from tillwatch.session import ensure_dir, qualified_path, written

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")

_MAX_LINE_BYTES = 1 << 20
_MAX_BLOCK_BYTES = (1 << 31) - 1
_BYTES_PER_BATCH = 4 << 20
_MAX_BROADCAST_ORIGINALS = 250_000

# Maps WARC header names to output column names.
_WARC_HEADER_COLUMNS = {
    b"warc-record-id": "record_id",
    b"warc-type": "record_type",
    b"warc-target-uri": "url",
    b"warc-date": "captured_at",
    b"content-type": "content_type",
    b"warc-refers-to": "refers_to_id",
    b"page-id": "page_id",
    b"warc-segment-origin-id": "origin_id",
    b"warc-segment-number": "segment_number",
    b"warc-segment-total-length": "total_length",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["path", *_WARC_HEADER_COLUMNS.values(), "problem"], pa.string()
        ),
        "block": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 1 << 15,
    chunk_bytes: int = 1 << 12,
) -> int:
    """Write ``pages`` (page_id, url, html) to a new ``folder`` and return the number of files written.

    Each non-empty partition produces one gzipped WARC file. Each page is stored as an HTTP response in chunks
    of ``chunk_bytes``, with the UTC timestamp ``captured_at``. Records larger than ``segment_bytes`` are split
    into continuation records. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest page_id is stored and the others become revisit records that refer to it.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null page_id sorts lowest.
    Rows that tie for the largest ID, such as duplicate rows, are all stored. Empty input leaves the directory
    empty, and other columns are ignored.
    """
    spark = pages.sparkSession
    if not ensure_dir(spark, folder):
        raise FileExistsError(
            f"Archives are written to a new folder, but {folder} exists."
        )
    record_hash = F.md5(
        F.concat_ws("\n", F.col("page_id").cast("string"), "digest", "url")
    )
    captures = (
        pages.select("page_id", "url", encode_utf8("html").alias("payload"))
        .withColumn("digest", F.sha1("payload"))
        .withColumn(
            "record_id",
            F.regexp_replace(
                record_hash, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
            ),
        )
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
        .drop("count")
    )
    originals = broadcast_if_small(
        written(originals, "originals"), _MAX_BROADCAST_ORIGINALS
    )
    captures_with_refs = lookup_join(captures, originals, "digest", "left").selectExpr(
        *captures.columns,
        "IF(page_id <=> original.page_id, NULL, original.record_id) AS refers_to_id",
    )
    encode = partial(
        _encode_page_records,
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        segment_bytes,
        chunk_bytes,
    )
    return captures_with_refs.mapInArrow(
        partial(_write_file, qualified_path(spark, folder), encode), "path string"
    ).count()


def _encode_page_records(
    date: str, segment_bytes: int, chunk_bytes: int, page: dict, payload: bytes
) -> Iterator[bytes]:
    url = _UNSAFE_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )

    def encode_record(
        record_type: str, record_id: str, fields: dict, block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            **fields,
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            header.encode(),
            len(block),
            block,
        )

    origin_id = page["record_id"]
    fields = {
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to_id"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to_id"],
        }
        yield encode_record(
            "revisit", origin_id, fields | revisit_fields, _HTTP_RESPONSE_HEADER
        )
        return
    chunks = [
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, chunk_bytes), b""]
    ]
    block = b"".join([_HTTP_RESPONSE_HEADER, *chunks])
    first_segment, *continuations = _split_bytes(block, segment_bytes)
    yield encode_record(
        "response",
        origin_id,
        fields | {"WARC-Segment-Number": 1 if continuations else None},
        first_segment,
    )
    for segment_number, segment in enumerate(continuations, 2):
        fields = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield encode_record(
            "continuation",
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}{segment_number}').urn}>",
            fields,
            segment,
        )


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _write_file(
    folder: str, encode: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it, so that task retries are idempotent."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, root = fs.FileSystem.from_uri(folder.removeprefix("file:"))
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    target_path = f"{root}/pages-{TaskContext.get().partitionId():06}.warc.gz"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in itertools.chain([first_batch], batches):
            for row_slice, payloads in iter_text_chunks(batch["payload"]):
                for page, payload in zip(
                    batch.drop_columns("payload")[row_slice].to_pylist(), payloads
                ):
                    for record in encode(page, payload):
                        stream.write(gzip.compress(record, compresslevel=1, mtime=0))
    filesystem.move(temp_path, target_path)
    yield pa.record_batch({"path": [target_path]})


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the main headers and ``block`` of each record in the ``.warc`` and ``.warc.gz`` files under ``folder``.

    If a file is corrupt, its unreadable remainder is reported as a single row with ``problem`` set.
    """
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)
    records = files.load(folder).select("path").mapInArrow(_read_files, schema)
    numeric_cols = ["page_id", "segment_number", "total_length"]
    return records.withColumns(
        {name: F.col(name).try_cast("long") for name in numeric_cols}
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file(path):
            buffer.append(record)
            buffered_bytes += len(record.get("block", b"")) + 500
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_file(path: str) -> Iterator[dict]:
    filesystem, fs_path = fs.FileSystem.from_uri(path.removeprefix("file:"))
    with filesystem.open_input_stream(fs_path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield _read_record(path, stream)
                elif line.strip():
                    raise ValueError("no record starts here")
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"path": path, "problem": f"unreadable: {error}"}


def _read_record(path: str, stream: io.BufferedIOBase) -> dict:
    fields, name = {}, b""
    while (line := stream.readline(_MAX_LINE_BYTES)).strip():
        if line[:1].isspace():
            fields[name] = fields.get(name, b"").rstrip() + line
        else:
            name, _, value = line.partition(b":")
            name = name.lower()
            fields[name] = value
    length = int(fields.get(b"content-length", -1))
    if (
        not 0 <= length <= _MAX_BLOCK_BYTES
        or len(block := stream.read(length)) < length
    ):
        raise ValueError("a record lacks its stated length")
    header_values = {
        _WARC_HEADER_COLUMNS[name]: fields[name].strip().decode(errors="replace")
        for name in fields
        if name in _WARC_HEADER_COLUMNS
    }
    return {"path": path, "block": block, **header_values}


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate each segmented record with its continuations, passing unsegmented ``records`` through.

    ``problem`` is ``missing_segment`` if the segments are not numbered consecutively from 1 to the one that
    declares the total length, or ``wrong_length`` if the length does not match. In both cases ``block`` is null.
    A record is returned once per occurrence of its first segment; other segments are deduplicated.
    """
    segment_cols = ["origin_id", "segment_number", "total_length"]
    metadata_cols = [
        name
        for name in records.columns
        if name not in [*segment_cols, "record_id", "problem", "block"]
    ]
    segments = (
        records.filter("segment_number IS NOT NULL")
        .groupBy(
            F.coalesce("origin_id", "record_id").alias("record_id"), "segment_number"
        )
        .agg(
            F.max(
                F.struct(
                    "block", "total_length", F.struct(*metadata_cols).alias("fields")
                )
            ).alias("segment"),
            F.count("*").alias("count"),
        )
    )
    grouped = segments.groupBy("record_id").agg(
        F.expr("min_by(segment.fields, segment_number) AS fields"),
        F.expr("min_by(count, segment_number) AS copies"),
        F.expr(
            "listagg(segment.block) WITHIN GROUP (ORDER BY segment_number) AS block"
        ),
        F.expr("""CASE WHEN min(segment_number) != 1 OR max(segment_number) != count(*)
                      OR max(segment.total_length) IS NULL THEN 'missing_segment'
                    WHEN max(segment.total_length) != sum(length(segment.block)) THEN 'wrong_length'
               END AS problem"""),
    )
    reassembled = repeat_rows(grouped, "copies").selectExpr(
        "record_id", "fields.*", "problem", "IF(problem IS NULL, block, NULL) AS block"
    )
    return (
        records.filter("segment_number IS NULL")
        .drop(*segment_cols)
        .unionByName(reassembled)
    )


def _decode_http_payload(block: bytes) -> bytes | None:
    """Return the HTTP body with any chunked transfer encoding removed, or None if the message is malformed."""
    header_end = _HEADER_END.search(block)
    if not header_end or not _CHUNKED.search(block, 0, header_end.start()):
        return block[header_end.end() :] if header_end else None
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(block, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if size > len(block) or not (
            chunk_end := _LINE_END.match(block, size_line.end() + size)
        ):
            break
        chunks.append(block[size_line.end() : chunk_end.start()])
        offset = chunk_end.end()
    return None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives under ``folder`` into one row per reassembled record, with its decoded ``payload``.

    The payload is null for revisit records until ``resolve_revisits`` is applied, and for records with a
    ``problem``, which is ``bad_framing`` if the HTTP message cannot be decoded. Content-Encoding is not decoded.
    """

    @F.arrow_udf("binary")
    def decode_payload(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), is_http.to_pylist())
        return pa.array(
            [
                _decode_http_payload(block) if block and http else block
                for block, http in pairs
            ],
            pa.binary(),
        )

    has_payload = ~F.col("record_type").eqNullSafe("revisit")
    is_http = F.lower("content_type").startswith("application/http")
    framing_error = F.when(has_payload & F.col("payload").isNull(), "bad_framing")
    return (
        reassemble_segments(read_records(spark, folder))
        .withColumn(
            "payload",
            decode_payload.asNondeterministic()(
                F.when(has_payload, F.col("block")), is_http
            ),
        )
        .withColumn("problem", F.coalesce("problem", framing_error))
        .drop("block")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add the original's page_id as ``refers_to``.

    These columns are all null if the original is missing from ``records``.
    """
    originals = (
        records.filter("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max(F.struct("page_id", *columns)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(
        records.filter(is_revisit), originals, "refers_to_id", "left"
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            **{name: F.col("original")[name] for name in columns},
        }
    )
    return records.filter(~is_revisit).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )
