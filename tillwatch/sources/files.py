"""Represent files as DataFrame rows, backed by either a table or a directory.

Table-backed rows store the file's ``content``. Directory listings also have ``location`` and ``size_bytes``,
and read a file only when its content is needed. Directories may be on any file system that pyarrow supports.
"""

from __future__ import annotations

import hashlib
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.session import qualified_path, written

# Small enough that a scan can hold thousands of blocks in memory at once.
BLOCK_BYTES = 1 << 15
BLOCKS_PER_READ = 128

_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot listing of all files under ``folder``, with their relative ``path`` and ``modified_at``.

    Executors list subdirectories in parallel. Unlike Spark's built-in listing, this includes empty files and
    names that start with a dot or an underscore.
    """
    root = qualified_path(spark, folder)
    schema = from_arrow_schema(_LISTING_SCHEMA)

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_listing_batches(root, "", recursive=False)

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(_LISTING_SCHEMA)
            for entry in batch.select(["path", "is_file"]).to_pylist():
                if not entry["is_file"]:
                    yield from _iter_listing_batches(
                        root, entry["path"], recursive=True
                    )

    @F.arrow_udf("binary")
    def read_content(locations: pa.Array) -> pa.Array:
        return pa.array(
            [
                b"".join(_iter_file_chunks(location))
                for location in locations.to_pylist()
            ],
            pa.binary(),
        )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(list_top_level, schema)
    entries_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(expand_subfolders, schema)
    location = F.struct(F.lit(root).alias("root"), "path")
    return written(entries_df.where("is_file"), "listing").select(
        "path",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        read_content(location).alias("content"),
        "size_bytes",
        location.alias("location"),
    )


def size_bytes(files_df: DataFrame) -> Column:
    return (
        F.col("size_bytes")
        if "location" in files_df.columns
        else F.length("content").cast("bigint")
    )


def with_sha256(listing_df: DataFrame) -> DataFrame:
    """Add each listed file's ``sha256``, reading in chunks to avoid loading whole files into memory."""

    def hash_file(location: dict) -> str:
        hasher = hashlib.sha256()
        for chunk in _iter_file_chunks(location):
            hasher.update(chunk)
        return hasher.hexdigest()

    @F.arrow_udf("string")
    def hash_files(locations: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, locations.to_pylist()), pa.string())

    return listing_df.withColumn("sha256", hash_files("location"))


def split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file into line-aligned rows of ``content``, numbered by ``block``. Block 0 always exists.

    Block n starts after the first line feed in the file's n-th ``BLOCK_BYTES`` byte range, and is omitted if
    there is none. Any task can therefore locate a block independently, so directory-backed files are read in
    parallel, a few megabytes at a time.
    """
    metadata_cols = files_df.drop("content", "location", "size_bytes").columns
    if "location" in files_df.columns:
        first_blocks_sql = f"explode(sequence(0L, size_bytes DIV {BLOCK_BYTES}, {BLOCKS_PER_READ})) AS block"
        splits_df = files_df.selectExpr(*metadata_cols, "location", first_blocks_sql)
        repartitioned_df = splits_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism, "path", "block"
        )
        return repartitioned_df.mapInArrow(
            _read_blocks,
            splits_df.drop("location").withColumn("content", F.lit(b"")).schema,
        )

    line_feed_sql = rf"instr(decode(substring(bytes, block * {BLOCK_BYTES} + 1, {BLOCK_BYTES}), 'ISO-8859-1'), '\n')"
    offsets_sql = f"""filter(
        transform(sequence(0, int(length(bytes) DIV {BLOCK_BYTES})), block ->
            named_struct('block', block, 'at', IF(block = 0, 0, block * {BLOCK_BYTES} + nullif({line_feed_sql}, 0)))),
        start -> start.at IS NOT NULL)"""
    blocks_sql = """transform(starts, (start, index) -> named_struct('block', bigint(start.block), 'content',
        substring(bytes, start.at + 1, coalesce(get(starts, index + 1).at, length(bytes)) - start.at)))"""
    # Single-element arrays bind values to lambda variables, so they are not copied or recomputed for every block.
    split_sql = f"transform(array(content), bytes -> transform(array({offsets_sql}), starts -> {blocks_sql})[0])[0]"
    return files_df.selectExpr(*metadata_cols, f"inline({split_sql})")


def _open_file(location: dict) -> pa.NativeFile:
    filesystem, base_path = fs.FileSystem.from_uri(
        location["root"].removeprefix("file:")
    )
    return filesystem.open_input_file(f"{base_path}/{location['path']}")


def _iter_file_chunks(location: dict) -> Iterator[bytes]:
    with _open_file(location) as file:
        while chunk := file.read(BLOCK_BYTES * BLOCKS_PER_READ):
            yield chunk


def _iter_listing_batches(
    root: str, subfolder: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root.removeprefix("file:"))
    file_infos = filesystem.get_file_info(
        fs.FileSelector(f"{base_path}/{subfolder}".rstrip("/"), recursive=recursive)
    )
    entries = (
        dict(
            zip(
                _LISTING_SCHEMA.names,
                (info.path[len(base_path) + 1 :], info.mtime, info.size, info.is_file),
            )
        )
        for info in file_infos
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _LISTING_SCHEMA)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, split in enumerate(
            batch.select(["location", "block"]).to_pylist()
        ):
            with io.BufferedReader(
                _open_file(split["location"]), BLOCK_BYTES * 8
            ) as file:
                blocks = dict(_iter_blocks(file, split["block"]))
            if blocks:
                metadata_batch = batch.drop_columns(["location", "block"]).take(
                    [row_index] * len(blocks)
                )
                numbered_batch = metadata_batch.append_column(
                    "block", pa.array(list(blocks), pa.int64())
                )
                yield numbered_batch.append_column(
                    "content", pa.array(list(blocks.values()), pa.binary())
                )


def _iter_blocks(
    file: io.BufferedReader, first_block: int
) -> Iterator[tuple[int, bytes]]:
    file.seek(first_block * BLOCK_BYTES)
    line = file.readline(BLOCK_BYTES * BLOCKS_PER_READ) if first_block else b"\n"
    while (
        line.endswith(b"\n")
        and (block := max(file.tell() - 1, 0) // BLOCK_BYTES)
        < first_block + BLOCKS_PER_READ
    ):
        chunk = file.read((block + 1) * BLOCK_BYTES - file.tell())
        line = file.readline()
        yield block, chunk + line
