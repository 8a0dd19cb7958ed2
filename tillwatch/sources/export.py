"""Export a DataFrame of file contents as individual files, for tools that expect a directory."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillwatch.session import qualified_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def export_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``folder/path`` from the executors. Return the number of files written.

    If there is a ``block`` column, rows with the same path are concatenated in block order. Existing files
    are skipped. ``folder`` may be on any file system that pyarrow supports.
    """
    write_partition = partial(
        _write_files, qualified_path(files_df.sparkSession, folder)
    )
    if "block" in files_df.columns:
        files_df = files_df.repartition("path").sortWithinPartitions("path", "block")
    return (
        files_df.select("path", "content")
        .mapInArrow(write_partition, "path string")
        .count()
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(folder.removeprefix("file:"))
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_rows in groupby(rows, lambda row: row[0]):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(
                f"The path {path!r} does not name a file inside the folder."
            )
        target_path = f"{base_path}/{path}"
        if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
            _write_atomically(
                filesystem, target_path, (content.as_py() for _, content in file_rows)
            )
            yield pa.record_batch({"path": [path]})


def _write_atomically(
    filesystem: fs.FileSystem, target_path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so executor loss cannot leave a partial target file."""
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(chunks)
    filesystem.move(temp_path, target_path)
