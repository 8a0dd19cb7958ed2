"""Parse the first sheet of each xlsx workbook in parallel on the executors.

Python only extracts the cell text from the archive. Header handling, casting and validation are done in Spark.
The xlsx format limits a sheet to about a million rows.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_PER_BLOCK = 250

_CELLS_TYPE = pa.list_(pa.string())
_ROW_TYPE = pa.struct(
    [("row_no", pa.int64()), ("cells", _CELLS_TYPE), ("numeric", pa.list_(pa.bool_()))]
)
_FILE_FIELDS = [
    ("path", pa.string()),
    ("filename", pa.string()),
    ("source_name", pa.string()),
    ("file_dt", pa.date32()),
]
_SHEET_FIELDS = [("header", _CELLS_TYPE), ("counts_from_1904", pa.bool_())]
_BLOCK_SCHEMA = pa.schema(
    [
        *_FILE_FIELDS,
        *_SHEET_FIELDS,
        ("block", pa.int32()),
        ("rows", pa.list_(_ROW_TYPE)),
    ]
)
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_files(files_df: DataFrame) -> DataFrame:
    """Split each workbook's first sheet into blocks of ``rows``, each with a ``block`` number and the ``header``.

    The header is null if the workbook is corrupt or its first row is empty. ``counts_from_1904`` indicates whether
    the workbook's numeric dates use the 1904 date system rather than the 1900 one.
    """
    # Workbooks are small but slow to parse, so distribute them across tasks by file count rather than by size.
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files_df.repartition(num_partitions, "path").select(
        *dict(_FILE_FIELDS), "content"
    )
    return repartitioned_df.mapInArrow(
        _parse_workbooks, from_arrow_schema(_BLOCK_SCHEMA)
    )


def headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file, with its ``header``."""
    return blocks_df.where("block = 0")


def with_headers(blocks_df: DataFrame) -> DataFrame:
    """Return the blocks unchanged, since each already includes its ``header``."""
    return blocks_df


def read_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode the blocks into one row per non-empty data row, with ``row_no``, ``cells`` and ``numeric`` flags."""
    return blocks_df.selectExpr("* EXCEPT (rows)", "inline(rows)")


def _parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_info, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            try:
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    workbook_info = {
                        **file_info,
                        "counts_from_1904": _uses_1904_date_system(archive),
                    }
                    blocks = list(
                        _blocks(workbook_info, _iter_first_sheet_rows(archive))
                    )
            except _CORRUPT_FILE_ERRORS:
                blocks = _blocks(file_info, iter(()))
            yield from blocks


def _blocks(file_info: dict, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    first_row = next(rows, None)
    header = first_row["cells"] if first_row and first_row["row_no"] == 1 else None
    block_no = 0
    while (
        chunk := list(islice(rows, ROWS_PER_BLOCK if header else 0))
    ) or block_no == 0:
        yield pa.RecordBatch.from_pylist(
            [{**file_info, "block": block_no, "header": header, "rows": chunk}],
            _BLOCK_SCHEMA,
        )
        block_no += 1


def _uses_1904_date_system(archive: zipfile.ZipFile) -> bool:
    properties = _iter_elements(archive, "workbook.xml", "workbookPr")
    return any(
        element.get("date1904", "").strip() in ("1", "true") for element in properties
    )


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[dict]:
    part_paths, shared_strings = {}, []
    for rel in _iter_elements(archive, "_rels/workbook.xml.rels", "Relationship"):
        part_paths[rel.attrib["Id"]] = rel.attrib["Target"]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, rel.attrib["Target"], "si")
            ]
    sheet_paths = [
        part_paths[value]
        for sheet in _iter_elements(archive, "workbook.xml", "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]
    row_no = 0
    for row in _iter_elements(archive, sheet_paths[0], "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no <= _MAX_ROWS:
            raise ValueError(f"No such row: {row_no}")
        cells_by_column, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            text, numeric = _parse_cell(cell, shared_strings)
            if text:
                cells_by_column[column] = (text, numeric)
        if cells_by_column:
            cells, numeric = zip(
                *[
                    cells_by_column.get(column, (None, False))
                    for column in range(1, max(cells_by_column) + 1)
                ]
            )
            yield {"row_no": row_no, "cells": cells, "numeric": numeric}


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the tag ``name`` from one part of the workbook."""
    with archive.open(
        posixpath.normpath(posixpath.join("xl", part_path)).lstrip("/")
    ) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 28 for AB7."""
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No such cell: {address}")
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, bool]:
    """Return a cell's text and whether it is numeric. Whole numbers are formatted as plain digits."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is"))), False
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)], False
    if cell_type != "n" or not raw_value:
        return raw_value, False
    try:
        number = Decimal(raw_value)
    except InvalidOperation:
        return raw_value, False
    is_integer = (
        number.is_finite()
        and number.adjusted() <= sys.float_info.max_10_exp
        and number == int(number)
    )
    return (str(int(number)) if is_integer else raw_value), True
