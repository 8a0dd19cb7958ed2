"""Helpers for building test tables and files, and for comparing results as multisets of rows."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.plans.dataset import INPUT_TABLES
from tillwatch.schemas import DIMENSIONS, TRANSACTIONS, to_ddl
from tillwatch.session import run_concurrently

# Treat the high-volume cards in ``hostile_bank`` as hot keys, so tests cover both split and unsplit keys.
SKEW_HANDLING_CONF = {HOT_KEY_ROWS_SETTING: "30"}

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}

DATASET_TABLES = {
    **{table.name: table.columns for table in INPUT_TABLES},
    **{
        f"src_{dim.name}": {
            name.replace("account_num", "account"): dtype
            for name, dtype in dim.columns.items()
        }
        for dim in DIMENSIONS
    },
    "inbox_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "chargebacks": {"trans_id": "string", "reported_dt": "date"},
}


def march_date(day: int) -> date:
    return date(2024, 3, day)


def march_datetime(time_of_day: str, day: int = 10) -> datetime:
    return datetime.fromisoformat(f"{march_date(day)} {time_of_day}")


def create_arrow_table(rows, columns) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_df(spark, rows, columns) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(create_arrow_table(rows, columns), to_ddl(columns))


def transactions(spark, *rows) -> DataFrame:
    """Create a transaction fact DataFrame from (card, time, amount, result, terminal) tuples, with sequential ids."""
    fact_rows = [
        (
            f"{index:03}",
            time,
            card,
            "PAYMENT",
            None if amount is None else Decimal(amount),
            result,
            terminal,
        )
        for index, (card, time, amount, result, terminal) in enumerate(rows)
    ]
    return create_df(spark, fact_rows, TRANSACTIONS.columns).selectExpr(
        "*", "to_date(trans_date) AS event_day"
    )


def inbox(spark, files: dict[str, bytes]) -> DataFrame:
    return create_df(
        spark,
        [(path, march_datetime("00:00"), content) for path, content in files.items()],
        DATASET_TABLES["inbox_files"],
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write every dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in DATASET_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with an in-memory copy of the tables in ``folder``."""
    connection = duckdb.connect()
    for name in DATASET_TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
    return connection


class CollectedResult(list):
    """The collected rows of a DataFrame, along with its column names."""

    def __init__(self, df: DataFrame) -> None:
        super().__init__(df.collect())
        self.columns = df.columns


def run_queries_concurrently(spark, calls):
    """Run (query, folder) pairs in a thread pool.

    Return a lookup function that returns a pair's rows or re-raises its exception.
    """

    def collect_query(query, folder):
        return CollectedResult(query(spark, folder))

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            call: pool.submit(inheritable_thread_target(spark)(collect_query), *call)
            for call in calls
        }
    return lambda query, folder: futures[query, folder].result()


def bag(rows) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def snapshot_tables(warehouse, tables) -> dict[str, Counter]:
    """Return each table's rows as a multiset, including metadata columns."""
    snapshots = run_concurrently(
        warehouse.spark, [partial(bag, warehouse.read(table)) for table in tables]
    )
    return {table.name: rows for table, rows in zip(tables, snapshots)}


def assert_same_rows(actual, expected) -> None:
    actual, expected = bag(actual), bag(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def assert_matches_sql(
    actual: DataFrame | CollectedResult, connection, sql: str
) -> int:
    """Assert that the column names and rows match the result of ``sql``, and return the row count."""
    expected = connection.execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_sheet_xml(*rows) -> str:
    """Build worksheet row XML with inline strings and numbers. Cells whose value is None are omitted."""

    def build_cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGH", row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )


def build_workbook(
    sheet_xml: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet contains the given rows.

    That sheet is stored as ``sheet2.xml``, after a dummy sheet, so sheet order differs from file order.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>'
        '<sheet name="data" sheetId="2" r:id="b"/><sheet name="decoy" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{build_sheet_xml(['decoy'])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
