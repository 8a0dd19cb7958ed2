"""Reference implementation of inbox ingestion for validating the Spark jobs. Parses each file with the standard library."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tests.helpers import DATASET_TABLES, create_arrow_table
from tillwatch.plans.facts_sql import TRANSACTION_FACT
from tillwatch.schemas import (
    BLACKLIST,
    FEEDS,
    MAX_LENGTHS,
    TERMINALS,
    TRANSACTIONS,
    Feed,
)

STATUS_MAPPING = dict.fromkeys(
    ["APPROVED", "ACCEPTED", "OK"], "SUCCESS"
) | dict.fromkeys(["DECLINED", "DENIED", "FAILED"], "REJECT")


class NumericCell(str):
    """The text of a numeric workbook cell."""


@dataclass
class ParsedLine:
    number: int
    raw: tuple
    surplus: bool
    values: tuple
    reason: str | None


@dataclass
class File:
    path: str
    name: str
    feed: Feed
    day: date
    verdict: str = "unreadable"
    missing: str | None = None
    stale: bool = False
    complete: bool = False
    lines: list[ParsedLine] = field(default_factory=list)

    @property
    def accepted(self) -> bool:
        return self.complete and not self.stale

    @property
    def staged(self) -> list[tuple]:
        return [
            (*line.values, self.day, self.name)
            for line in self.lines
            if not line.reason
        ]


def parse_new_files(connection) -> list[File]:
    loaded_filenames = {
        name
        for (name,) in connection.execute(
            "SELECT filename FROM meta_load_files"
        ).fetchall()
    }
    latest_snapshot_date = (
        connection.execute("SELECT max(file_dt) FROM stg_terminals").fetchall()[0][0]
        or date.min
    )
    files = []
    for path, content in connection.execute(
        "SELECT path, content FROM inbox_files"
    ).fetchall():
        for feed in FEEDS:
            match = re.fullmatch(
                rf"[^/]*/({feed.name}_(\d\d)(\d\d)(\d{{4}})\.{feed.extension})",
                path,
                re.ASCII,
            )
            timestamp = match and _parse_timestamp(
                f"{match[4]}-{match[3]}-{match[2]} 00:00:00"
            )
            if timestamp and match[1] not in loaded_filenames:
                files.append(
                    _read(File(path, match[1], feed, timestamp.date()), content)
                )
    for file in files:
        file.stale = file.feed is TERMINALS and file.day <= latest_snapshot_date
        file.complete = all(
            other.verdict == "ok" for other in files if other.name == file.name
        )
    return files


def load(connection, files: list[File]) -> None:
    """Insert the files into the staging tables so that the reference SQL returns the post-load facts."""
    for file in files:
        if file.feed is TERMINALS:
            connection.execute(
                "INSERT INTO stg_terminals (file_dt) VALUES (?)", [file.day]
            )
    connection.execute(f"CREATE OR REPLACE TABLE earlier_fact AS {TRANSACTION_FACT}")
    for feed in FEEDS:
        table = f"stg_{feed.name}"
        rows = [row for file in files if file.feed is feed for row in file.staged]
        connection.register("incoming", create_arrow_table(rows, DATASET_TABLES[table]))
        anti_join_clause = (
            "ANTI JOIN earlier_fact USING (trans_id)" if feed is TRANSACTIONS else ""
        )
        connection.execute(
            f"INSERT INTO {table} SELECT * FROM incoming {anti_join_clause}"
        )


def load_accepted_files(connection) -> list[File]:
    files = [file for file in parse_new_files(connection) if file.accepted]
    load(connection, files)
    return files


def _read(file: File, content: bytes) -> File:
    try:
        rows = (
            _read_csv_rows(content)
            if file.feed is TRANSACTIONS
            else _read_sheet_rows(content)
        )
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return file
    if 1 not in rows:
        return file
    header = [(cell or "").lower().strip() for cell in rows.pop(1)]
    column_mapping = {
        name: name if name in header else file.feed.aliases.get(name)
        for name in file.feed.columns
    }
    file.missing = (
        ",".join(
            name
            for name, source_name in column_mapping.items()
            if source_name not in header
        )
        or None
    )
    file.verdict = "missing_columns" if file.missing else "ok"
    for line_number, cells in {} if file.missing else rows.items():
        raw = tuple(
            dict(enumerate(cells)).get(header.index(source_name)) or None
            for source_name in column_mapping.values()
        )
        has_extra_cells = file.feed is TRANSACTIONS and len(cells) > len(header)
        file.lines.append(
            ParsedLine(
                line_number,
                raw,
                has_extra_cells,
                *_clean_row(file.feed, dict(zip(column_mapping, raw)), has_extra_cells),
            )
        )
    return file


def _read_csv_rows(content: bytes) -> dict[int, list]:
    lines = content.decode("utf-8-sig").replace("\r\n", "\n").split("\n")
    delimiter = max(";,\t|", key=lines[0].count)
    return {
        line_number: next(csv.reader([line], delimiter=delimiter))
        for line_number, line in enumerate(lines, 1)
        if line
    }


def _read_sheet_rows(content: bytes) -> dict[int, list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    (rel,) = [
        rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        if rel.getAttribute("Id") == first_sheet_rel_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(
        "xl/" + rel.getAttribute("Target").removeprefix("/xl/"), "c"
    ):
        cell_type = cell.getAttribute("t")
        cell_ref = cell.getAttribute("r")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t") or NumericCell(get_text(cell, "v"))
        )
        if value:
            rows.setdefault(int(cell_ref[1:]), [None] * 26)[
                ord(cell_ref[0]) - ord("A")
            ] = value
    return rows


def _parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(
            text.replace("T", " "), "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else "")
        )
    except ValueError:
        return None


def _clean_row(
    feed: Feed, raw: dict, has_extra_cells: bool
) -> tuple[tuple, str | None]:
    row, overflow = dict(raw), False
    if feed is TRANSACTIONS:
        amount_text = (raw["amt"] or "").strip().replace(",", ".")
        status = raw["oper_result"]
        status = status and status.strip().upper()
        row.update(
            trans_id=(raw["trans_id"] or "").strip() or None,
            trans_date=_parse_timestamp(raw["trans_date"]),
        )
        row.update(oper_result=STATUS_MAPPING.get(status, status), amt=None)
        if re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", amount_text, re.ASCII
        ):
            overflow = abs(Decimal(amount_text)) >= Decimal("9999999999999999.995")
            row["amt"] = (
                None
                if overflow
                else Decimal(amount_text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
    elif feed is BLACKLIST and isinstance(raw["entry_dt"], NumericCell):
        row["entry_dt"] = date(1899, 12, 30) + timedelta(
            math.floor(float(raw["entry_dt"]))
        )
    elif feed is BLACKLIST and raw["entry_dt"]:
        timestamp = _parse_timestamp(raw["entry_dt"] + " 00:00:00") or _parse_timestamp(
            raw["entry_dt"].replace("T", "?") + ".0"
        )
        row["entry_dt"] = timestamp and timestamp.date()
    rejection_checks = {
        "surplus_cells": has_extra_cells,
        "missing_key": row[feed.key[0]] is None or raw[feed.key[-1]] is None,
        "bad_date": any(
            raw.get(name) and not row[name] for name in ("trans_date", "entry_dt")
        ),
        "amount_overflow": overflow,
        "too_long": any(
            len(row.get(name) or "") > limit for name, limit in MAX_LENGTHS.items()
        ),
    }
    return tuple(row.values()), next(
        (reason for reason, failed in rejection_checks.items() if failed), None
    )
