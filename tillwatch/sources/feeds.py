"""Parse new inbox files into typed feed rows: header matching, file validation, cleaning and row validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import cleaning
from tillwatch.functions.rows import any_too_long
from tillwatch.operators.bags import union_all
from tillwatch.schemas import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from tillwatch.session import run_concurrently, written
from tillwatch.sources import delimited, workbooks

LINEAGE_COLUMNS = ("path", "row_no", "source_name", "file_dt", "filename")

_READERS_BY_EXTENSION = {"txt": delimited, "xlsx": workbooks}


@dataclass(frozen=True)
class FeedFiles:
    """The files for a set of ``feeds``, split into ``blocks`` of rows and keyed by file extension."""

    feeds: Sequence[Feed]
    blocks: Mapping[str, DataFrame]

    @classmethod
    def open(cls, files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> FeedFiles:
        """Open the classified inbox files in ``files_df`` that belong to ``feeds``."""
        blocks = {}
        for extension, reader in _READERS_BY_EXTENSION.items():
            feed_names = [feed.name for feed in feeds if feed.extension == extension]
            if feed_names:
                blocks[extension] = reader.open_files(
                    files_df.filter(F.col("source_name").isin(feed_names))
                )
        return cls(feeds, blocks)

    def pinned(self) -> FeedFiles:
        """Return a copy with the blocks materialized, so later actions do not reread the source files."""
        spark = next(iter(self.blocks.values())).sparkSession
        materialized_dfs = run_concurrently(
            spark, [partial(written, df, "blocks") for df in self.blocks.values()]
        )
        return FeedFiles(self.feeds, dict(zip(self.blocks, materialized_dfs)))

    def verdicts(self) -> DataFrame:
        """Validate each file, returning one row with a ``verdict`` of 'unreadable', 'missing_columns' or 'ok'."""
        matched_dfs = (
            _match_header(
                _READERS_BY_EXTENSION[feed.extension].headers(self._blocks_of(feed)),
                feed,
            )
            for feed in self.feeds
        )
        headers_df = union_all(
            df.select("path", "filename", "source_name", "file_dt", "missing")
            for df in matched_dfs
        )
        verdict_sql = "CASE WHEN missing IS NULL THEN 'unreadable' WHEN missing = '' THEN 'ok' ELSE 'missing_columns' END"
        return headers_df.withColumns(
            {"verdict": F.expr(verdict_sql), "missing": F.expr("nullif(missing, '')")}
        )

    def raw_rows(self, feed: Feed) -> DataFrame:
        """Read data rows from the feed's valid files, with the required columns as strings in the ``raw`` struct."""
        reader = _READERS_BY_EXTENSION[feed.extension]
        rows = reader.read_rows(
            _match_header(reader.with_headers(self._blocks_of(feed)), feed).filter(
                "missing = ''"
            )
        )
        fields_sql = ", ".join(
            f"nullif(try_element_at(cells, place.{name}), '') AS {name}"
            for name in feed.columns
        )
        return rows.selectExpr(
            "*",
            f"struct({fields_sql}) AS raw",
            "size(cells) > size(header) AS surplus_cells",
        )

    def checked_rows(self, feed: Feed, time_formats: Sequence[str] = ()) -> DataFrame:
        """Parse and validate the raw rows, adding typed columns and a rejection ``reason`` (null for valid rows).

        Timestamps and dates must be in ISO format or match one of ``time_formats``. Formats are never inferred.
        """
        cleaners = {
            TRANSACTIONS: partial(_clean_transactions, time_formats=time_formats),
            BLACKLIST: partial(_clean_blacklist, time_formats=time_formats),
            TERMINALS: _clean_terminals,
        }
        typed_df = cleaners[feed](self.raw_rows(feed))
        reason = F.coalesce("flaw", F.when(any_too_long(feed.columns), "too_long"))
        return typed_df.select(
            *LINEAGE_COLUMNS, *feed.columns, "raw", reason.alias("reason")
        )

    def _blocks_of(self, feed: Feed) -> DataFrame:
        return self.blocks[feed.extension].filter(F.col("source_name") == feed.name)


def _match_header(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add each required column's header position (``place``) and a comma-separated list of ``missing`` columns."""
    missing_sql = ", ".join(
        f"IF(place.{name} IS NULL, '{name}', NULL)" for name in feed.columns
    )
    # Exploding single-element arrays stops predicate pushdown from inlining each expression at every reference.
    return (
        rows.withColumn("header", F.explode(F.array(normalize_header("header"))))
        .withColumn("place", F.explode(F.array(column_positions("header", feed))))
        .withColumn(
            "missing",
            F.expr(f"IF(header IS NULL, NULL, concat_ws(',', {missing_sql}))"),
        )
    )


def normalize_header(header_col: str) -> Column:
    return F.transform(header_col, lambda cell: cleaning.strip(F.lower(cell)))


def column_positions(header_col: str, feed: Feed) -> Column:
    """Return a struct of each required column's first position in the header, matching by name and then by alias."""

    def position_sql(name: str) -> str:
        return f"int(nullif(array_position({header_col}, '{name}'), 0))"

    fields = [
        f"coalesce({position_sql(name)}, {position_sql(feed.aliases.get(name, name))}) AS {name}"
        for name in feed.columns
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _clean_transactions(rows: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    raw_time = F.col("raw.trans_date")
    cleaned_cols = {
        "trans_id": cleaning.clean_id(F.col("raw.trans_id")),
        "trans_date": F.coalesce(
            cleaning.parse_time(raw_time),
            cleaning.parse_with_formats(raw_time, time_formats),
        ),
        "amt": cleaning.parse_amount(F.col("number")),
        "oper_result": cleaning.normalize_result(F.col("raw.oper_result")),
    }
    reason_sql = """CASE WHEN surplus_cells THEN 'surplus_cells'
                   WHEN trans_id IS NULL THEN 'missing_key'
                   WHEN trans_date IS NULL AND raw.trans_date IS NOT NULL THEN 'bad_date'
                   WHEN amt IS NULL AND number IS NOT NULL THEN 'amount_overflow' END"""
    return (
        rows.select(
            "*",
            "raw.*",
            cleaning.normalize_number_text(F.col("raw.amt")).alias("number"),
        )
        .withColumns(cleaned_cols)
        .withColumn("flaw", F.expr(reason_sql))
    )


def _clean_terminals(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "raw.*", "IF(raw.terminal_id IS NULL, 'missing_key', NULL) AS flaw"
    )


def _clean_blacklist(rows: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    raw_date = F.col("raw.entry_dt")
    is_serial = F.expr("try_element_at(numeric, place.entry_dt)")
    date_from_text = F.coalesce(
        cleaning.parse_date(raw_date),
        cleaning.parse_with_formats(raw_date, time_formats).cast("date"),
    )
    entry_dt = (
        F.when(
            is_serial & F.col("counts_from_1904"),
            cleaning.parse_serial_date(raw_date, cleaning.SERIAL_EPOCH_1904),
        )
        .when(is_serial, cleaning.parse_serial_date(raw_date))
        .otherwise(date_from_text)
    )
    reason_sql = """CASE WHEN passport_num IS NULL OR raw.entry_dt IS NULL THEN 'missing_key'
                   WHEN entry_dt IS NULL THEN 'bad_date' END"""
    return rows.select("*", "raw.passport_num", entry_dt.alias("entry_dt")).withColumn(
        "flaw", F.expr(reason_sql)
    )
