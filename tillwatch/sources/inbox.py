"""Read and classify the inbox: one row per file sent by an office, with ``path``, ``modified_at`` and ``content``.

Paths have the form ``office/filename``. Files with the same name across all offices make up that day's feed.
Any DataFrame with this schema can serve as an inbox, whether it is read from a directory or a table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.cleaning import parse_date
from tillwatch.functions.rows import quoted
from tillwatch.schemas import FEEDS, TRANSACTIONS
from tillwatch.session import qualified_path
from tillwatch.sources.files import list_folder, size_bytes

INBOX_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

_FILENAME_PATTERNS = {
    feed.name: rf"{feed.name}_\d{{8}}\.{feed.extension}" for feed in FEEDS
}


def read_inbox_folder(
    spark: SparkSession, folder: str, flat: bool = False
) -> DataFrame:
    """Read the files under ``folder``, which has one subdirectory per office or, if ``flat``, is a single office.

    Files excluded by a filter on ``path`` are never opened.
    """
    office_prefix = (
        qualified_path(spark, folder).rpartition("/")[2] + "/" if flat else ""
    )
    return list_folder(spark, folder).withColumn(
        "path", F.concat(F.lit(office_prefix), "path")
    )


def file_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1)


def filename_in(filenames: Iterable[str]) -> Column:
    """Return a predicate that checks whether a row's ``filename`` is in ``filenames``."""
    in_list = ", ".join(map(quoted, sorted(filenames)))
    return F.expr(f"filename IN ({in_list})" if in_list else "false")


def feed_name_from_path(path_col: str) -> Column:
    """Return the name of the feed whose filename pattern exactly matches the path, or null if none does."""
    return F.coalesce(
        *[
            F.when(F.col(path_col).rlike(rf"\A[^/]*/{pattern}\z"), name)
            for name, pattern in _FILENAME_PATTERNS.items()
        ]
    )


def file_date_from_path(path_col: str) -> Column:
    """Parse the DDMMYYYY date before the file extension, returning null if it is not a valid date."""
    return parse_date(
        F.regexp_replace(
            file_name(path_col), r"\A.*_(\d\d)(\d\d)(\d{4})\.\w+\z", "$3-$2-$1"
        )
    )


def classify_files(inbox_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Add each file's ``filename``, feed (``source_name``), ``file_dt``, ``size_bytes`` and ``state``.

    The state is 'ignored' if the file matches no feed, 'bad_date' if its date is invalid, 'loaded' if its
    name is in the load log (regardless of its current content), and 'new' otherwise. The logged names, one
    per feed and day, are applied as a filter rather than a join so that the scan can skip loaded files.
    """
    feed_log_df = load_log_df.filter(
        F.col("filename").rlike(rf"\A({'|'.join(_FILENAME_PATTERNS.values())})\z")
    )
    is_loaded = filename_in(
        row.filename for row in feed_log_df.select("filename").distinct().collect()
    )
    state = (
        F.when(F.isnull("source_name"), "ignored")
        .when(F.isnull("file_dt"), "bad_date")
        .when(is_loaded, "loaded")
        .otherwise("new")
    )
    return (
        inbox_df.withColumns(
            {"filename": file_name("path"), "source_name": feed_name_from_path("path")}
        )
        .withColumn(
            "file_dt", F.when(F.isnotnull("source_name"), file_date_from_path("path"))
        )
        .withColumns({"state": state, "size_bytes": size_bytes(inbox_df)})
    )


def filter_new_files(inbox_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return the feed files whose names are not yet in the load log."""
    return classify_files(inbox_df, load_log_df).filter("state = 'new'").drop("state")


def assign_load_order(files_df: DataFrame) -> DataFrame:
    """Return one row per filename, numbered in load order: non-transaction feeds by date, then transactions.

    The unpartitioned window runs over distinct filenames rather than files, so it has at most three rows per day.
    """
    is_transactions = F.col("source_name") == TRANSACTIONS.name
    filenames_df = files_df.groupBy("filename", "source_name", "file_dt").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )
    return filenames_df.select(
        "filename",
        F.row_number()
        .over(Window.orderBy(is_transactions, "file_dt", "source_name"))
        .alias("load_seq"),
        "source_name",
        "file_dt",
        "files",
        "size_bytes",
        F.when(is_transactions, F.col("file_dt")).alias("report_day"),
    )
