"""Reader for delimited text files whose delimiter and column order vary per file.

Spark's CSV reader applies one layout to every file in a scan. Here the layout is stored in columns, so
any number of layouts can be read in one pass using only built-in functions. Files are processed in small
line-aligned blocks, so a large file is never decoded or parsed all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.files import split_into_blocks

# Supported delimiters, in tie-break order.
DELIMITERS = (";", ",", "\t", "|")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def open_files(files_df: DataFrame) -> DataFrame:
    """Split each file into blocks and decode them as ``text``, which is null for invalid UTF-8."""
    return (
        split_into_blocks(files_df)
        .withColumn("text", F.expr("try_validate_utf8(string(content))"))
        .selectExpr(
            "* EXCEPT (content)",
            "text IS NOT NULL AS is_text",
            r"octet_length(text) - octet_length(replace(text, '\n')) AS line_ends",
            r"IF(block = 0, split(text, '\r?\n', 2)[0], NULL) AS first_line",
        )
    )


def headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, which is null for invalid UTF-8 or an empty first line."""
    return _detect_block_layouts(blocks_df).filter("block = 0")


def with_headers(blocks_df: DataFrame) -> DataFrame:
    """Join blocks to their layouts, repartitioning by block so that a large file is parsed in parallel."""
    text_df = blocks_df.select("path", "block", "text").repartition("path", "block")
    return text_df.join(
        _detect_block_layouts(blocks_df).hint("shuffle_hash"), ["path", "block"]
    )


def read_rows(blocks_df: DataFrame) -> DataFrame:
    """Parse ``with_headers`` output into one row per non-empty data line, with its ``cells`` and file ``row_no``."""
    lines_sql = (
        r"posexplode(split(replace(text, '\r\n', '\n'), '\n')) AS (offset, line)"
    )
    return (
        blocks_df.selectExpr("* EXCEPT (text)", lines_sql)
        .withColumn("row_no", F.expr("lines_before + offset + 1"))
        .filter("row_no > 1 AND line != ''")
        .withColumn("cells", _split_line(F.col("line"), F.col("delimiter")))
    )


def _detect_block_layouts(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's ``header``, ``delimiter`` and ``lines_before``. Only block metadata is shuffled."""
    block_window = Window.partitionBy("path").orderBy("block")
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "first_line": F.when(
            F.every("is_text").over(file_window), F.max("first_line").over(file_window)
        ),
        "lines_before": F.sum("line_ends").over(block_window) - F.col("line_ends"),
    }
    first_line = F.regexp_replace("first_line", _BYTE_ORDER_MARK, "")
    return (
        blocks_df.withColumns(window_cols)
        .withColumn("delimiter", _most_frequent_delimiter(first_line))
        .withColumn(
            "header",
            F.when(first_line != "", _split_line(first_line, F.col("delimiter"))),
        )
        .drop("text", "is_text", "line_ends", "first_line")
    )


def _most_frequent_delimiter(line: Column) -> Column:
    """Return the most frequent delimiter in ``line``, escaped for use in a regular expression."""
    escaped = [F.lit("\\" + delimiter) for delimiter in DELIMITERS]
    counts = F.array(*[F.regexp_count(line, delimiter) for delimiter in escaped])
    return F.element_at(
        F.array(*escaped), F.array_position(counts, F.array_max(counts)).cast("int")
    )


def _split_line(line: Column, delimiter: Column) -> Column:
    """Split a line into cells. Quotes open only at the start of a cell; an unclosed quote runs to end of line."""
    cell_pattern = F.format_string(f'%1$s((?:"{_QUOTED_TEXT}"?)?[^%1$s]*)', delimiter)
    quoted_cells = F.regexp_extract_all(
        F.concat(F.right(delimiter, F.lit(1)), line), cell_pattern
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, delimiter)
    )


def _unquote(cell: Column) -> Column:
    pattern = f'(?s)\\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
