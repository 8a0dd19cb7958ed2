"""Test the readers for text files, workbooks, inbox folders and operational tables. Malformed inputs are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest

from tests.helpers import (
    assert_same_rows,
    march_datetime,
    create_df,
    inbox,
    build_sheet_xml,
    build_workbook,
)
from tillwatch.operators.bags import union_all
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import BLACKLIST, CARDS, TERMINALS, TRANSACTIONS
from tillwatch.sources import operational, workbooks
from tillwatch.sources.database import Database
from tillwatch.sources.export import export_files
from tillwatch.sources.feeds import FeedFiles
from tillwatch.sources.files import BLOCK_BYTES, BLOCKS_PER_READ, split_into_blocks
from tillwatch.sources.inbox import classify_files, filter_new_files, read_inbox_folder
from tillwatch.warehouse.tables import FILE_LOAD_LOG

HEADER = ";".join(TRANSACTIONS.columns)
OVERFLOW_INDEX_ROW = '<row r="99999999999999999999"><c><v>1</v></c></row>'


def open_feed_files(spark, feed, *contents):
    files = {
        f"{office}/{feed.name}_10032024.{feed.extension}": content
        for office, content in enumerate(contents)
    }
    return FeedFiles.open(
        filter_new_files(
            inbox(spark, files), create_df(spark, [], FILE_LOAD_LOG.columns)
        ),
        [feed],
    )


def test_classifies_files_by_name(spark):
    expected = {
        "a/transactions_10032024.txt": "new",
        "a/terminals_29022024.xlsx": "loaded",
        "a/passport_blacklist_31022024.xlsx": "bad_date",
        "a/terminals_01010000.xlsx": "bad_date",
    }
    ignored_paths = [
        "transactions_10032024.txt",
        "a/b/transactions_10032024.txt",
        "a/Transactions_10032024.txt",
    ]
    ignored_paths += [
        "a/transactions_10032024.txt\n",
        "a/transactions_10032024.xlsx",
        "a/transactions_1003202٤.txt",
    ]
    expected |= dict.fromkeys(ignored_paths, "ignored")
    load_log_df = create_df(
        spark,
        [(source, None, "terminals_29022024.xlsx") for source in "xy"],
        FILE_LOAD_LOG.columns,
    )
    files_df = classify_files(inbox(spark, dict.fromkeys(expected, b"")), load_log_df)
    assert_same_rows(files_df.select("path", "state"), expected.items())


def test_parses_quoted_fields(spark):
    lines = [
        '"a;b";"say ""hi""";""',
        'in"side;"x"tail; "not;quoted"',
        '"open;to the ""end',
        "",
        ";;;;;;;",
        '"""";"\N{LINE SEPARATOR}"',
    ]
    raw_df = open_feed_files(
        spark, TRANSACTIONS, "\r\n".join([HEADER, *lines]).encode("utf-8-sig")
    ).raw_rows(TRANSACTIONS)
    expected = [
        (2, "a;b", 'say "hi"', None, False),
        (3, 'in"side', "xtail", ' "not', False),
        (4, 'open;to the "end', None, None, False),
        (6, None, None, None, True),
        (7, '"', "\N{LINE SEPARATOR}", None, False),
    ]
    assert_same_rows(
        raw_df.select(
            "row_no", "raw.trans_id", "raw.trans_date", "raw.card_num", "surplus_cells"
        ),
        expected,
    )


def test_header_prefers_first_canonical_column_name_over_alias(spark):
    content = b'amount|" AMT "|amt|trans_id|trans_date|card_num|oper_type|oper_result|terminal_id\n1|2,5|3|i|d|c|o|r|t'
    raw_df = open_feed_files(spark, TRANSACTIONS, content).raw_rows(TRANSACTIONS)
    assert_same_rows(raw_df.select("raw.*"), [("i", "d", "c", "o", "2,5", "r", "t")])


def test_non_default_timestamp_formats_must_be_configured(spark):
    lines = [
        HEADER,
        "1;10.03.2024 02:30",
        "2;2024-03-10 02:30:00",
        "3;31.02.2024 02:30",
        "4;10.03.2024 02:30 or so",
    ]
    feed_files = open_feed_files(spark, TRANSACTIONS, "\n".join(lines).encode())
    formats = ["MM/dd/yyyy", "dd.MM.yyyy HH:mm"]
    assert (
        feed_files.checked_rows(TRANSACTIONS).filter("reason = 'bad_date'").count() == 3
    )
    validated_df = feed_files.checked_rows(TRANSACTIONS, formats).select(
        "trans_date", "reason"
    )
    assert_same_rows(
        validated_df, [(march_datetime("02:30"), None), (None, "bad_date")] * 2
    )
    blacklist_files = open_feed_files(
        spark,
        BLACKLIST,
        build_workbook(build_sheet_xml(["passport", "date"], ["P", "03/10/2024"])),
    )
    assert blacklist_files.checked_rows(BLACKLIST, formats).first().entry_dt == date(
        2024, 3, 10
    )


def test_validates_text_file_encoding_and_header(spark):
    valid_content = HEADER.encode()
    feed_files = open_feed_files(
        spark,
        TRANSACTIONS,
        valid_content,
        b"",
        b"\n" + valid_content,
        HEADER.encode("utf-16"),
        valid_content + b"\n\xd0",
        b"amount,card_num,terminal",
    )
    statuses = [
        tuple(row)
        for row in feed_files.verdicts()
        .orderBy("path")
        .select("verdict", "missing")
        .collect()
    ]
    missing_columns_status = (
        "missing_columns",
        "trans_id,trans_date,oper_type,oper_result",
    )
    assert statuses == [
        ("ok", None),
        *[("unreadable", None)] * 4,
        missing_columns_status,
    ]


def test_long_files_and_fields_are_not_truncated(spark):
    line_count = BLOCK_BYTES // 2
    long_field = 'x"' * 50_000
    lines = [
        HEADER,
        *map(str, range(2, line_count)),
        '"' + long_field.replace('"', '""') + '"',
    ]
    raw_df = open_feed_files(spark, TRANSACTIONS, "\n".join(lines).encode()).raw_rows(
        TRANSACTIONS
    )
    expected = [
        *[(row_no, str(row_no)) for row_no in range(2, line_count)],
        (line_count, long_field),
    ]
    assert_same_rows(raw_df.select("row_no", "raw.trans_id"), expected)


def test_parses_workbook_cells(spark):
    shared_strings = (
        "<si><r><t>Ар</t></r><r><t>ск </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    sheet = build_sheet_xml(["id", "type", "city"]).replace(
        "</row>", '<c r="AB1" t="str"><v>address</v></c></row>'
    )
    sheet += '<row r="3"><c r="A3"><v>7.00001E6</v></c><c r="C3" t="s"><v>0</v></c><c r="AB3"><v>1.50</v></c></row>'
    sheet += (
        '<row><c s="1"/><c t="s"><v>1</v></c></row><row><c/><c t="b"><v>1</v></c></row>'
    )
    sheet += '<row r="9"><c r="F9"><v>5</v></c></row>'
    raw_df = open_feed_files(
        spark, TERMINALS, build_workbook(sheet, shared_strings)
    ).raw_rows(TERMINALS)
    expected = [
        (3, "7000010", None, "Арск ", "1.50"),
        (5, None, "1", None, None),
        (9, None, None, None, None),
    ]
    assert_same_rows(raw_df.select("row_no", "raw.*"), expected)


def test_long_workbooks_are_not_truncated(spark):
    row_numbers = range(2, workbooks.ROWS_PER_BLOCK + 10)
    content = build_workbook(
        build_sheet_xml(
            ["passport", "date"], *[(row_no, 45361) for row_no in row_numbers]
        )
    )
    validated_df = open_feed_files(spark, BLACKLIST, content).checked_rows(BLACKLIST)
    assert_same_rows(
        validated_df.select("row_no", *BLACKLIST.columns),
        [(row_no, str(row_no), date(2024, 3, 10)) for row_no in row_numbers],
    )


def test_serial_dates_use_each_workbooks_date_system(spark):
    sheet = build_sheet_xml(
        ["passport", "date"],
        [7, 0],
        [7, 43899.99],
        [7, 2_957_003],
        [7, 2_957_004],
        [7, "2024-03-10"],
    )
    epoch_1899_dates = [
        date(1899, 12, 30),
        date(2020, 3, 9),
        date(9995, 12, 30),
        date(9995, 12, 31),
        date(2024, 3, 10),
    ]
    epoch_1904_dates = [
        date(1904, 1, 1),
        date(2024, 3, 10),
        date.max,
        None,
        date(2024, 3, 10),
    ]
    dates_by_properties = {
        "": epoch_1899_dates,
        "<workbookPr/>": epoch_1899_dates,
        '<workbookPr date1904="0"/>': epoch_1899_dates,
        '<workbookPr date1904="false"/>': epoch_1899_dates,
        '<workbookPr date1904="1"/>': epoch_1904_dates,
        '<workbookPr date1904="true"/><extLst><ext><workbookPr xmlns="urn:extension"/></ext></extLst>': epoch_1904_dates,
    }
    feed_files = open_feed_files(
        spark,
        BLACKLIST,
        *[
            build_workbook(sheet, properties=properties)
            for properties in dates_by_properties
        ],
    )
    expected = [
        (str(office), row_no, "7", day, None if day else "bad_date")
        for office, dates in enumerate(dates_by_properties.values())
        for row_no, day in enumerate(dates, 2)
    ]
    validated_df = feed_files.checked_rows(BLACKLIST).selectExpr(
        "left(path, 1)", "row_no", *BLACKLIST.columns, "reason"
    )
    assert_same_rows(validated_df, expected)


def test_corrupt_workbooks_do_not_block_valid_files(spark):
    header = build_sheet_xml(["passport", "date"])
    corrupt_workbooks = [
        b"",
        build_workbook(header)[:-40],
        build_workbook(header + "<row>"),
        build_workbook(header + '<row><c t="s"><v>9</v></c></row>'),
    ]
    corrupt_workbooks.append(build_workbook(header + OVERFLOW_INDEX_ROW))
    feed_files = open_feed_files(
        spark,
        BLACKLIST,
        build_workbook(header),
        *corrupt_workbooks,
        build_workbook(build_sheet_xml([], ["passport", "date"])),
    )
    assert [row.verdict for row in feed_files.verdicts().orderBy("path").collect()] == [
        "ok",
        *["unreadable"] * 6,
    ]


def test_inbox_folder_includes_empty_and_nested_files(spark, tmp_path):
    files = {
        "офис 1/a.txt": b"text",
        "офис 1/50% empty.txt": b"",
        "b/old/c+d.txt": b"old",
        "top.txt": b"top",
    }
    folder = write_inbox_folder(tmp_path / "in box", files)
    assert (
        dict(read_inbox_folder(spark, folder).select("path", "content").collect())
        == files
    )
    flat_df = read_inbox_folder(spark, f"{folder}/", flat=True)
    assert {row.path for row in flat_df.collect()} == {
        f"in box/{path}" for path in files
    }


def write_inbox_folder(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_inbox_folder_with_hidden_directories_matches_inbox_table(spark, tmp_path):
    terminals_sheet = build_sheet_xml(list(TERMINALS.columns), ["T", "POS"])
    files = {
        "_hq/transactions_10032024.txt": f"{HEADER}\r\n1\r\n\r\n2".encode(),
        ".x/transactions_10032024.txt": b"",
        "_hq/terminals_10032024.xlsx": build_workbook(terminals_sheet),
        ".x/terminals_10032024.xlsx": build_workbook(
            terminals_sheet + OVERFLOW_INDEX_ROW
        ),
    }
    for inbox_df in (
        inbox(spark, files),
        read_inbox_folder(spark, write_inbox_folder(tmp_path, files)),
    ):
        new_files_df = filter_new_files(
            inbox_df, create_df(spark, [], FILE_LOAD_LOG.columns)
        )
        assert_same_rows(
            new_files_df.select("path", "size_bytes"),
            [(path, len(content)) for path, content in files.items()],
        )
        feed_files = FeedFiles.open(new_files_df).pinned()
        assert_same_rows(
            feed_files.verdicts().select("path", "verdict"),
            zip(files, ["ok", "unreadable"] * 2),
        )
        assert_same_rows(
            feed_files.raw_rows(TRANSACTIONS).select("row_no", "raw.trans_id"),
            [(2, "1"), (4, "2")],
        )


def test_large_file_is_split_into_blocks_and_reassembled(spark, tmp_path):
    bytes_per_read = BLOCK_BYTES * BLOCKS_PER_READ
    line_lengths = [
        BLOCK_BYTES - 1,
        0,
        0,
        BLOCK_BYTES - 3,
        *[999] * (bytes_per_read // 900),
        2 * bytes_per_read + 5,
        *[7] * 9000,
    ]
    files = {
        "a/large": b"\n".join(b"x" * length for length in line_lengths),
        "a/even": b"y" * (BLOCK_BYTES - 1) + b"\n",
    }
    blocks_df = split_into_blocks(
        read_inbox_folder(spark, write_inbox_folder(tmp_path / "in", files))
    )
    summary_exprs = ["path", "block", "length(content) AS size", "md5(content)"]
    block_summaries = blocks_df.selectExpr(*summary_exprs).collect()
    assert_same_rows(
        block_summaries,
        split_into_blocks(inbox(spark, files)).selectExpr(*summary_exprs),
    )
    assert sorted(row.size for row in block_summaries)[-2] <= BLOCK_BYTES + 1000
    export_files(blocks_df, str(tmp_path / "out"))
    assert all(
        (tmp_path / "out" / path).read_bytes() == content
        for path, content in files.items()
    )


def test_loaded_files_are_not_reopened(spark, tmp_path):
    loaded_file, new_file = (
        tmp_path / f"transactions_{day}032024.txt" for day in (10, 11)
    )
    loaded_file.write_text("old")
    new_file.write_text("new")
    inbox_df = read_inbox_folder(spark, str(tmp_path), flat=True)
    loaded_file.unlink()
    new_files_df = filter_new_files(
        inbox_df,
        create_df(spark, [(None, None, loaded_file.name)], FILE_LOAD_LOG.columns),
    )
    assert_same_rows(
        new_files_df.select("filename", "content"), [(new_file.name, b"new")]
    )


def test_export_skips_existing_files_and_rejects_path_traversal(spark, tmp_path):
    folder = tmp_path / "out 100%"
    assert export_files(inbox(spark, {"a/one.gz": b"first"}), str(folder)) == 1
    assert (
        export_files(inbox(spark, {"a/one.gz": b"second", "b/two": b""}), str(folder))
        == 1
    )
    with pytest.raises(Exception, match="inside the folder"):
        export_files(inbox(spark, {"../three": b"third"}), str(folder))
    exported_files = {
        file.name: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    assert exported_files == {"one.gz": b"first", "two": b""}


def test_conform_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="cards lacks the columns: account_num"):
        operational.conform_schema(create_df(spark, [], {"card_num": "string"}), CARDS)


def test_reads_sources_from_catalog_tables(spark, hostile_dir):
    for name in ("cards", "accounts", "clients"):
        spark.read.parquet(f"{hostile_dir}/src_{name}.parquet").createOrReplaceTempView(
            f"core_{name}"
        )
    sources = operational.read_source_tables(spark, "core_{name}")
    assert_same_rows(sources[CARDS], Dataset(spark, hostile_dir).source(CARDS))


def test_jdbc_read_returns_each_row_once_in_balanced_partitions(spark, hostile_dir):
    keys = [
        None,
        "",
        " 1",
        "o'clock",
        "back\\slash",
        "я",
        *[f"{number:04}" for number in range(200)] * 2,
    ]
    cards_df = create_df(
        spark, [(key, "A") for key in keys], {"card_num": "string", "account": "string"}
    )
    cards_df.createOrReplaceTempView("live_cards")
    for name in ("accounts", "clients"):
        spark.read.parquet(f"{hostile_dir}/src_{name}.parquet").limit(
            0
        ).createOrReplaceTempView(f"live_{name}")

    def fake_read_jdbc(url, table, predicates, properties):
        partitions[table] = [
            spark.sql(f"SELECT * FROM {table} WHERE {predicate}")
            for predicate in predicates
        ]
        return union_all(partitions[table])

    # Mock the JDBC source with Spark temp views. The password is a dummy value.
    mock_spark = Mock(**{"read.jdbc.side_effect": fake_read_jdbc})
    partitions = {}
    database = Database(
        mock_spark, "jdbc:made-up", {"password": "made-up"}, connections=4
    )
    assert_same_rows(
        operational.read_source_database(database, "live_{name}")[CARDS], cards_df
    )
    assert [
        round(partition.count(), -1)
        for partition in partitions["(SELECT * FROM live_cards) selected"]
    ] == [100] * 4
    assert "made-up" not in repr(database)
