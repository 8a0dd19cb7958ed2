"""End-to-end CLI tests using inbox directories on disk."""

import pytest

from tests import plain_inbox
from tests.helpers import assert_matches_sql, connect_duckdb
from tillwatch import cli
from tillwatch.plans.dimensions_sql import with_refreshed_dimensions
from tillwatch.plans.reports_sql import FRAUD_REPORT
from tillwatch.warehouse import Warehouse, tables


@pytest.fixture
def connection(hostile_dir):
    """Return a DuckDB connection to the edge-case dataset with empty staging, dimension and load log tables."""
    connection = connect_duckdb(hostile_dir)
    for table in (
        *tables.STAGING_TABLES.values(),
        *tables.DIMENSION_TABLES.values(),
        tables.FILE_LOAD_LOG,
    ):
        connection.execute(f"DELETE FROM {table.name}")
    return connection


@pytest.fixture
def inbox(connection, tmp_path):
    for path, content in connection.execute(
        "SELECT path, content FROM inbox_files"
    ).fetchall():
        (tmp_path / "inbox" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / path).write_bytes(content)
    return tmp_path / "inbox"


@pytest.fixture
def tillwatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command, *options):
        cli.main(
            [
                command,
                "--warehouse",
                f"{tmp_path}/bank's data",
                "--now",
                "2024-04-02T06:00",
                *map(str, options),
            ]
        )
        return Warehouse(spark, f"{tmp_path}/bank's data").rows(tables.REPORT)

    return run_cli


def test_run_repair_report_and_reset(tillwatch, hostile_dir, inbox, connection):
    original_paths = sorted(inbox.rglob("*"))
    late_files = sorted(inbox.glob("*/terminals_13032024.xlsx"))
    for file in late_files:
        file.rename(file.with_suffix(".part"))
    tillwatch(
        "run", "--source-files", f"{hostile_dir}/src_{{name}}.parquet", "--inbox", inbox
    )
    for file in late_files:
        file.with_suffix(".part").rename(file)
    tillwatch("repair", "--inbox", inbox)
    report = tillwatch("report", *[f"2024-03-{day:02}" for day in range(1, 20)])
    loaded_files = plain_inbox.load_accepted_files(connection)
    assert (
        assert_matches_sql(report, connection, with_refreshed_dimensions(FRAUD_REPORT))
        > 0
    )
    tillwatch("export", inbox.parent / "archive")
    assert len(list(inbox.parent.glob("archive/*/*.backup"))) == len(loaded_files)
    assert tillwatch("reset", "--yes").isEmpty()
    assert sorted(inbox.rglob("*")) == original_paths


def test_watch_and_warehouse_maintenance_commands(
    spark, tillwatch, hostile_dir, inbox, connection
):
    assert tillwatch("init").isEmpty()
    tillwatch("refresh", "--source-files", f"{hostile_dir}/src_{{name}}.parquet")
    watch_args = (
        "watch",
        "--inbox",
        inbox,
        "--checkpoint",
        inbox.parent / "checkpoint",
    )
    late_files = sorted(inbox.glob("*/transactions_15032024.txt"))
    for file in late_files:
        file.rename(file.with_suffix(".part"))
    tillwatch(*watch_args)
    for file in late_files:
        file.with_suffix(".part").rename(file)
    plain_inbox.load_accepted_files(connection)
    assert (
        assert_matches_sql(
            tillwatch(*watch_args), connection, with_refreshed_dimensions(FRAUD_REPORT)
        )
        > 0
    )

    cold_store_args = ("--cold-store", inbox.parent / "cold")
    tillwatch("compact", "--before", "2024-03-14", *cold_store_args)
    tillwatch("recover", "--inbox", inbox, *cold_store_args)
    report = tillwatch("withdraw", "transactions_15032024.txt", *cold_store_args)
    connection.execute("DELETE FROM stg_transactions WHERE file_dt = '2024-03-15'")
    assert (
        assert_matches_sql(report, connection, with_refreshed_dimensions(FRAUD_REPORT))
        > 0
    )
    tillwatch("deliver", "--to-folder", inbox.parent / "copy")
    delivered_df = spark.read.parquet(f"{inbox.parent}/copy/stg_transactions")
    assert {row.filename for row in delivered_df.collect()} == {
        "transactions_14032024.txt"
    }


def test_reset_requires_confirmation(tillwatch):
    with pytest.raises(SystemExit):
        tillwatch("reset")
