"""Warehouse table definitions. Each table is partitioned at the granularity at which jobs overwrite it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillwatch.schemas import BLACKLIST, DIMENSIONS, FEEDS, TERMINALS, TRANSACTIONS

# Dummy partition column for tables without a natural partition key. Spark stages a partition
# overwrite and swaps it in on commit, whereas it truncates an unpartitioned table before
# writing, so a failed write would lose the data.
SINGLE_PARTITION_COLUMN = "slot"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: business ``columns``, additional ``technical`` columns and the ``partition`` column."""

    layer: str
    name: str
    columns: Mapping[str, str]
    technical: Mapping[str, str] = field(default_factory=dict)
    partition: str = SINGLE_PARTITION_COLUMN

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns in storage order, with the partition column last."""
        columns = {**self.columns, **self.technical}
        columns[self.partition] = columns.pop(self.partition, "int")
        return columns


_FILE_COLUMNS = {"file_dt": "date", "filename": "string"}
_SOURCE_ROW_COLUMNS = {"path": "string", "row_no": "bigint"}
_LOAD_COLUMNS = {"load_id": "string"}
_EVENT_DAY_COLUMNS = {"event_day": "date"}
_AUDIT_COLUMNS = {"create_dt": "timestamp_ntz", "update_dt": "timestamp_ntz"}
_REJECT_COLUMNS = {"reason": "string", "raw": "string"}

STAGING_TABLES = {
    feed: Table(
        "stg",
        f"stg_{feed.name}",
        {**feed.columns, **_FILE_COLUMNS},
        _SOURCE_ROW_COLUMNS,
        "filename",
    )
    for feed in FEEDS
}
DIMENSION_TABLES = {
    dimension: Table(
        "dwh", f"dim_{dimension.name}", {**dimension.columns, **_AUDIT_COLUMNS}
    )
    for dimension in DIMENSIONS
}
TERMINAL_HISTORY = Table(
    "dwh",
    "dim_terminals_hist",
    {
        **TERMINALS.columns,
        "effective_from": "timestamp_ntz",
        "effective_to": "timestamp_ntz",
        "deleted_flg": "int",
    },
)
TRANSACTION_FACT = Table(
    "dwh",
    "fact_transactions",
    TRANSACTIONS.columns,
    {"file_dt": "date", **_LOAD_COLUMNS, **_EVENT_DAY_COLUMNS},
    "event_day",
)
BLACKLIST_FACT = Table(
    "dwh",
    "fact_passport_blacklist",
    BLACKLIST.columns,
    {"first_file_dt": "date", **_LOAD_COLUMNS},
)
FILE_LOAD_LOG = Table(
    "meta",
    "meta_load_files",
    {
        "source_name": "string",
        **_FILE_COLUMNS,
        "processed_at": "timestamp_ntz",
        "status": "string",
    },
    {"rows_staged": "bigint"},
)
LAST_LOAD_DATES = Table(
    "meta", "meta_last_dates", {"source_name": "string", "last_dt": "date"}
)
REPORT = Table(
    "rep",
    "rep_fraud",
    {
        "event_dt": "timestamp_ntz",
        "passport": "string",
        "fio": "string",
        "phone": "string",
        "event_type": "string",
        "report_dt": "timestamp_ntz",
    },
    {"card_num": "string", **_EVENT_DAY_COLUMNS},
    "event_day",
)

# The twelve business tables, in the order that a reset truncates them.
CORE_TABLES = (
    REPORT,
    TRANSACTION_FACT,
    BLACKLIST_FACT,
    TERMINAL_HISTORY,
    *DIMENSION_TABLES.values(),
    *STAGING_TABLES.values(),
    FILE_LOAD_LOG,
    LAST_LOAD_DATES,
)

# Dates of merged terminal snapshots, tracked separately because a snapshot with no changes adds no history rows.
MERGED_SNAPSHOTS = Table(
    "audit", "merged_snapshots", {"file_dt": "date", **_LOAD_COLUMNS}
)
REJECTED_FILES = Table(
    "audit",
    "refused_files",
    {"path": "string", "filename": "string", "reason": "string", "missing": "string"},
    _LOAD_COLUMNS,
    "load_id",
)
FEED_REJECTS = Table(
    "audit",
    "feed_rejects",
    {**_SOURCE_ROW_COLUMNS, "source_name": "string", **_REJECT_COLUMNS},
    _FILE_COLUMNS,
    "filename",
)
MERGE_REJECTS = Table(
    "audit",
    "merge_rejects",
    {**_REJECT_COLUMNS, "origin": "string"},
    partition="origin",
)
ARCHIVED_FILES = Table(
    "audit",
    "archived_files",
    {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "block": "bigint",
        "content": "binary",
    },
    _LOAD_COLUMNS,
    "load_id",
)
AUDIT_TABLES = (
    MERGED_SNAPSHOTS,
    REJECTED_FILES,
    FEED_REJECTS,
    MERGE_REJECTS,
    ARCHIVED_FILES,
)
ALL_TABLES = (*CORE_TABLES, *AUDIT_TABLES)

# Index of the fact table's ids, bucketed so that a load can check for existing ids without shuffling the index.
TRANSACTION_IDS = Table("dwh", "fact_transaction_ids", {"trans_id": "string"})

# Holds an empty marker partition for each unfinished step that writes to multiple tables.
PENDING_STEPS = Table(
    "dwh", "open_steps", {"note": "string", "step": "string"}, partition="step"
)

LANDING_TABLES = {
    dimension: Table("landing", f"src_{dimension.name}", dimension.columns)
    for dimension in DIMENSIONS
}

CURRENT_TERMINALS_VIEW = "v_term_current"
