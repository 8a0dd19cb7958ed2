"""Schemas for the three file feeds and the three operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Maximum length of each warehouse string column, in code points.
MAX_LENGTHS = {
    "trans_id": 128,
    "card_num": 64,
    "oper_type": 64,
    "oper_result": 32,
    "terminal": 64,
    "terminal_id": 64,
    "terminal_type": 64,
    "terminal_city": 128,
    "terminal_address": 256,
    "account_num": 128,
    "client": 128,
    "client_id": 128,
    "last_name": 128,
    "first_name": 128,
    "patronymic": 128,
    "passport_num": 32,
    "phone": 64,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily file feed, delivered as ``<name>_DDMMYYYY.<extension>``.

    Every column is required. A column's alias is used only when the header does not contain its
    canonical name.
    """

    name: str
    extension: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    aliases: Mapping[str, str]

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


TRANSACTIONS = Feed(
    name="transactions",
    extension="txt",
    columns={
        "trans_id": "string",
        "trans_date": "timestamp_ntz",
        "card_num": "string",
        "oper_type": "string",
        "amt": "decimal(18,2)",
        "oper_result": "string",
        "terminal": "string",
    },
    key=("trans_id",),
    aliases={
        "trans_id": "transaction_id",
        "trans_date": "transaction_date",
        "amt": "amount",
        "terminal": "terminal_id",
    },
)
TERMINALS = Feed(
    name="terminals",
    extension="xlsx",
    columns={
        "terminal_id": "string",
        "terminal_type": "string",
        "terminal_city": "string",
        "terminal_address": "string",
    },
    key=("terminal_id",),
    aliases={
        "terminal_id": "id",
        "terminal_type": "type",
        "terminal_city": "city",
        "terminal_address": "address",
    },
)
BLACKLIST = Feed(
    name="passport_blacklist",
    extension="xlsx",
    columns={"passport_num": "string", "entry_dt": "date"},
    key=("passport_num", "entry_dt"),
    aliases={"passport_num": "passport", "entry_dt": "date"},
)
FEEDS = (BLACKLIST, TERMINALS, TRANSACTIONS)


@dataclass(frozen=True, eq=False)
class Dimension:
    """An operational table replicated to the warehouse. Its first column is the primary key."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def tracked(self) -> list[str]:
        return list(self.columns)[1:]


CARDS = Dimension(
    "cards", {"card_num": "string", "account_num": "string"}, required=("account_num",)
)
ACCOUNTS = Dimension(
    "accounts", {"account_num": "string", "valid_to": "date", "client": "string"}
)
CLIENTS = Dimension(
    "clients",
    {
        "client_id": "string",
        "last_name": "string",
        "first_name": "string",
        "patronymic": "string",
        "date_of_birth": "date",
        "passport_num": "string",
        "passport_valid_to": "date",
        "phone": "string",
    },
)
DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)

# Maps source column names to warehouse column names where they differ.
SOURCE_RENAMES = {"account": "account_num"}
