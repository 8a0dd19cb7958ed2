"""Generate a small synthetic banking dataset with a high rate of edge cases.

Timestamps tie and fall exactly on thresholds, time slice boundaries and midnight. Most transactions are
rejected, one hot card accounts for a third of all rows, terminal attributes change frequently, and any value
may be null or duplicated.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import (
    march_datetime,
    march_date,
    build_sheet_xml,
    build_workbook,
    write_dataset,
)
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS

CARDS = [f"K{index}" for index in range(16)]
TERMINAL_IDS = [f"T{index}" for index in range(7)]
PASSPORTS = [f"P{index}" for index in range(14)]
CITIES = ["Арск", "АРСК", "Буй", "?", None]
EXPIRY_DATES = [
    None,
    march_date(9),
    march_date(10),
    march_date(13),
    date(2024, 4, 2),
    date(2024, 5, 2),
    date(2024, 5, 3),
]
TIME_DELTAS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, 1, 20, 20, 59.999999, 60, 300, 300, 400, 1200, 3600)
]

# Minimum and maximum timestamps, which source systems use as sentinels for a missing date.
SENTINEL_TIMESTAMPS = [datetime.min, datetime.max.replace(microsecond=0)]


def make_sentinel_attempts(id_prefix: str):
    return [
        (
            f"{id_prefix}-{card}-{timestamp.year}",
            timestamp,
            card,
            "PAYMENT",
            Decimal(5),
            "SUCCESS",
            "T1",
        )
        for timestamp in SENTINEL_TIMESTAMPS
        for card in CARDS[:2]
    ]


def feed_file_name(feed, day: date) -> str:
    return f"{feed.name}_{day:%d%m%Y}.{feed.extension}"


def write(folder, seed: int) -> str:
    generator = _BankDataGenerator(seed)
    staged_rows = {
        TRANSACTIONS: generator.staged_transactions(),
        TERMINALS: [
            (*row, march_date(day))
            for day in (7, 9, 10, 11, 12)
            for row in generator.snapshot()
        ],
        BLACKLIST: [
            (*row, march_date(day))
            for day in (9, 11, 12, 13)
            for row in generator.entries()
        ],
    }
    loaded_batches = {
        (feed, row[-1]) for feed, rows in staged_rows.items() for row in rows
    } - {(BLACKLIST, march_date(13))}
    load_log = sorted(
        (feed.name, day, feed_file_name(feed, day), march_datetime("06:00"), "DONE")
        for feed, day in loaded_batches
    )
    return write_dataset(
        folder,
        **{
            f"stg_{feed.name}": [(*row, feed_file_name(feed, row[-1])) for row in rows]
            for feed, rows in staged_rows.items()
        },
        **generator.dimensions_and_sources(),
        meta_load_files=[
            *load_log,
            (
                BLACKLIST.name,
                march_date(5),
                feed_file_name(BLACKLIST, march_date(5)),
                None,
                None,
            ),
        ],
        chargebacks=[
            (row[0], None) for row in generator.choices(staged_rows[TRANSACTIONS], k=12)
        ]
        + [("unknown",), (None,)],
        inbox_files=[
            (path, march_datetime("01:00"), content)
            for path, content in generator.inbox().items()
        ],
    )


class _BankDataGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.places = {terminal: self.place() for terminal in TERMINAL_IDS}

    def sometimes_null(self, *values):
        return tuple(None if self.random() < 0.03 else value for value in values)

    def place(self):
        return self.sometimes_null(
            self.choice(["POS", "ATM"]),
            self.choice(CITIES),
            self.choice(["д. 1", "д. 2", None]),
        )

    def attempts(self, num_bursts: int, days):
        for _ in range(num_bursts):
            card = (
                CARDS[0]
                if self.random() < 0.33
                else self.choice([*CARDS, " K1 ", "stranger", ""])
            )
            start_time = self.choice(
                [
                    "23:20",
                    "23:35",
                    "23:40",
                    "23:55",
                    "23:59:59.500000",
                    "00:00",
                    "01:50",
                    "02:30",
                    "12:00",
                ]
            )
            timestamp = march_datetime(start_time, self.choice(days)) + timedelta(
                minutes=self.choice([0, 0, self.randrange(1440)])
            )
            amount = Decimal(self.choice([900, 500, 10**16 - 1]))
            terminal = self.choice(TERMINAL_IDS)
            for remaining in reversed(range(self.randint(1, 8))):
                result = self.choice(
                    ["REJECT"] * 14 + ["PENDING"]
                    if remaining
                    else ["SUCCESS"] * 4 + ["REJECT"]
                )
                if self.random() < 0.2:
                    terminal = self.choice([*TERMINAL_IDS, "T0 "])
                operation_type = self.choice(["PAYMENT", "WITHDRAW", 'PAY "QR"; 1,2|3'])
                yield self.sometimes_null(
                    f"{self.randrange(30_000):05}",
                    timestamp,
                    card,
                    operation_type,
                    amount,
                    result,
                    terminal,
                )
                timestamp += self.choice(TIME_DELTAS)
                amount -= self.choice([Decimal("0.01"), 1, 1, 100, 100, 100, 0])

    def staged_transactions(self):
        rows = []
        for row in self.attempts(350, (8, 9, 10, 11, 12)):
            day = row[1].day if row[1] else 9
            for _ in range(self.choice([1] * 9 + [3])):
                rows.append(
                    (
                        *row,
                        march_date(
                            max(9, min(13, day + self.choice([0] * 9 + [-1, 1, 2])))
                        ),
                    )
                )
        self.shuffle(rows)
        return rows + [
            (*row, march_date(11)) for row in make_sentinel_attempts("staged")
        ]

    def snapshot(self):
        for terminal in TERMINAL_IDS:
            if self.random() < 0.25:
                self.places[terminal] = self.place()
            yield from [(terminal, *self.places[terminal])] * self.choice(
                [0, 1, 1, 1, 1, 2]
            )
        yield (self.choice(TERMINAL_IDS), *self.place())
        yield (None, "POS", "Буй", None)

    def entries(self):
        random_entries = [
            (self.choice([*PASSPORTS, "P1 "]), march_date(self.randint(8, 14)))
            for _ in range(2)
        ]
        return [
            *random_entries,
            ("P0", march_date(9)),
            ("P0", march_date(11)),
            (None, march_date(9)),
            ("P2", None),
        ]

    def dimensions_and_sources(self):
        row_factories = {
            "cards": lambda index: (
                f"K{index}",
                f"A{self.randrange(15) if index else 0}",
            ),
            "accounts": lambda index: (
                f"A{index}",
                self.choice(EXPIRY_DATES),
                f"C{self.randrange(15) if index else 0}",
            ),
            "clients": lambda index: (
                f"C{index}",
                *self.sometimes_null(
                    f"Фамилия{index % 3}",
                    "Имя",
                    self.choice(["Отчество", "", None]),
                    date(1980, 1, 1),
                ),
                self.choice([*PASSPORTS, "", None]),
                self.choice(EXPIRY_DATES),
                self.choice([*"1234567", "P1", "", None]),
            ),
        }
        tables = {}
        for name, make_row in row_factories.items():
            dim_rows = [make_row(index) for index in range(14)]
            source_rows = [
                row if self.random() < 0.6 else make_row(index)
                for index, row in enumerate(dim_rows[:-1])
            ]
            source_rows += [
                make_row(14),
                make_row(3),
                source_rows[0],
                (*make_row(15)[:-1], "я" * 129),
                (None, *make_row(1)[1:]),
            ]
            tables[f"dim_{name}"] = [
                (
                    *row,
                    *self.sometimes_null(
                        march_datetime("06:00", 1), march_datetime("06:00", 2)
                    ),
                )
                for row in dim_rows
            ]
            tables[f"src_{name}"] = [self.sometimes_null(*row) for row in source_rows]
        return tables

    def text_file(self, day: int) -> bytes:
        header = [
            self.choice([name, f" {TRANSACTIONS.aliases.get(name, name).upper()}"])
            for name in TRANSACTIONS.columns
        ]
        lines = [
            header,
            *self.attempts(20, (day - 3, day - 1, day, day)),
            *make_sentinel_attempts(str(day)),
        ]
        # Deliberately malformed records: one per quarantine reason, plus some that only need cleaning.
        lines += [
            (f"x{day}", "2024-02-30 10:00:00", *"abcde"),
            (" ", None, *"abcde"),
            ("y" * 129, None, *"abcde"),
        ]
        lines += [
            (f"\t{day}{amount}", None, "K1", "a", amount, " ok", "T1")
            for amount in ("1e16", "1,005", "1 000")
        ]
        column_order = self.sample(range(7), 7)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=self.choice(";,\t|"),
            lineterminator=self.choice(["\n", "\r\n"]),
        )
        writer.writerows(
            [
                *([line[index] for index in column_order] for line in lines),
                [],
                ["short"],
                "surplus!",
            ]
        )
        return buffer.getvalue().encode(self.choice(["utf-8", "utf-8-sig"]))

    def inbox(self):
        files = {}
        for office in ("north", "_south"):
            for day in (8, 13, 14, 15, 16):
                files[f"{office}/{feed_file_name(TRANSACTIONS, march_date(day))}"] = (
                    self.text_file(day)
                )
            for day in (6, 8, 12, 13, 14, 15, 16):
                rows = (
                    []
                    if day == 14
                    else [*self.snapshot(), ("T9", "POS", "я" * 129, None)]
                )
                sheet_xml = build_sheet_xml(
                    ["ID", "type", " City", "terminal_address"], *rows
                )
                files[f"{office}/{feed_file_name(TERMINALS, march_date(day))}"] = (
                    build_workbook(sheet_xml)
                )
            for day in (13, 15):
                rows = [
                    (passport, entry_date and str(entry_date))
                    for passport, entry_date in self.entries()
                ]
                sheet_xml = build_sheet_xml(
                    ["passport", "date"],
                    *rows,
                    (self.choice(PASSPORTS), 45361.9),
                    ("P3", "soon"),
                )
                files[f"{office}/{feed_file_name(BLACKLIST, march_date(day))}"] = (
                    build_workbook(sheet_xml)
                )
        files[f"_south/{feed_file_name(TRANSACTIONS, march_date(16))}"] = b""
        files[f"_south/{feed_file_name(TERMINALS, march_date(16))}"] = build_workbook(
            build_sheet_xml(["id", "type"])
        )
        files["north/transactions_31022024.txt"] = files[
            "north/old/transactions_14032024.txt"
        ] = self.text_file(14)
        return files
