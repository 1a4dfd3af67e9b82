"""Small raw tables with edge-case rows. All names, numbers and corrupt files are synthetic test data."""

from __future__ import annotations

import io
import json
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardlake.plans import cards, transactions, users

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
_ROW = ("src_row", pa.int64())
_DAY = ("ingest_date", pa.date32())


def _to_arrow_fields(fields) -> list[tuple]:
    return [(field.name, _ARROW_TYPES[field.type]) for field in fields]


_FILE_TABLE_FIELDS = [
    ("file_id", pa.int64()),
    ("path", pa.string()),
    _DAY,
    ("content", pa.string()),
]
SCHEMAS = {
    "raw_transactions": pa.schema([_ROW, *_to_arrow_fields(transactions.FIELDS), _DAY]),
    "raw_cards": pa.schema([_ROW, *_to_arrow_fields(cards.FIELDS)]),
    "card_updates": pa.schema([_ROW, *_to_arrow_fields(cards.FIELDS), _DAY]),
    "raw_users": pa.schema([_ROW, *_to_arrow_fields(users.FIELDS)]),
    "raw_users_next": pa.schema([_ROW, *_to_arrow_fields(users.FIELDS)]),
    "card_files": pa.schema(_FILE_TABLE_FIELDS),
    "user_files": pa.schema(_FILE_TABLE_FIELDS),
    "source_archives": pa.schema(
        [
            ("archive_id", pa.int64()),
            ("path", pa.string()),
            _DAY,
            ("content", pa.binary()),
        ]
    ),
}

BATCH_DATES = [
    date(2025, 4, 9),
    date(2025, 6, 30),
    date(2025, 7, 2),
    date(2025, 8, 31),
    date(2025, 9, 3),
    date(2025, 10, 15),
]
# Timestamps near midnight, month end, year end, both DST transitions, and the date range boundaries.
HOTSPOT_TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 50),
    datetime(2025, 4, 30, 23, 40),
    datetime(2025, 5, 30, 23, 50),
    datetime(2025, 7, 1, 23, 45),
    datetime(2025, 9, 2, 12, 0),
    datetime(2025, 11, 2, 1, 30),
    datetime(2024, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 50),
    datetime(1000, 1, 1, 0, 0),
    datetime(9999, 12, 30, 23, 0),
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "n/a",
    "$0.00",
    "0.004",
    "0.005",
    "-0.005",
    "($5.00)",
    "1,99 €",
    "$1,204.50",
    "1-2",
    ".",
    "-",
]
EDGE_CASE_AMOUNTS += [
    "5.",
    ".5",
    "1.2.3",
    "＄１２.５０",
    "$9999999999999999.99",
    "$9999999999999999.995",
    "9" * 50,
    "1e3",
    "\t7 ",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "noon",
    "24:00",
    "1:30 PM",
    "13:05 pm",
    "7:5",
    "\t6:21:59",
    "123:45",
    "0930",
    "23:60",
    " 8:15",
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "3/27",
    "13/2025",
    "0/2020",
    "2019-03",
    "03-2019",
    "11/99",
    "1/202",
    "1/20255",
    " 04 / 2028 ",
]
EDGE_CASE_MONTHS += ["never", "7", "01/15/2000", "5/0019", "12/1999", "06/2025\n"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Ada",
    "\tAda Lin",
    "Ada Lin\n",
    " ada   LIN ",
    "Åda Lin",
    "Ada 𝒜 Lin",
    'O\'Neil "Jo"',
    "a",
    "ab",
]
BOOLEAN_STRINGS = [
    "YES",
    "no",
    " y ",
    "N",
    "1",
    "0",
    "True",
    "FALSE",
    "t",
    "f",
    "",
    None,
    "yes\t",
    "maybe",
]


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def user(self) -> int | None:
        return self.mostly(
            self.one(7, self.random.randrange(70), self.random.randrange(70)),
            [None, -1, 2**63 - 1],
            0.05,
        )

    def transaction(self) -> dict:
        rng = self.random
        timestamp = rng.choice(HOTSPOT_TIMESTAMPS) + timedelta(
            minutes=self.one(0, rng.randrange(40), rng.randrange(1500))
        )
        user_no = self.user()
        return {
            "user_no": user_no,
            "card_index": self.mostly(
                0 if user_no == 7 else rng.randrange(3), [None, None, 9], 0.06
            ),
            "txn_year": self.mostly(
                timestamp.year, [None, 25, 999, 10000, 2**40], 0.02
            ),
            "txn_month": self.mostly(timestamp.month, [None, 0, 13, 2], 0.02),
            "txn_day": self.mostly(timestamp.day, [None, 0, 31, 123, -1], 0.02),
            "txn_time": self.mostly(f"{timestamp:%H:%M}", EDGE_CASE_TIMES, 0.06),
            "amount": self.mostly(
                self.one("$12.50", " 12.5", "$-12.50", f"${rng.expovariate(0.02):.2f}"),
                EDGE_CASE_AMOUNTS,
                0.08,
            ),
            "use_chip": self.mostly(
                self.one("Chip Transaction", "Swipe Transaction", "Online Transaction"),
                [
                    None,
                    "",
                    "no chip",
                    "not_chip",
                    "chip_card",
                    "CARD NOT PRESENT",
                    "card\tnot present",
                    "mag/emv",
                    "échip",
                ],
            ),
            "merchant_name": self.mostly(
                self.one(1, 1, 10, 9, rng.randrange(30)), [None, -5], 0.05
            ),
            "merchant_city": self.mostly(
                self.one("Ösby", "öSBY ", "Lund"),
                [None, "", "unknown", "ONLINE", "Lund\t"],
                0.3,
            ),
            "merchant_state": self.mostly(
                self.one("QA", "qa", " QB"),
                [None, "", "unknown", "UNKNOWN", "Farland"],
                0.3,
            ),
            "zip": self.mostly(
                12345.0, [None, 0.5, -1234.9, 1.2e7, 1e20, float("nan"), float("inf")]
            ),
            "mcc": self.mostly(self.one(5411, 5411, 780), [None, 1]),
            "errors_": self.mostly(
                None,
                [
                    "",
                    "  ",
                    "Bad PIN",
                    " bad pin ,Bad PIN,, Glitch",
                    "none",
                    "NONE",
                    "\t",
                ],
                0.3,
            ),
            "is_fraud_": self.mostly("No", BOOLEAN_STRINGS, 0.3),
            "ingest_date": rng.choice(BATCH_DATES),
        }

    def transactions(self) -> list[dict]:
        rows = [self.transaction() for _ in range(2400)]
        rows += [
            {
                **row,
                "is_fraud_": self.one("No", "Yes"),
                "ingest_date": self.one(*BATCH_DATES),
            }
            for row in rows[:300]
        ]
        valid_row = {
            **rows[0],
            "user_no": 7,
            "card_index": 0,
            "txn_year": 2025,
            "txn_month": 6,
            "txn_day": 1,
            "txn_time": "09:00",
        }
        valid_row |= {"amount": "$3.00", "merchant_name": 1}
        # One batch without rejects, one without accepted rows, and one exactly at a reject rate of 5%.
        rows += [{**valid_row, "ingest_date": date(2025, 5, 7)} for _ in range(40)]
        rows += [
            {**valid_row, "amount": None, "ingest_date": date(2025, 5, 14)}
            for _ in range(3)
        ]
        rows += [
            {**valid_row, "user_no": 7 if i else None, "ingest_date": date(2025, 5, 21)}
            for i in range(20)
        ]
        rows += [
            {**valid_row, "txn_month": 7, "txn_time": time, "amount": "$-3"}
            for time in ("09:00", "09:01")
        ]
        ids = self.random.sample(range(-(2**17), 2**18), len(rows))
        rows = [{"src_row": src_row, **row} for src_row, row in zip(ids, rows)]
        rows += rows[100:160] + [rows[-70]] * 400
        self.random.shuffle(rows)
        return rows

    def card(self) -> dict:
        rng = self.random
        month = f"{rng.randrange(1, 13):02d}/{self.one(2019, 2025, 2025, 2030)}"
        card_number = f"0091{rng.randrange(10**12):012d}"
        return {
            "user_no": self.user(),
            "card_index": self.mostly(self.one(0, 0, 0, 1, 2), [None], 0.04),
            "card_brand": self.mostly(
                "Corvexa",
                [None, "", "  ", "ombrix  PAY ", "éCLAVO", "aB-cD", "a\tb", "1st bank"],
                0.4,
            ),
            "card_type": self.mostly(
                "Credit",
                [None, "", "Debit (Prepaid)", " premium", "charge", "\tdebit", "é"],
                0.4,
            ),
            "card_number": self.mostly(
                card_number,
                [None, "", "123", "1-2345", "pending", "0000 0000 0000 0018", "9" * 25],
                0.3,
            ),
            "expires": self.mostly(month, EDGE_CASE_MONTHS, 0.3),
            "cvv": self.mostly(
                "007", [None, "", "xx", "12", "1234", "12345", "٠٠٧"], 0.3
            ),
            "has_chip": self.one(*BOOLEAN_STRINGS),
            "cards_issued": self.mostly(
                "1", [None, "3 cards", "-1", "none", "2147483648", "1.5"]
            ),
            "credit_limit": self.mostly(
                self.one("$10", "$2500"), [*EDGE_CASE_AMOUNTS, "$-5"], 0.3
            ),
            "acct_open_date": self.mostly(
                self.one(month, "03/2019"), EDGE_CASE_MONTHS, 0.3
            ),
            "year_pin_last_changed": self.mostly("2020", [None, "c. 1999", "never"]),
            "card_on_dark_web": self.mostly("No", BOOLEAN_STRINGS, 0.3),
        }

    def person(self) -> dict:
        rng = self.random
        name = self.one(
            "Ada Lin",
            "Adda Lim",
            "da Lin",
            "Bo Öst",
            "Bo Ost",
            f"Kim {rng.randrange(10**6)}",
            "Maximiliana " * 9,
        )
        return {
            "person": self.mostly(name, EDGE_CASE_NAMES, 0.3),
            "current_age": self.mostly(
                rng.randrange(18, 90), [None, -1, 0, 120, 121, 2**31, -(2**31)]
            ),
            "retirement_age": self.mostly(
                "65", [None, "67 yrs", "65.0", "65-67", "-", "n/a", "2147483647"], 0.3
            ),
            "birth_year": self.mostly(1980, [None, 1981, 1982, 1983], 0.5),
            "birth_month": self.mostly(1, [None, 2, 3, 13], 0.5),
            "gender": self.one("Female", " w", "MAN ", "m", "x", "", None, "male\t"),
            "address": self.mostly(
                f"{rng.randrange(150)} Mill Road",
                [None, "", " ", "1  MILL road", "1 Mill\tRoad"],
            ),
            "city": self.one("Lund", " Ösby ", None),
            "state": self.one("QA", "qb ", "", None, "UNKNOWN"),
            "zipcode": self.mostly(
                "01234", [None, "", "n/a", "987", "01234-5678", "54321"], 0.3
            ),
            "latitude": self.mostly(
                "34.10", [None, "90", "-90.01", "1.2.3", "34.1 S", "9" * 400], 0.3
            ),
            "longitude": self.mostly(
                "-117.5", [None, "-180", "180.5", "-117.5 deg", "-"], 0.3
            ),
            "per_capita_income_zipcode": self.mostly(
                f"${rng.randrange(10000, 40000)}", EDGE_CASE_AMOUNTS
            ),
            "yearly_income_person": self.mostly(
                f"${rng.randrange(20000, 90000)}",
                [*EDGE_CASE_AMOUNTS, "$32", "$-32"],
                0.3,
            ),
            "total_debt": self.mostly(
                f"${rng.randrange(90000)}", [*EDGE_CASE_AMOUNTS, "$1"], 0.3
            ),
            "fico_score": self.mostly(
                rng.randrange(300, 851), [None, 299, 300, 850, 851, -50]
            ),
            "num_credit_cards": self.mostly(rng.randrange(4), [None, -1]),
        }

    def numbered(self, rows: list[dict]) -> list[dict]:
        return [
            {"src_row": src_row, **row}
            for src_row, row in zip(self.random.sample(range(10**4), len(rows)), rows)
        ]

    def cards_file(self) -> str:
        fields = list(cards.FIELDS)
        self.random.shuffle(fields)
        fields = fields[: self.one(13, 13, 13, 11)] + self.one(
            [], [], [None], [fields[0]]
        )
        convert_case = self.one(str, str.upper, str.lower)
        always_quote = self.random.random() < 0.2

        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if always_quote or any(c in text for c in ',"\r\n')
                else text
            )

        lines = [
            [
                convert_case(field.header) if field else "Branch, Note"
                for field in fields
            ]
        ]
        for _ in range(self.one(0, 1, 12, 30)):
            card = self.card()
            card["user_no"] = self.mostly(
                card["user_no"], [" 7 ", "+7", "7.0", "\t7", "x", "9" * 19, "-0"]
            )
            values = [
                card[field.name] if field else self.one('say "hi",\r\n\nbye', "\\", "")
                for field in fields
            ]
            lines.append(
                self.mostly(values, [values[:4], [*values, "surplus"], [], [" "]])
            )
        line_ending = self.one("\n", "\r\n")
        return (
            self.one("", "", "﻿", line_ending)
            + line_ending.join(",".join(map(format_csv_field, line)) for line in lines)
            + self.one("", line_ending, line_ending * 2)
        )

    def user_record(self) -> str:
        person = self.person()
        convert_case = self.one(str, str, str.upper, str.lower)
        record = {
            convert_case(f.header): person[f.name]
            for f in users.FEED_FIELDS
            if self.random.random() < 0.95
        }
        record |= self.one(
            {},
            {
                "Contact": {
                    "Email": "a@mail.example",
                    "Phone": {"Home": "000-1", "Mobile": None},
                },
                "Tags": ["a", None, "é"],
            },
            {"CONTACT": {"Phone": None, "Extra": {}}, "Tags": [], "Verified": True},
            {
                "Tags": "single",
                "user_id": "theirs",
                "Deep": {"A": {"B": {"C": 1}}},
                "Contact Email": "flat",
            },
        )
        text = json.dumps(record, ensure_ascii=self.one(True, False))
        for old, new in (
            ('"34.10"', self.one("34.10", "3.41e1")),
            ('"65"', self.one("65", "6.5E1", "65.0")),
            ('"54321"', "54321"),
        ):
            text = text.replace(old, new) if self.one(True, False) else text
        return text

    def users_file(self) -> str:
        records = [self.user_record() for _ in range(self.one(1, 3, 8))]
        fuzzed_records = [
            self.mostly(
                r,
                [
                    r[:-5],
                    "",
                    " \t",
                    "5",
                    "null",
                    '"text"',
                    "{}",
                    '{"Person": NaN}',
                    r + " x",
                ],
                0.25,
            )
            for r in records
        ]
        return self.one("", "", "﻿") + self.one(
            " \n[" + ",\n".join(records) + "]\n",
            "[" + ",".join([*records, "7", "null", "[1]", "{}"]) + "]",
            ("[" + ",".join(records))[:-9],
            records[0].replace('", "', '",\n  "'),
            "\n".join(records),
            "\r\n".join(fuzzed_records) + "\r\n",
            "\n".join(fuzzed_records),
            self.one("", " \r\n", "[]", "[ ] x"),
        )

    def archive(self) -> bytes:
        members = [
            (self.one("cards.csv", "Données/CARDS.CSV"), self.cards_file()),
            (self.one("a/b/users.json", "Users.Json"), self.users_file()),
        ]
        members = self.mostly(
            members,
            [
                members[:1],
                [],
                [*members, ("z/cards.csv", self.cards_file())],
                members * 2,
            ],
            0.4,
        )
        members += [("old_cards.csv", "x"), ("users.json/", ""), ("cardſ.csv", "x")]
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", self.one(zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
        ) as archive, warnings.catch_warnings():
            warnings.simplefilter("ignore")
            for name, text in members:
                archive.writestr(name, text)
        content = buffer.getvalue()
        return self.mostly(
            content, [b"", content[:-30], content[:70] + b"damage" + content[76:]], 0.2
        )

    def deliveries(self, id_column: str, content_factory, count: int) -> list[dict]:
        ids = self.random.sample(range(-5, 500), count)
        return [
            {
                id_column: i,
                "path": "drop/same name",
                "ingest_date": self.one(*BATCH_DATES[:3]),
                "content": content_factory(),
            }
            for i in ids
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _TestDataGenerator(seed)
    card_rows = [gen.card() for _ in range(220)]
    user_rows = [
        {"user_id": gen.mostly(i, [None, 7, 8], 0.1), **gen.person()}
        for i in range(-1, 160)
    ]
    next_user_rows = [
        gen.mostly(
            row,
            [
                {**row, **gen.person()},
                {**row, "city": "Lund  "},
                {**row, "user_id": 999},
            ],
            0.3,
        )
        for row in user_rows
    ]
    updates = [
        {
            **gen.one(gen.card(), gen.one(*card_rows)),
            "ingest_date": gen.one(*BATCH_DATES),
        }
        for _ in range(300)
    ]
    last_batch = {"path": "late", "ingest_date": BATCH_DATES[-1]}
    return {
        "raw_transactions": gen.transactions(),
        "raw_cards": gen.numbered(card_rows + card_rows[:20]),
        "card_updates": gen.numbered(updates),
        "raw_users": gen.numbered(user_rows + user_rows[:10]),
        "raw_users_next": gen.numbered(next_user_rows),
        "card_files": [
            *gen.deliveries("file_id", gen.cards_file, 40),
            {"file_id": 900, **last_batch, "content": ""},
        ],
        "user_files": [
            *gen.deliveries("file_id", gen.users_file, 50),
            {"file_id": 900, **last_batch, "content": ""},
        ],
        "source_archives": [
            *gen.deliveries("archive_id", gen.archive, 30),
            {"archive_id": 900, **last_batch, "content": b"?"},
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw tables as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
