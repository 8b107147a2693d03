"""Generate a small test dataset with many edge cases.

Timestamps fall on fixed offsets, plus or minus a microsecond, to produce ties and hit window
boundaries exactly. Keys are heavily skewed. The malformed payloads are synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cardrisk.operators.rules import WEIGHTS
from cardrisk.schemas import TABLE_SCHEMAS, WIRE_NAMES
from tests.rows import START, make_arrow_table

CARDS = ["hot"] * 6 + ["a", "b", "c", "d", "A", " a", "é", "😀", "", None]
USERS = ["hot", "a", "u1", "u2", "u3", "u4", "", None]
AMOUNTS = [
    *[
        0.5,
        1.99,
        9.99,
        10.0,
        25.0,
        25.0,
        25.0,
        1000.0,
        2500.0,
        5000.0,
        9999.99,
        10000.0,
        50000.0,
    ],
    *[0.0, -5.0, 1e300, math.nan, math.inf, -math.inf, None],
]
CURRENCIES = ["USD"] * 6 + ["usd", "EUR", "US", " USD", "", None]
MERCHANTS = ["shop"] * 4 + ["Shop", "café", "café", 'a "b"\n\\c', "🍜", "", None]
COUNTRIES = ["US"] * 5 + ["us", "DE", "NG", "ng", "KP", " RU", "USA", "😀😀", "", None]
CODES = [*WEIGHTS, "custom", "", None]

SECONDS = [0, 1, 5, 10, 30, 59, 60, 60, 61, 120, 600, 660, 1_800, 3_600, 3_660]
DELAYS = [0] * 8 + [10, 60, 540, 600, 601, 7_200, -60, -600, -601, -90_000]
EDGE_CASE_TIMES = [
    None,
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 30, 5, UTC),
]

MALFORMED_PAYLOADS = [None, "", " ", "junk", "null", "7", '"text"', "{}", "[]"]
EDGE_CASE_JSON_VALUES = [
    None,
    7,
    True,
    {"nested": 1},
    "12.5",
    "",
    "2025-02-30T00:00:00Z",
    10**14,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def instant(self, day_offsets: list[int]) -> datetime:
        jitter_micros = self.pick([0, 0, 0, 0, 1, -1])
        return START + timedelta(
            self.pick(day_offsets), self.pick(SECONDS), jitter_micros
        )

    def some_id(self, prefix: str, cardinality: int) -> str:
        if self.random.random() < 0.1:
            return self.pick(["", "s1", "S1", "s2", "s3", "7"])
        return f"{prefix}{self.random.randrange(cardinality)}"

    def transaction(self, transaction_id: str, arrived_at: datetime) -> dict:
        event_time = arrived_at - timedelta(seconds=self.pick(DELAYS))
        return {
            "transaction_id": transaction_id,
            "card_id": self.pick(CARDS),
            "user_id": self.pick(USERS),
            "amount": self.pick(AMOUNTS),
            "currency": self.pick(CURRENCIES),
            "merchant": self.pick(MERCHANTS),
            "country": self.pick(COUNTRIES),
            "event_time": self.pick([event_time] * 25 + EDGE_CASE_TIMES),
            "arrived_at": arrived_at,
            "ingested_at": self.pick([arrived_at] * 20 + [None]),
            "batch_id": (arrived_at - START) // timedelta(seconds=5),
        }

    def alert(self, transactions: list[dict]) -> dict:
        row = self.pick(transactions)
        mismatches = [{"amount": 1.0}, {"user_id": None}, {"transaction_id": "x"}]
        overrides = self.pick([{}] * 8 + mismatches)
        detection_delay = timedelta(seconds=self.pick([0, 0, 1, 60, 600, 601, -1]))
        return {
            **row,
            **overrides,
            "reasons": self.random.choices(CODES, k=self.pick([0, 1, 1, 2, 3])),
            "score": self.pick(
                [0.3, 0.4, 0.5, 0.7, 0.7, 0.9, 1.6, -0.5, math.nan, math.inf]
            ),
            "detected_at": row["arrived_at"] + detection_delay,
        }

    def document(self) -> dict:
        row = self.transaction(self.some_id("m", 200), self.instant([0]))
        if event_time := row["event_time"]:
            naive_iso = event_time.replace(tzinfo=None).isoformat()
            variants = [
                event_time.isoformat(),
                naive_iso,
                f"{naive_iso}Z",
                f"{naive_iso}-05:30",
            ]
            row["event_time"] = self.pick([*variants, int(event_time.timestamp())])
        fields = {wire_name: row[name] for name, wire_name in WIRE_NAMES.items()}
        name = self.pick(list(fields))
        mutation_draw = self.random.random()
        if mutation_draw < 0.3:
            fields[name.upper()] = fields.pop(name)
        elif mutation_draw < 0.45:
            fields[name] = self.pick(EDGE_CASE_JSON_VALUES)
        return fields

    def text(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        malformed = [
            self.pick(MALFORMED_PAYLOADS),
            text[:-1],
            text + " x",
            text * 2,
            f"[{text}]",
        ]
        return self.pick([text] * 25 + malformed)

    def message(self, index: int) -> dict:
        text = self.text(self.document())
        value = text and self.pick(
            [text.encode()] * 30 + [b'{"transaction_id": "\xff"}']
        )
        return {
            "message_id": index * 37 % 10_007,
            "arrived_at": self.instant([0]),
            "msg_key": self.pick([b"key", b"\xff", None]),
            "msg_value": b"" if value == "" else value,
        }

    def submission(self, submission_id: int) -> dict:
        row = {"submission_id": submission_id, "received_at": self.instant([0])}
        return row | {"payload": self.text(self.document())}

    def replay_file(self, file_id: int) -> dict:
        items = [self.document() for _ in range(self.pick([0, 1, 4, 9]))]
        items += self.pick(
            [[], [], [3, None, [{}], '{"transaction_id": "in a string"}']]
        )
        return {
            "file_id": file_id,
            "file_name": f"{file_id}.json",
            "file_text": self.text(items),
        }

    def publication(self, publication_id: int) -> dict:
        row = {"publication_id": publication_id, "file_id": self.random.randrange(90)}
        return row | {"published_at": self.instant([0, 0, 2])}

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "route": self.pick(
                ["get_transaction", "list_transactions", "list_alerts", "other"]
            ),
            "transaction_id": self.pick([self.some_id("s", 700), "s1", None]),
            "card_id": self.pick([*CARDS, "unknown"]),
            "reason": self.pick(
                ["large_amount", "RAPID_TXN", " RAPID_TXN", "custom", "", None]
            ),
            "page_limit": self.pick([None, None, 1, 7, 500, 501, 0]),
            "page_skip": self.pick([None, None, 0, 3, 150, 590, -1, 2**31 - 1]),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 6
        self.random.shuffle(rows)
        return rows


def _settings_rows() -> list[dict]:
    columns = TABLE_SCHEMAS["rule_settings"].names
    versions = [
        (1, START + timedelta(seconds=1), None, None, None, None),
        (2, START + timedelta(seconds=61), 2500.0, 3, 7, "de,\tus ,,"),
        (4, START + timedelta(seconds=600), 25.0, 1, 0, ""),
        (3, START + timedelta(seconds=600), 1.0, 2, 3_600, "NG;KP"),
        (5, None, math.nan, 0, 86_400, " , "),
    ]
    return [dict(zip(columns, version)) for version in versions]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    day_offsets = [-22, -21, -15, -14, -8, -7, -1]
    stored_transactions = [
        generator.transaction(f"s{n}", generator.instant(day_offsets))
        for n in range(600)
    ]
    # Build two chains in the card-user graph: one connected to the hot card, the other isolated.
    for n, row in enumerate(stored_transactions[:40]):
        row |= {
            "card_id": f"link{(n + 1) // 2}" if n else "hot",
            "user_id": f"link{n // 2}",
        }
    stored_transactions[29]["user_id"] = None
    fraud_labels = [
        {
            "transaction_id": generator.some_id("s", 620),
            "is_fraud": generator.pick([True, False]),
            "labelled_at": START + timedelta(generator.pick([-9, -7, 2])),
        }
        for _ in range(500)
    ]
    raw_transactions = [
        generator.transaction(
            generator.some_id("r", 500), generator.instant([0, 0, 1, 3])
        )
        for _ in range(500)
    ]
    submissions = [generator.submission(n) for n in range(600)]
    return {
        "raw_transactions": generator.with_copies(raw_transactions),
        "topic_messages": [generator.message(n) for n in range(1_200)],
        "submissions": submissions,
        "replay_files": [generator.replay_file(n) for n in range(80)],
        "stored_transactions": stored_transactions,
        "stored_alerts": generator.with_copies(
            [generator.alert(stored_transactions[40:]) for _ in range(400)]
        ),
        "fraud_labels": generator.with_copies(fraud_labels),
        "read_requests": [generator.request(n) for n in range(200)],
        "rule_settings": _settings_rows(),
        "replay_publications": [generator.publication(n) for n in range(120)],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are left empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=97)
    return str(folder)
