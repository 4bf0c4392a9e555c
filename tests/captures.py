"""Builders for small test captures. All users, passwords and malformed strings are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Two minutes before midnight, so that short captures cross minute, hour and day boundaries.
START = datetime(2025, 3, 8, 23, 58, tzinfo=UTC)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_USER_ARROW_TYPES = dict(
    name=_TEXT, age=pa.int32(), email=_TEXT, password=_TEXT, city=_TEXT, sent_at=_TIME
)
TABLE_COLUMNS = {
    "shard_files": dict(
        file_id=_ID,
        folder=_TEXT,
        file_name=_TEXT,
        modified_at=_TIME,
        readable=pa.bool_(),
    ),
    "shard_lines": dict(file_id=_ID, line_no=_ID, line=_TEXT),
    "gateway_requests": dict(
        request_id=_ID,
        worker_id=_ID,
        arrived_at=_TIME,
        finished_at=_TIME,
        content_length=_ID,
        body=_TEXT,
        broker_ok=pa.bool_(),
    ),
    "user_messages": dict(
        partition_id=_ID, msg_offset=_ID, appended_at=_TIME, value=pa.binary()
    ),
    "consumer_offsets": dict(
        batch_id=_ID,
        partition_id=_ID,
        next_offset=_ID,
        started_at=_TIME,
        committed_at=_TIME,
    ),
    "stored_users": dict(
        doc_id=_ID, **_USER_ARROW_TYPES, created_at=_TIME, batch_id=_ID
    ),
    "ingest_notices": dict(
        notice_id=_ID,
        arrived_at=_TIME,
        record_count=_ID,
        samples=pa.list_(pa.struct(_USER_ARROW_TYPES)),
    ),
    "metric_messages": dict(batch_id=_ID, arrived_at=_TIME, value=pa.binary()),
    "dashboard_visits": dict(visit_id=_ID, opened_at=_TIME, closed_at=_TIME),
}

_EDGE_CASE_TEXTS = [
    None,
    "",
    " Nice",
    "LYON",
    "Évry",
    "霞 🦊",
    'a "b"\\',
    "User_1\n",
    "\x1f\t",
    "{}",
]
_EDGE_CASE_FIELDS = {
    "name": [*_EDGE_CASE_TEXTS, 7, True],
    "age": [None, "41", 41.0, 41.5, True, [41], 2**31, -1, 0, 100],
    "email": [*_EDGE_CASE_TEXTS, 7],
    "password": [*_EDGE_CASE_TEXTS, 1234],
    "city": [*_EDGE_CASE_TEXTS, False, {"b": 1, "a": [2]}],
    "City": ["Paris"],
    "ref.code": [None, 1.5, {"sent_at": "nested"}],
    "sent_at": [
        None,
        "soon",
        "2025-03-08",
        "2025-02-30 00:00:00",
        "2025-03-09T00:58:00+01:00",
        "2025-03-08T23:59:00.250Z",
        "2025-03-09 02:30:00",
        "1741478280",
        1741478280,
        1741478280.5,
    ],
}
_NOT_OBJECTS = [
    "",
    " \t",
    "{",
    '{"a":',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    "{'a':1}",
    "7",
    '"x"',
]
_NOT_OBJECTS += ["null", "true", '[{"age":1}]', "name,age", "1 2"]
_NOT_ARRAYS = [None, "", "[", "[1] ok", "[1][2]", '{"users":[1]}', "null", "name=x"]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_user(user_id: int, **overrides) -> dict:
    """Build a valid user record, with `overrides` replacing or adding fields."""
    return {
        "name": f"User_{user_id}",
        "age": 18 + user_id % 82,
        "email": f"User_{user_id}@example.com",
        "password": f"00000000-0000-4000-8000-{user_id:012x}",
        "city": ("Paris", "Nice", "Toulon", "Lyon")[user_id % 4],
        **overrides,
    }


def format_wire_time(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")


def add_rows(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append `rows` to a table as a new Parquet file, simulating new streaming input."""
    columns = TABLE_COLUMNS[table]
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_capture(folder: Path, **tables: list[tuple]) -> str:
    """Write all capture tables and return the folder path. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        add_rows(folder, table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled tables with dirty records, ties, boundary values and one hot key each."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        tables = {name: getattr(self, name)() for name in TABLE_COLUMNS}
        return {name: self.sample(rows, len(rows)) for name, rows in tables.items()}

    def hot(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def moment(self) -> datetime:
        burst_start = (
            0,
            10,
            20,
            35,
            100,
            120,
            165,
            230,
            300,
            20_000,
            90_000,
            5_000_000,
        )[self.hot(12)]
        return at(
            burst_start
            + self.choice([0, 0, 0, 1e-6, -1e-6, 0.25, 2, self.uniform(0, 3)])
        )

    def offset(self, index: int) -> int:
        return 2**32 - 10 + index + index // 7 + index // 40 * 100_000

    def record(self) -> dict:
        user_id = self.hot(300)
        record = make_user(
            user_id, sent_at=format_wire_time(self.moment() if user_id else START)
        )
        while self.random() < 0.3:
            field = self.choice(list(_EDGE_CASE_FIELDS))
            record[field] = self.choice(_EDGE_CASE_FIELDS[field])
        if self.random() < 0.2:
            record = dict(
                self.sample(list(record.items()), self.randrange(len(record)))
            )
        return record

    def text(self) -> str:
        if self.random() < 0.08:
            return self.choice(_NOT_OBJECTS)
        padding = self.choice(["", "", "", " ", "\t"])
        return (
            padding
            + json.dumps(self.record(), ensure_ascii=self.random() < 0.5)
            + padding
        )

    def document(self) -> dict:
        user_id = self.hot(200)
        document = make_user(user_id, sent_at=self.moment() if user_id else START)
        while self.random() < 0.3:
            field = self.choice(list(document))
            edge_cases = {
                "age": [None, -1, 17, 100, -(2**31), 2**31 - 1],
                "sent_at": [None],
            }
            document[field] = self.choice(edge_cases.get(field, _EDGE_CASE_TEXTS))
        return dict.fromkeys(document) if self.random() < 0.03 else document

    def shard_files(self) -> list[tuple]:
        names = [
            "part-1",
            "part-10",
            "part-2",
            "part-é",
            "Part-3",
            ".part-1.crc",
            "_success",
        ]
        files = [
            ("a", "part-0"),
            ("a", "_SUCCESS"),
            ("a", "_SUCCESS"),
            ("b", "_SUCCESS"),
        ]
        files += [
            (("a", "b", "a/tmp", "A")[self.hot(4)], self.choice(names))
            for _ in range(40)
        ]
        return [
            (file_id, folder, name, self.moment(), file_id % 5 != 3)
            for file_id, (folder, name) in enumerate(files)
        ]

    def shard_lines(self) -> list[tuple]:
        line_counts = {file_id: self.choice([0, 1, 5, 40]) for file_id in range(50)} | {
            0: 1200
        }
        return [
            (file_id, 1 + index * 211, self.text())
            for file_id, line_count in line_counts.items()
            for index in range(line_count)
        ]

    def gateway_requests(self) -> list[tuple]:
        def make_element():
            edge_cases = [None, 7, 1.5, "x", '{"age":3}', True, [self.record()], {}]
            return self.choice(edge_cases) if self.random() < 0.1 else self.record()

        bodies = [
            json.dumps([make_element() for _ in range(self.randint(1, 6))])
            for _ in range(80)
        ]
        bodies += [*_NOT_ARRAYS, "[]", " [ ]\n", "\t[1]\r\n"]
        rows = []
        for request_id in range(400):
            arrived_at = self.moment()
            duration = self.choice([None, 0, -1, 0.25, 2, 10, self.uniform(0, 1)])
            rows.append(
                (
                    request_id,
                    self.hot(30),
                    arrived_at,
                    (
                        None
                        if duration is None
                        else arrived_at + timedelta(seconds=duration)
                    ),
                    self.choice([None, 52_428_800, 52_428_801, *[100] * 9]),
                    bodies[self.hot(len(bodies))],
                    self.choice([None, False, *[True] * 6]),
                )
            )
        return rows

    def user_messages(self) -> list[tuple]:
        def make_payload():
            edge_cases = [None, b"\x1f\x8b", b'{"name":"\xff"}']
            return (
                self.choice(edge_cases)
                if self.random() < 0.02
                else self.text().encode()
            )

        return [
            (partition, self.offset(index), self.moment(), make_payload())
            for partition, message_count in enumerate([301, 200, 100, 100, 60, 1])
            for index in range(message_count)
        ]

    def consumer_offsets(self) -> list[tuple]:
        return [
            (
                batch_id,
                partition,
                self.offset(batch_id // 2 * 45),
                self.moment(),
                None if batch_id >= 8 or partition == 2 else self.moment(),
            )
            for batch_id in range(10)
            for partition in (0, 1, 2, 4, 9)
            if self.random() < 0.8
        ]

    def stored_users(self) -> list[tuple]:
        return [
            (doc_id, *self.document().values(), self.moment(), self.hot(60))
            for doc_id in range(600)
        ]

    def ingest_notices(self) -> list[tuple]:
        def make_samples():
            return self.choice(
                [[], [None], [self.document()], [self.document(), self.document()]]
            )

        return [
            (
                notice_id,
                self.moment(),
                self.choice([0, 1, 500, 500, 5000]),
                make_samples(),
            )
            for notice_id in range(500)
        ]

    def metric_messages(self) -> list[tuple]:
        def make_payload():
            if self.random() < 0.1:
                return self.choice(
                    [None, b"", b"{", b"[]", b'{"count":"7"}', b'{"count":7.0}']
                )
            count = self.choice([0, -5, 3, 70, 500, 500, 2500, 25_000])
            latency = self.choice([1, -0.5, 700.0, *[self.lognormvariate(0, 1)] * 6])
            report = {"count": count, "avg_latency": latency, "throughput": count / 2}
            report |= {"min_latency": latency - 1, "max_latency": latency + 1}
            if self.random() < 0.2:
                report[self.choice(list(report))] = self.choice(
                    [None, "1.5", True, 2**63]
                )
            return json.dumps(report).encode()

        payloads = {(self.hot(400), self.moment()): make_payload() for _ in range(350)}
        return [
            (*key, payload)
            for key, payload in payloads.items()
            for _ in range(self.choice([1, 1, 3]))
        ]

    def dashboard_visits(self) -> list[tuple]:
        return [
            (visit_id, self.moment(), self.choice([None, self.moment(), self.moment()]))
            for visit_id in range(120)
        ]
