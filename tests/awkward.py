"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed ids and payloads. Values are sampled
from short lists, so ties, duplicates and near matches are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowfence.sources.assignments import TOLERATED_ERROR
from rowfence.sources.dataset import (
    ADMIN_READER,
    DIRECT_READER,
    GROUP_READER,
    READER,
    TABLE_SCHEMAS,
)

MAX_LONG = 2**63 - 1
IDS = [-3, 0, *range(1, 25), MAX_LONG]
EDGE_CASE_TEXT_IDS = [
    "007",
    " 8",
    "9\t",
    "+5",
    "-0",
    "7.0",
    "7E0",
    "",
    " ",
    "1,2",
    "٣",
    str(MAX_LONG + 1),
]
TEXT_IDS = [*map(str, IDS), *EDGE_CASE_TEXT_IDS, "legacy-4", None]
USERS = [
    READER,
    GROUP_READER,
    DIRECT_READER,
    ADMIN_READER,
    "ann",
    "Ann",
    "ann ",
    "\tann",
    "o'k",
]
USERS += [
    "",
    "É",
    "é",
    "😀",
    "￥",
    "a\\b",
    "${x}",
    "ops",
    *(f"user{n}" for n in range(12)),
]
GROUPS = [
    "admins",
    "ops",
    "Ops",
    'say "hi"',
    "a/b=c",
    "группа",
    *(f"team{n}" for n in range(6)),
]
IDENTITY_NAMES = [*USERS, *GROUPS, None]
LABELS = ["alpha", "Alpha", "beta ", "", "😀", "￥", "two\nlines", None]
PERMISSIONS = [
    ["USER"],
    ["ADMIN"],
    ["USER", "ADMIN"],
    ["ADMIN", "USER"],
    ["admin", None],
    [],
    None,
]
TABLES = [*(f"t{n}" for n in range(14)), "T0", "", None]
SKUS = ["SQL", "JOBS", "LATE", "FREE"]

# The third poll falls in the hour that daylight saving skips in North America.
POLL_TIMES = [
    datetime(2025, 2, 27, 12),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30, 0, 123456),
    datetime(2025, 3, 9, 3, 30, 0, 123456),
    datetime(2025, 3, 20),
]
MINUTE_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 5, 10, 30, 60, 90)]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
BASE_TIMESTAMPS = [
    *POLL_TIMES,
    datetime(2025, 1, 31, 23),
    datetime(2025, 3, 8),
    datetime(2025, 3, 31),
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "5",
    "{}",
    "<html>",
    '[{"workspace_id":1}]',
    '{"workspace_id":1} tail',
    '{"workspace_id":1}{"workspace_id":2}',
    '{"workspace_id":1},{"workspace_id":2}',
    '{"workspace_id":2,"workspace_name":"cut',
    '{"workspace_id":2,}',
    "{'workspace_id':3}",
    '{"workspace_id":03}',
    '{"workspace_id":3,"extra":NaN}',
    '{"workspace_id":"4"}',
    '{"workspace_id":""}',
    '{"workspace_id":4.0}',
    '{"workspace_id":4e0}',
    '{"workspace_id":true}',
    '{"workspace_id":9223372036854775808}',
    '{"workspace_id":5,"creation_time":"10"}',
    '{"Workspace_ID":5,"workspace_name":"no id"}',
    '{"workspace_id":"x","workspace_id":6,"workspace_name":"a","workspace_name":null}',
    '{"workspace_id":7,"workspace_name":12,"pricing_tier":true,"workspace_status":[1, {"a": 2.5}]}',
    ' {"workspace_id":8, "extra": {"workspace_name": "inner", "x": 1, "x": 2}, "": "\\""} ',
    '{"workspace\\u005fid":9,"workspace_name":"\\u00e9\\ud83d\\ude00\\\\"}',
]
COLUMN_LISTS = [
    None,
    [],
    ["workspace_id", "a"],
    ["a", "workspace_id"],
    ["workspace_name", "workspace_id", "a"],
    ["tenant_workspace_name", "workspace_name", "workspace_id", "a"],
    ["workspace_id", "Workspace_Name", None],
    ["Workspace_ID", None, "src_workspace", "src_workspace", "worKspace"],
    ["a", None],
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet; those missing from `tables` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLE_SCHEMAS}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def time(self) -> datetime:
        return (
            self.pick(BASE_TIMESTAMPS)
            + self.pick(MINUTE_OFFSETS)
            + self.pick(MICROSECOND_OFFSETS)
        )

    def workspace(self) -> int | None:
        return self.pick([7, self.pick(IDS), self.pick([*IDS, None, None])])

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def payload(self) -> str:
        record = {
            "workspace_id": self.workspace(),
            "workspace_name": self.pick(LABELS),
            "workspace_status": self.pick(["RUNNING", "running", None]),
            "pricing_tier": self.pick(["BASE", "PLUS"]),
            "creation_time": self.pick([1, -1, MAX_LONG, None]),
            "azure_workspace_info": self.pick([{"group": "é", "ids": [1, None]}, None]),
            "location": "east",
        }
        return json.dumps(dict(self.random.sample(sorted(record.items()), 6)))

    def workspace_listings(self) -> list[tuple]:
        payloads = [
            *EDGE_CASE_PAYLOADS,
            *EDGE_CASE_PAYLOADS,
            *(self.payload() for _ in range(90)),
        ]
        self.random.shuffle(payloads)
        return [
            (
                line_number,
                self.pick([*POLL_TIMES[1:], BASE_TIMESTAMPS[-1]]),
                self.pick(["aws", "azure", "Azure"]),
                payload,
            )
            for line_number, payload in enumerate(payloads)
        ]

    def entry(self) -> dict | None:
        principal = {
            "user_name": self.pick([self.pick(USERS), READER, None, None, None]),
            "service_principal_name": self.pick([self.pick(USERS), None, None]),
            "group_name": self.pick([*GROUPS, None, None]),
            "display_name": self.pick(LABELS[-3:]),
        }
        entry = {"permissions": self.pick(PERMISSIONS), "principal": principal}
        return self.pick([*[entry] * 12, entry | {"principal": None}, None])

    def assignment_responses(self) -> list[tuple]:
        failed_polls = self.random.sample(POLL_TIMES, 2)
        responses = [
            (self.pick(POLL_TIMES), self.pick([*[None] * 8, TOLERATED_ERROR]))
            for _ in range(120)
        ]
        responses += [
            (failed_polls[0], ""),
            (failed_polls[0], "Timed out."),
            (failed_polls[1], TOLERATED_ERROR + " "),
        ]
        return [
            (
                response_id,
                polled_at,
                self.pick([7, self.pick(IDS)]),
                self.pick(LABELS[-2:]),
                error,
                self.pick(
                    [None, [], *([self.entry() for _ in range(n)] for n in (2, 5, 9))]
                ),
            )
            for response_id, (polled_at, error) in enumerate(responses)
        ]

    def workspaces_detail(self) -> list[tuple]:
        def make_row() -> tuple:
            creation_time = self.pick([None, -5, 1, 2])
            id_and_name = (self.workspace(), self.pick(LABELS))
            return (
                "acct",
                "north",
                creation_time,
                *[None] * 8,
                *id_and_name,
                "RUNNING",
                None,
            )

        return self.with_copies([make_row() for _ in range(45)])

    def identity_mapping(self) -> list[tuple]:
        identity_types = ["user", "service_principal", "group", "group", "Group", None]
        pairs = [
            (7, READER),
            *((self.workspace(), self.pick(IDENTITY_NAMES)) for _ in range(150)),
        ]
        return [
            (
                workspace_id,
                "name",
                identity,
                self.pick(identity_types),
                self.pick(PERMISSIONS),
                str(index),
            )
            for index, (workspace_id, identity) in enumerate(pairs)
        ]

    def text_pair(self) -> tuple:
        return self.pick(TEXT_IDS), self.pick(
            [READER, None, "ops", *self.random.sample(IDENTITY_NAMES, 4)]
        )

    def custom_mapping(self) -> list[tuple]:
        overlapping_mappings = [
            (str(100 + n), name)
            for n in range(5)
            for name in USERS[4 + n // 2 : 10 + n // 2]
        ]
        return self.with_copies(
            [*overlapping_mappings, *(self.text_pair() for _ in range(110))]
        )

    def mapping_edits(self) -> list[tuple]:
        operations = ["add", "add", "remove", "remove", "remove", "ADD"]
        return self.with_copies(
            [
                (edit_id, self.time(), self.pick(operations), *self.text_pair())
                for edit_id in range(300)
            ]
        )

    def group_members(self) -> list[tuple]:
        rows = [(self.pick(GROUPS), self.pick([*USERS, *GROUPS])) for _ in range(60)]
        return self.with_copies(
            [*rows, ("admins", ADMIN_READER), ("team0", READER), ("ops", "ops")]
        )

    def catalog_tables(self) -> list[tuple]:
        identifiers = [
            (catalog, schema, f"{prefix}t{index}")
            for catalog in ("system", "system_bu", "System")
            for schema in (
                "access",
                "Access",
                "default",
                "Default",
                "__internal_logging",
                catalog,
            )
            for prefix in ("", "v_")
            for index in range(12)
        ]
        sampled = self.random.sample(identifiers, len(identifiers) * 3 // 4)
        return self.with_copies(
            [(*identifier, "VIEW", self.pick(COLUMN_LISTS)) for identifier in sampled]
        )

    def audit_log(self) -> list[tuple]:
        def make_event(event_id: int) -> tuple:
            event_time = self.time()
            return (
                event_id,
                self.workspace(),
                event_time,
                event_time + timedelta(days=self.pick([0, 0, 2, 40])),
                self.pick(["ann", READER, self.pick(IDENTITY_NAMES)]),
                self.pick(["10.0.0.1", None]),
                self.pick(["accounts", "sql"]),
                self.pick(["login", "login", "read"]),
                self.pick([200, 401, 401, 401, 403, None]),
                self.pick([None, -1, 0, self.random.randrange(1000)]),
                self.pick(["{}", None]),
            )

        return self.with_copies([make_event(event_id) for event_id in range(-10, 1200)])

    def billing_usage(self) -> list[tuple]:
        def make_record(record_id: int) -> tuple:
            start = self.time()
            return (
                record_id,
                self.pick(["7", self.pick(TEXT_IDS), self.pick(TEXT_IDS)]),
                self.pick(SKUS),
                start,
                start + timedelta(hours=1),
                Decimal(self.pick(["0", "1", "1", "-1", "0.0001", "12345678.9876"])),
                self.pick(["ORIGINAL", "RETRACTION"]),
                self.pick([*USERS[4:14], None]),
                self.pick([None, {"cluster_name": None, "job_name": None}]),
                start.date() + timedelta(days=self.pick([0, 2])),
            )

        return [make_record(record_id) for record_id in range(500)]

    def table_lineage(self) -> list[tuple]:
        def make_edge(edge_id: int) -> tuple:
            event_fields = (self.workspace(), self.pick(LABELS), self.time())
            return (
                edge_id,
                *event_fields,
                self.pick(TABLES),
                self.pick(TABLES),
                "JOB",
                None,
            )

        return [make_edge(edge_id) for edge_id in range(50)]

    def list_prices(self) -> list[tuple]:
        periods = [
            ("SQL", datetime(2024, 1, 1), None, "0.3333"),
            ("SQL", POLL_TIMES[1], POLL_TIMES[2], "0.5"),
            ("JOBS", datetime(2024, 1, 1), POLL_TIMES[4], "2"),
            ("JOBS", POLL_TIMES[2], None, "0"),
            ("LATE", POLL_TIMES[3], None, "7.0001"),
        ]
        return [
            (sku, start, end, "HOUR", Decimal(price))
            for sku, start, end, price in periods
        ]
