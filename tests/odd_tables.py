"""Generate small input tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the intentionally malformed JSON, bytes and archives. Values are
drawn from low-cardinality pools so that every kind of collision occurs many times.
"""

import gzip
import json
import random
from datetime import datetime, timedelta

from arenalake import schemas
from arenalake.schemas import DAMAGE, MATCH_END, KILL, PICKUP, MATCH_START
from tests.building import NOON, record, format_event_time

# The last two sort differently by code point than by UTF-16 code unit.
ACCOUNTS = [
    "a0",
    "a1",
    "a2",
    "a3",
    "a4",
    "a5",
    "a6",
    "a7",
    "A0",
    "",
    "～",
    "\U0001f600",
]
NICKNAMES = ["ann", "Ann", "bo ", "é", "é", "", 'q"\t\\', "\U0001f600\u2028", None]
ITEMS = ["bow", "bow", "axe", "axe", "Axe", "gauze", "vest", "", None]
TIERS = [*schemas.TIERS, "gold", "", None]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "1782872276112",
    "2026-02-30T12:00:00",
    "2026-08-01T24:00:00",
    "2026-08-01T12:00:60",
    "2026-08-01 12:00:00",
    "2026-08-01T12:00:00Z",
    "2026-08-01T12:00:00\n",
    "2026-08-01T12:00:00.1234567",
]
MALFORMED_JSON = [
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"weapon": "bow"}]',
    '{"weapon": "bow"',
    "{} {}",
]
EDGE_SECONDS = [
    0,
    0,
    0.000001,
    10,
    10.000001,
    20,
    30,
    30.000001,
    40,
    900,
    1800,
    1800.000001,
    3600,
]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.next_offsets = [0, 65_500, 5_000_000_000]

    def all(self) -> dict[str, list]:
        return {
            "bronze_events": [self.bronze_row(event) for event in self.envelopes(1800)],
            "topic_records": [self.record(event) for event in self.envelopes(900)],
            "event_files": self.event_files(),
            "match_actions": self.match_actions(),
            "profile_snapshots": [self.snapshot() for _ in range(70)],
            "profile_updates": [self.snapshot() for _ in range(25)],
            "sample_responses": self.sample_responses(),
            "match_responses": self.match_responses(),
            "match_logs": self.match_logs(),
            "item_lists": [
                ("bow", "Weapon"),
                ("gauze", "Healing"),
                ("vest", "Armor"),
                ("", "Junk"),
            ],
            "quality_history": self.quality_history(),
            "quality_limits": [
                ("some_loss", "loss_ratio", 0.25),
                ("much_loss", "loss_ratio", 0.5),
                ("repeats", "duplicate_count", 1.0),
                ("unset", "total_events", None),
                ("unknown", "Loss_ratio", 0.0),
                ("nameless", None, 0.0),
            ],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, rate=0.08):
        return self.pick(*edge_cases) if self.random.random() < rate else default

    def field(self, name: str):
        if name.endswith("account_id"):
            return self.mostly(
                self.pick("a0", "a1", "a0", "a1", *ACCOUNTS), None, None, 7
            )
        if name.endswith("nickname"):
            return self.pick(*NICKNAMES)
        if name in ("weapon", "item_id"):
            return self.mostly(self.pick(*ITEMS), True, {"kind": [1]})
        if name in ("distance", "damage"):
            return self.mostly(
                self.random.randrange(40) * 2.5, None, "4", "NaN", -1.0, 1e6, 3, [1]
            )
        if name in ("team_size", "duration_seconds", "survivor_count"):
            return self.mostly(
                self.pick(0, 9, 900, 1800), None, "4", 2.5, 2.0, 2**31, -5, rate=0.3
            )
        return self.pick("Weapon", "Weapon", "solo", "duo", "Solo", "", None)

    def envelope(self) -> dict:
        # Skew half of all events to one hot match; the other matches are mostly start and end events.
        is_hot_match = self.random.random() < 0.5
        match_index = 0 if is_hot_match else self.random.randrange(1, 110)
        event_type = self.pick(
            KILL, DAMAGE, PICKUP, *([] if is_hot_match else [MATCH_START, MATCH_END])
        )
        field_names = self.mostly(
            schemas.PAYLOAD_FIELDS[event_type], schemas.payload_fields(KILL, PICKUP)
        )
        payload = {
            self.mostly(name, name.title(), "extra", rate=0.03): self.field(name)
            for name in field_names
        }
        day = self.pick(0, 0, 0, 1, 2, 8, 9, 16) if is_hot_match else match_index % 3
        seconds = (
            day * 86_400
            + match_index % 4 * 14_400
            + self.mostly(self.pick(*EDGE_SECONDS), 200_000)
        )
        return {
            "event_id": self.mostly(
                f"e{self.random.randrange(6000)}", None, "", "E1", rate=0.03
            ),
            "event_type": self.mostly(
                event_type, None, "LogCrateDrop", event_type.lower()
            ),
            "match_id": self.mostly(f"m{match_index}", None, None, "", "м1"),
            "event_time": self.mostly(
                format_event_time(seconds), *UNPARSEABLE_TIMESTAMPS
            ),
            "payload": self.mostly(
                json.dumps(payload, ensure_ascii=False), None, *MALFORMED_JSON
            ),
        }

    def envelopes(self, count: int) -> list[dict]:
        events = [self.envelope() for _ in range(count)]
        events += self.random.choices(events, k=count // 10)
        self.random.shuffle(events)
        return events

    def lineage(self) -> dict:
        partition = self.random.randrange(3)
        self.next_offsets[partition] += self.mostly(1, 2, 70_000, 3_000_000_000)
        seconds = self.pick(0, 600, 601, 3600, 43_200, 90_000, 172_800 + 14_400 + 3610)
        return {
            "kafka_partition": partition,
            "kafka_offset": self.next_offsets[partition],
            "kafka_timestamp": NOON + timedelta(seconds=seconds),
        }

    def bronze_row(self, event: dict) -> dict:
        day_offset = self.pick(0, 0, 1, 2, 15)
        row = {
            **event,
            **self.lineage(),
            "ingestion_date": NOON.date() + timedelta(days=day_offset),
        }
        if day_offset == 15:
            # The last ingestion batch spans two weeks of Kafka timestamps.
            row["kafka_timestamp"] += timedelta(days=row["kafka_offset"] % 13)
        return row

    def record(self, event: dict) -> dict:
        event = self.mostly(
            event,
            {**event, "version": 2},
            {**event, "match_id": 5},
            {},
            {"event_id": 1},
        )
        row = {**record(event, 0), **self.lineage()}
        value = row["record_value"]
        malformed_values = (
            None,
            b"",
            value[:-1],
            value + b"}",
            b"[" + value + b"]",
            b'{"event_id": "\xff"}',
        )
        row["record_value"] = self.mostly(value, *malformed_values, rate=0.04)
        row["record_key"] = self.mostly(row["record_key"], None, b"\xff")
        return row

    def event_files(self) -> list[tuple]:
        paths = [
            "eu/2026-08-01.json",
            "eu/2026-08-02.json",
            "EU/a b+c%20.json",
            "_서울/.x=1.json",
        ]
        paths += ["../up.json", "a:b*[c].gz", ""]
        valid_json = [
            json.dumps(self.envelopes(80), indent=self.pick(None, 2)) for _ in paths
        ]
        edge_cases = [
            "",
            " ",
            "[]",
            "[{}]",
            "{}",
            "[{}, 1]",
            "[{}, null]",
            "[{}] x",
            valid_json[0][:-9],
        ]
        return [
            *zip(paths, valid_json, strict=True),
            *((f"odd/{n}.json", text) for n, text in enumerate(edge_cases)),
        ]

    def match_actions(self) -> list[dict]:
        def generate_value(name: str, data_type: str):
            if data_type == "double":
                return self.pick(
                    None, 0.1, -2.0, 1e300, 5e-324, float("inf"), float("nan")
                )
            if data_type == "int":
                return self.pick(None, 0, -(2**31))
            return self.pick(*(ITEMS if name == "item_id" else NICKNAMES))

        fields = schemas.payload_fields(*schemas.KNOWN_TYPES)
        # The first timestamp falls in a daylight saving time gap in the test suite's time zone.
        timestamps = [
            datetime(2026, 3, 8, 2, 30),
            datetime(2026, 8, 1, 0, 0, 0, 120_000),
            None,
        ]
        actions = [
            {
                "action_id": index - 3,
                "event_type": self.pick(
                    *schemas.KNOWN_TYPES, PICKUP, "LogCrateDrop", None
                ),
                "match_id": self.pick("m1", "", None),
                "action_time": self.pick(*timestamps),
                "detail": self.mostly(
                    {
                        name: generate_value(name, data_type)
                        for name, data_type in fields.items()
                    },
                    None,
                ),
            }
            for index in range(150)
        ]
        return actions + actions[::7]

    def snapshot(self) -> dict:
        snapshot_dates = [
            "2026-01-15T00:00:00",
            "2026-04-15T00:00:00",
            format_event_time(10),
            format_event_time(86_400),
        ]
        return {
            "account_id": self.pick(*ACCOUNTS[1:], "never plays", None),
            "nickname": self.mostly(self.pick("", None), *NICKNAMES, rate=0.25),
            "season": self.pick("S1", None),
            "tier": self.mostly("Gold", *TIERS, rate=0.5),
            "snapshot_date": self.mostly(self.pick(*snapshot_dates), None, "", "soon"),
        }

    def sample_responses(self) -> list[tuple]:
        def make_response(num_matches: int) -> str:
            ids = [{"id": f"s{self.random.randrange(30)}"} for _ in range(num_matches)]
            entries = [
                self.mostly(entry, {}, None, {"ID": "s1"}, "s1", 4, rate=0.2)
                for entry in ids
            ]
            return json.dumps(
                {"data": {"relationships": {"matches": {"data": entries}}}}
            )

        invalid_responses = [
            '{"errors": []}',
            '{"data": 3}',
            make_response(5)[:-2],
            *MALFORMED_JSON,
        ]
        return list(
            enumerate(
                [make_response(index % 12) for index in range(36)] + invalid_responses
            )
        )

    def match_responses(self) -> list[tuple]:
        def make_response(index: int) -> str:
            asset = {"type": "asset", "attributes": {"URL": f"logs/{index % 22}"}}
            invalid_assets = [
                {**asset, "type": "Asset"},
                {"type": "asset"},
                {"attributes": 1},
                None,
                "asset",
            ]
            included = [
                self.mostly({}, *invalid_assets, rate=0.5),
                asset,
                {**asset, "attributes": {"URL": "x"}},
            ]
            return self.mostly(
                json.dumps({"included": included}), "{}", *MALFORMED_JSON
            )

        return [(f"s{index}", make_response(index)) for index in range(26)]

    def match_logs(self) -> list[tuple]:
        def make_log_entry() -> dict:
            fields = {
                "_T": self.pick(*schemas.KNOWN_TYPES, PICKUP, "LogCrateDrop", None),
                "at": self.pick(format_event_time(0), "n/a", None),
                "actor": self.pick(
                    {"id": "a1", "pos": [1, 2.5]}, {"id": "한"}, {}, None, "a1"
                ),
                "target": self.pick({"id": "a2"}, {"ID": "a2"}, [{"id": "a2"}]),
                "note": self.mostly("", "\U0001f600" * 2500, rate=0.2),
            }
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.9
            }

        texts = [
            json.dumps([make_log_entry() for _ in range(n % 9)], ensure_ascii=False)
            for n in range(14)
        ]
        valid_body = texts[8].encode()
        bodies = [self.pick(bytes, gzip.compress)(text.encode()) for text in texts]
        bodies += [
            b"",
            valid_body[:-1],
            valid_body[:-1] + b", 1]",
            gzip.compress(valid_body)[:-9],
            b"\x1f\x8b?",
        ]
        return [(f"logs/{index}", body) for index, body in enumerate(bodies)]

    def quality_history(self) -> list[tuple]:
        return [
            (
                self.pick(0, 1, 2),
                1,
                self.pick(0.0, 0.25, 0.5, 1.0),
                9,
                4,
                NOON + timedelta(hours=7 * n),
            )
            for n in self.random.sample(range(40), 30)
        ]
