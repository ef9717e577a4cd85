"""Small profile feeds for tests. All people, addresses and malformed payloads are synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterflow.schemas import PROFILE_PATHS

START = datetime(2024, 9, 18, tzinfo=UTC)
ABSENT = object()

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()
_RECORD_TYPES = {
    **dict.fromkeys(["full_name", "gender", "location", "city", "country"], _TEXT),
    "postcode": pa.int32(),
    "latitude": pa.float32(),
    "longitude": pa.float32(),
    "email": _TEXT,
}
SCHEMAS = {
    "api_responses": {
        "request_id": _LONG,
        "run_id": _LONG,
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": _TEXT,
    },
    "topic_messages": {
        "topic": _TEXT,
        "msg_partition": _LONG,
        "msg_offset": _LONG,
        "msg_timestamp": _TIME,
        "timestamp_type": pa.int32(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "consumer_offsets": {
        **dict.fromkeys(["checkpoint_id", "batch_id", "msg_partition"], _LONG),
        **dict.fromkeys(["from_offset", "until_offset"], _LONG),
        **dict.fromkeys(["planned_at", "committed_at"], _TIME),
    },
    "profile_archive": {"record_id": _LONG, "sent_at": _TIME, **_RECORD_TYPES},
    "served_profiles": {"email": _TEXT, **_RECORD_TYPES, "updated_at": _TIME},
}


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` as a new Parquet file to a table in ``data_dir``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows; unspecified tables are written empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def minute(offset_minutes: float) -> datetime:
    return START + timedelta(minutes=offset_minutes)


def sendable(value: object) -> object:
    """Replace NaN and infinity with None, since JSON messages cannot represent them."""
    return None if isinstance(value, float) and not math.isfinite(value) else value


def record(**overrides: object) -> dict:
    """Build a default nine-field profile record with ``overrides`` applied."""
    defaults = {
        "full_name": "Ms. Zoë Martin",
        "gender": "female",
        "location": "12, Rue Haute",
        "city": "Lyon",
        "country": "France",
        "postcode": 69001,
        "latitude": 45.75,
        "longitude": 4.5,
        "email": "zoe@mail.example",
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def profile(**overrides: object) -> dict:
    """Build the nested API form of :func:`record`; ``overrides`` use the twelve column names."""
    components = {"title": "Ms", "first_name": "Zoë", "last_name": "Martin"}
    components |= {"street_number": 12, "street_name": "Rue Haute"}
    values = record(latitude="45.75", longitude="4.5") | components | overrides
    nested: dict = {}
    for name, path in PROFILE_PATHS.items():
        *parents, key = path.split(".")
        node = nested
        for parent in parents:
            node = node.setdefault(parent, {})
        if values[name] is not ABSENT:
            node[key] = values[name]
    return nested


def body(*results: object) -> str:
    return json.dumps({"results": results, "info": {"page": 1}})


def response(
    request_id: int, text: str | None, ts: datetime = START, **overrides: object
) -> dict:
    defaults = {"run_id": 0, "fetched_at": ts, "http_status": 200, "elapsed_ms": 10}
    return {"request_id": request_id, "body": text, **defaults, **overrides}


def message(
    offset: int, payload: object, ts: datetime = START, **overrides: object
) -> dict:
    """Build a profile topic message. Only dict and list payloads are serialized as JSON."""
    if isinstance(payload, dict | list):
        payload = json.dumps(payload)
    return {
        "topic": "user_data",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": ts,
        "timestamp_type": 0,
        "msg_key": None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        **overrides,
    }


SKEWED_EMAIL = "hot@mail.example"
FIRST_NAMES = ["Zoë", "Zoe", "Zoë", "Zöe", "Chloë", "𝒵oë", 'Z"o\\e', "", "Ann  Marie"]
CITIES = ["Lyon", "Lyon", "Lyon", " lyon ", "Оslo", ""]
COUNTRIES = ["France", "France", "FRANCE", "Côte", ""]
NON_NUMERIC_VALUES = ["n/a", "", "1,5", "1.5d", "NaN", "1.5\n", True, [1]]
MALFORMED_STRUCTURES = [{"name": "Zoë"}, {"name": None}, {"location": [1, {"a": 2}]}]
GENDERS = ["female", "female", "Male", "male ", "other", ""]


def generate_edge_case_feed(seed: int) -> dict[str, list[dict]]:
    """Generate a feed with many duplicate keys, tied timestamps, late rows and malformed values."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_email() -> str:
        valid_email = f"p{rng.randrange(40)}@mail.example"
        dirty_email = choice(["", " ", "  ", valid_email.upper(), f" {valid_email}"])
        return rng.choices([SKEWED_EMAIL, valid_email, dirty_email], [3, 5, 1])[0]

    def generate_timestamp() -> datetime:
        hour = choice([-72, -48, -24, -1, 0, 8, 9, 47, 48, 100])
        jitter = timedelta(microseconds=choice([0, 0, 0, 1, -1]))
        return minute(hour * 60 + choice([0, 10, 30, 40, 60])) + jitter

    def generate_record() -> dict:
        name = f"Ms. {choice(FIRST_NAMES)}{choice([' ', '   '])}Martin"
        fields = record(
            full_name=choice([name, " Ms. A B C ", "Al"]),
            gender=choice(GENDERS),
            location=choice(
                ["12, Rue Haute", "12,    rue haute", "7b, Quai", "3, A, B\nC", " "]
            ),
            city=choice(CITIES),
            country=choice(COUNTRIES),
            postcode=choice([69001, None, -1]),
            latitude=choice([45.75, 45.5, 45.25, 45.75, -0.3, 0.0, 90.0, 91.0]),
            longitude=choice([4.5, 4.25, 4.5, 0.0, 180.0, -180.0]),
        )
        row = choice([record(), fields, fields, fields | {choice(list(fields)): None}])
        return row | {"email": generate_email() if row["email"] else None}

    def generate_payload() -> object:
        fields = generate_record()
        field = choice(list(fields))
        text = json.dumps(fields, ensure_ascii=choice([True, False]))
        edge_cases = [
            fields
            | {
                "postcode": choice(
                    ["01234", "EC1A 1BB", "", 12.0, 2**31, 10**30, True, [1]]
                )
            },
            fields | {"postcode": choice(["01234", "EC1A 1BB"])},
            fields
            | {
                "latitude": choice(
                    ["1.5", " 2e1 ", "n/a", "NaN", "", 7, False, {"deg": 1}]
                )
            },
            fields
            | {
                "city": choice([5, 12.0, {"b": 1, "a": [2.5]}, True]),
                "é": None,
                "Zip": {},
            },
            {name: value for name, value in fields.items() if name != field},
            {name.title(): value for name, value in fields.items()},
            [fields, 5, text, None, generate_record()],
            json.dumps(choice([text, json.dumps(text), f"[{text}]"])),
            choice([text[: rng.randrange(len(text))], text[:-1] + ', "city": {"a":']),
            choice(
                [
                    None,
                    b"",
                    b" ",
                    b"null",
                    b"{}",
                    b"[]",
                    b"42",
                    b"ping",
                    b"\x1f\x8b\xff",
                ]
            ),
        ]
        return choice([text, choice(edge_cases)])

    def generate_api_result() -> object:
        fields = {
            "first_name": choice(FIRST_NAMES[:2]),
            "city": choice(CITIES),
            "email": generate_email(),
        }
        fields |= {
            "country": choice(COUNTRIES),
            "postcode": choice([69001, "01234", "A 1", "", 2**31]),
        }
        edge_cases = [
            profile(**fields | {choice(list(PROFILE_PATHS)): choice([None, ABSENT])}),
            profile(**fields | {choice(list(PROFILE_PATHS)): None}),
            profile(
                **fields, latitude=choice([-69.8246, 7, " +1.5e1 ", "999", ".5", "5."])
            ),
            profile(**fields, longitude=choice(NON_NUMERIC_VALUES)),
            profile(
                **fields | {"last_name": choice(FIRST_NAMES), "street_number": "7b"}
            ),
            profile(**fields) | choice(MALFORMED_STRUCTURES),
            profile(**fields)
            | {"tags": [[1, "a"], {"k": None, 'x":1': [True, -1.5e3]}, {}, []]},
            choice([None, 5, "text", [], {}, json.dumps(profile())]),
        ]
        return choice([profile(**fields), profile(**fields), choice(edge_cases)])

    def generate_response_body() -> str | None:
        text = body(*(generate_api_result() for _ in range(choice([1, 1, 1, 3]))))
        malformed = [
            None,
            "",
            "<html>",
            "[]",
            "{}",
            body(),
            '{"results": {}}',
            text[:-1],
            text[:99],
        ]
        return rng.choices([text, choice(malformed)], [9, 1])[0]

    responses = [
        response(
            request_id,
            generate_response_body(),
            generate_timestamp(),
            run_id=request_id // 4,
            http_status=choice([200, 200, 200, 299, 500, None]),
            elapsed_ms=choice([None, rng.randrange(30), rng.randrange(900)]),
        )
        for request_id in range(200)
    ]

    last_offsets = {0: 65_500, 1: 2**32 - 20, 5: 0}
    messages = []
    for _ in range(600):
        partition = choice([0, 0, 1, 5])
        last_offsets[partition] += rng.choices([1, 3, 2**40], [90, 9, 1])[0]
        is_heartbeat = rng.random() < 0.05
        overrides = {"topic": "heart/beat", "msg_key": b"\x00"} if is_heartbeat else {}
        msg = message(
            last_offsets[partition],
            generate_payload(),
            generate_timestamp(),
            msg_partition=partition,
        )
        messages.append(msg | overrides)

    offset_log = []
    for batch_id in range(90):
        partition = choice([0, 0, 1, 9])
        offsets = [
            row["msg_offset"] for row in messages if row["msg_partition"] == partition
        ]
        from_offset = choice(offsets[:150] or [0])
        offset_log.append(
            {
                "checkpoint_id": choice([1, 2, 3]),
                "batch_id": batch_id,
                "msg_partition": partition,
                "from_offset": from_offset,
                "until_offset": from_offset + choice([-2, 0, 1, 5, 5, 20, 70]),
                "planned_at": START,
                "committed_at": choice(
                    [generate_timestamp(), generate_timestamp(), None]
                ),
            }
        )
    large_range = {
        "checkpoint_id": 0,
        "msg_partition": 1,
        "from_offset": 2**32,
        "until_offset": 2**62,
    }
    offset_log.append(offset_log[0] | large_range | {"committed_at": minute(-9999)})

    def inject_non_finite(fields: dict) -> dict:
        non_finite = {"latitude": choice([float("nan"), float("inf")])}
        return fields | (non_finite if rng.random() < 0.1 else {})

    archive = [
        {
            "record_id": record_id,
            "sent_at": generate_timestamp(),
            **inject_non_finite(generate_record()),
        }
        for record_id in range(250)
    ]
    served_by_email = {
        row["email"]: row | {"updated_at": generate_timestamp()} for row in archive[:70]
    }
    for i in range(120):
        email = f"served{i}@mail.example"
        served_fields = {"email": email, "updated_at": minute(-choice([0, 50_000]))}
        served_by_email[email] = inject_non_finite(generate_record()) | served_fields

    return {
        "api_responses": responses + rng.sample(responses, 30),
        "topic_messages": messages,
        "consumer_offsets": offset_log,
        "profile_archive": archive + rng.sample(archive, 30),
        "served_profiles": [
            row for email, row in served_by_email.items() if email is not None
        ],
    }
