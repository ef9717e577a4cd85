"""Tests for payload encoding and decoding. The malformed payloads are synthetic."""

import json
import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow.operators.messages import decode, encode_record
from rosterflow.plans.quality.message_fields import message_field_quality
from rosterflow.plans.steps.producing import encoded_profiles, flat_profiles
from rosterflow.plans.topic.lossless import decode_wide
from rosterflow.schemas import COORDINATES, RECORD_FIELDS
from rosterflow.streaming.dead_letters import validate_messages
from tests.feeds import START, message, record, sendable

NULL_RECORD = dict.fromkeys(RECORD_FIELDS)
NONSTANDARD_JSON = [
    "{'latitude':'NaN'}",
    '{"latitude":"NaN","longitude":NaN}',
    '{"latitude":"-Infinity","city":"a","city":"b"} more',
    {"latitude": '"NaN"'},
]


@pytest.fixture
def messages_of(dataset_of):
    def build(*payloads):
        rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
        return dataset_of(topic_messages=rows).topic().read()

    return build


def collect_fields(decoded):
    return [
        row.asDict()
        for row in decoded.orderBy("msg_offset").select(*RECORD_FIELDS).collect()
    ]


def test_invalid_field_does_not_affect_other_fields(messages_of):
    invalid = [
        ("postcode", value)
        for value in ("01234", "7", "", 12.0, 2**31, True, [1], {"a": 1})
    ]
    invalid += [
        ("latitude", value) for value in ("1.5", "", "NaN", "-Infinity", False, [1.5])
    ]
    decoded = decode(
        messages_of(*(record(**{field: value}) for field, value in invalid))
    )
    assert collect_fields(decoded) == [record(**{field: None}) for field, _ in invalid]


def test_values_are_cast_to_table_schema(messages_of):
    sent = record(
        city=5, country={"k": [None]}, postcode=-(2**31), latitude=-69.8246, longitude=7
    )
    latitude_float32 = float(np.float32(-69.8246))
    expected = sent | {
        "city": "5",
        "country": '{"k":[null]}',
        "latitude": latitude_float32,
    }
    assert collect_fields(decode(messages_of(sent))) == [expected]


def test_malformed_payloads_decode_to_null_records(messages_of):
    full_json = json.dumps(record(city={"a": ["b"]}, postcode="01", latitude="1"))
    payloads = [
        None,
        b"\xff\xfe",
        "null",
        "ping",
        [record()],
        json.dumps(full_json),
        {"Email": "x"},
    ]
    payloads += [full_json[:end] for end in range(len(full_json))]
    messages = messages_of(*payloads)
    assert collect_fields(decode(messages)) == [NULL_RECORD] * len(payloads)
    assert collect_fields(decode_wide(messages)) == [NULL_RECORD] * len(payloads)


def test_corrupted_payloads_yield_no_partial_records(messages_of):
    full_json = json.dumps(record(city={"a": ["b", {}]}, latitude="1"))
    rng = random.Random(1)
    payloads = []
    for pos in rng.choices(range(len(full_json)), k=3000):
        corrupted = (
            full_json[:pos] + rng.choice(["", *'"{}[],:\\x']) + full_json[pos + 1 :]
        )
        try:
            json.JSONDecoder().raw_decode(corrupted)
        except ValueError:
            payloads.append(corrupted)
    assert collect_fields(decode(messages_of(*payloads))) == [NULL_RECORD] * len(
        payloads
    )


@pytest.mark.parametrize("decoder", [decode, decode_wide])
def test_single_quotes_nan_and_trailing_text_are_accepted(messages_of, decoder):
    payloads = [
        "{'email': 'a'}",
        '{"email": "a"} more',
        '{"latitude": NaN, "longitude": -1e999}',
    ]
    quoted, trailing, non_finite = collect_fields(decoder(messages_of(*payloads)))
    assert quoted == trailing == NULL_RECORD | {"email": "a"}
    assert math.isnan(non_finite["latitude"]) and non_finite["longitude"] == -math.inf


@pytest.mark.parametrize("decoder", [decode, decode_wide])
def test_quoted_nan_decodes_to_null_in_nonstandard_json(messages_of, decoder):
    decoded = collect_fields(decoder(messages_of(*NONSTANDARD_JSON)))
    assert [row["latitude"] for row in decoded] == [None] * len(NONSTANDARD_JSON)
    assert math.isnan(decoded[1]["longitude"])


def test_audits_agree_with_decoders_on_nonstandard_json(spark, dataset_of):
    dataset = dataset_of(
        topic_messages=[message(*args) for args in enumerate(NONSTANDARD_JSON)]
    )
    messages = dataset.topic().read()
    decoded = collect_fields(decode(messages))
    wide = collect_fields(decode_wide(messages))
    for row in message_field_quality(spark, dataset.folder).collect():
        readable_indices = [
            i for i, rec in enumerate(decoded) if rec[row.field_name] is not None
        ]
        assert row.readable == len(readable_indices)
        assert all(wide[i][row.field_name] is not None for i in readable_indices)
    assert {row.reason for row in validate_messages(messages).collect()} == {
        "wrong_type"
    }


def test_decode_wide_preserves_numeric_literals(messages_of):
    tokens = ["1e400", "12.50", "1E2", "-0.10", "12.0", "NaN", "7"]
    sent = [
        f'{{"a": {{"postcode": 1.5}}, "postcode": {n}, "city" : {n}}}' for n in tokens
    ]
    decoded = collect_fields(
        decode_wide(messages_of(*sent, {"postcode": '"NaN"', "city": "1.50"}))
    )
    expected = [*zip(tokens, tokens, strict=True), ('"NaN"', "1.50")]
    assert [(row["postcode"], row["city"]) for row in decoded] == expected


def test_decoders_agree_on_duplicate_keys(messages_of):
    fields = '"email": null, "email": "b", "city": "a", "city": "b", "latitude": 1, "latitude": "?"'
    messages = messages_of(f"{{{fields}}}")
    expected = [NULL_RECORD | {"email": "b", "city": "b", "latitude": 1.0}]
    assert (
        collect_fields(decode(messages))
        == collect_fields(decode_wide(messages))
        == expected
    )


RECORDS = st.fixed_dictionaries(
    dict.fromkeys(RECORD_FIELDS, st.none() | st.text() | st.text('"\\\n {}'))
    | {"postcode": st.none() | st.integers(-(2**31), 2**31 - 1)}
    | dict.fromkeys(COORDINATES, st.none() | st.floats(width=32))
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(records=st.lists(RECORDS, min_size=25, max_size=25))
def test_encode_decode_round_trip(dataset_of, records):
    rows = [rec | {"record_id": i, "sent_at": START} for i, rec in enumerate(records)]
    archive = dataset_of(profile_archive=rows).archive()
    messages = archive.select("record_id", encode_record()).toDF(
        "msg_offset", "msg_value"
    )

    expected = [
        {field: sendable(value) for field, value in rec.items()} for rec in records
    ]
    assert collect_fields(decode(messages)) == expected
    for row in messages.collect():
        assert (
            tuple(json.loads(row.msg_value, parse_constant=pytest.fail))
            == RECORD_FIELDS
        )


def test_encoded_profiles_match_flat_profiles(spark, awkward_dir):
    encoded = dict(encoded_profiles(spark, awkward_dir).collect())
    flat = [row.asDict() for row in flat_profiles(spark, awkward_dir).collect()]
    assert len(encoded) == len(flat) > 0
    for expected in flat:
        payload = json.loads(encoded[expected.pop("request_id")])
        assert payload | {"postcode": str(payload["postcode"])} == expected
