"""Tests for parsing, validating and flattening API responses. Malformed bodies are synthetic."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from rosterflow.operators.messages import encode_record
from rosterflow.operators.responses import (
    LEGACY_SPACING,
    Spacing,
    faults,
    flatten,
    passes_legacy_validation,
    is_valid,
    with_first_profile,
)
from rosterflow.plans.producer.bodies import extract_first_profile, split_by_validity
from rosterflow.plans.quality.response_paths import count_json_paths
from tests.feeds import ABSENT, body, profile, response


@pytest.fixture
def responses_of(dataset_of):
    def build(*bodies):
        rows = [response(request_id, text) for request_id, text in enumerate(bodies)]
        return dataset_of(api_responses=rows).responses()

    return build


def test_validation_reports_every_invalid_path(responses_of):
    latitude_path = "location.coordinates.latitude"
    street_as_text = profile()
    street_as_text["location"]["street"] = "12 Rue Haute"
    cases = {
        body(profile()): [],
        body(profile(email="", latitude="999")): [],
        body(profile(), 5): [],
        None: [("body", "not_json")],
        "[1]": [("body", "not_json")],
        body(profile())[:-1]: [("body", "not_json")],
        "{}": [("results", "no_result")],
        body(None, profile()): [("results", "no_result")],
        body(json.dumps(profile())): [("results", "no_result")],
        json.dumps({"results": profile()}): [("results", "no_result")],
        json.dumps({"Results": [profile()]}): [("results", "no_result")],
        body(profile(postcode=None)): [("location.postcode", "missing")],
        body(profile(latitude=None)): [(latitude_path, "missing")],
        body(profile(latitude='"NaN"')): [(latitude_path, "not_numeric")],
        body(profile(latitude='"Infinity"')): [(latitude_path, "not_numeric")],
        body(profile(latitude='"-Infinity"')): [(latitude_path, "not_numeric")],
        body(profile(latitude=12345)).replace("12345", "1e400"): [],
        body(profile(latitude="", title=ABSENT)): [
            ("name.title", "missing"),
            (latitude_path, "not_numeric"),
        ],
        body(street_as_text): [
            ("location.street.number", "missing"),
            ("location.street.name", "missing"),
        ],
    }
    validated = with_first_profile(responses_of(*cases)).select(
        "body", faults(), is_valid()
    )
    assert {text: (errors, valid) for text, errors, valid in validated.collect()} == {
        text: (expected, not expected) for text, expected in cases.items()
    }


def test_truncated_bodies_yield_no_values(responses_of):
    full_body = body(profile(), profile(postcode="0 1"))
    parsed = extract_first_profile(
        responses_of(*(full_body[:end] for end in range(len(full_body))))
    )
    assert {value for row in parsed.drop("request_id").collect() for value in row} == {
        None,
        False,
    }


def test_coordinates_accept_only_decimal_strings_and_numbers(responses_of):
    numeric = {" -1.5 ": -1.5, "+2E1": 20.0, ".5": 0.5, "5.": 5.0, 7: 7.0, 1e-7: 1e-7}
    invalid = [
        "1.5d",
        "0x1p3",
        "1_0",
        "NaN",
        "Infinity",
        "1\n",
        "\t1",
        "١",
        "1e",
        ".",
        True,
    ]
    bodies = [body(profile(latitude=value)) for value in [*numeric, *invalid]]
    parsed = extract_first_profile(responses_of(*bodies)).orderBy("request_id")
    assert [row.latitude for row in parsed.collect()] == [
        *numeric.values(),
        *[None] * len(invalid),
    ]


def test_negative_zero_keeps_its_sign(responses_of):
    parsed = extract_first_profile(responses_of(body(profile(latitude="-0.0000"))))
    assert str(parsed.first().latitude) == "-0.0"


@pytest.mark.parametrize("spacing", [Spacing(), LEGACY_SPACING, Spacing(2, 0)])
def test_spacing_is_configurable(responses_of, spacing):
    flat = flatten(
        with_first_profile(responses_of(body(profile(title="Miss")))), spacing
    ).first()
    assert flat.full_name == f"Miss. Zoë{' ' * spacing.name_gap}Martin"
    assert flat.location == f"12,{' ' * spacing.address_gap}Rue Haute"


def test_postcode_keeps_its_json_type(responses_of):
    postcodes = [69001, "69001", "01234", 12.0, 1.5, 10**25, True]
    parsed = with_first_profile(
        responses_of(*(body(profile(postcode=code)) for code in postcodes))
    )
    payloads = flatten(parsed).orderBy("request_id").select(encode_record()).collect()
    assert [repr(json.loads(row[0])["postcode"]) for row in payloads] == list(
        map(repr, postcodes)
    )


def test_legacy_validation_accepts_nulls_but_rejects_missing_keys(responses_of):
    cases = {
        body(profile(first_name=None, email=None, postcode=None)): True,
        body(profile(email=ABSENT)): False,
        body(profile(latitude=None)): False,
        body(profile() | {"name": None}): False,
        "<html>": False,
    }
    validated = with_first_profile(responses_of(*cases)).select(
        "body", passes_legacy_validation()
    )
    assert dict(validated.collect()) == cases


def test_split_by_validity_separates_invalid_rows_or_raises_in_strict_mode(
    responses_of,
):
    responses = responses_of(body(profile()), body(profile(city=None)))
    valid, rejected = split_by_validity(responses)
    assert [row.request_id for row in valid.collect()] == [0]
    assert [row.request_id for row in rejected.collect()] == [1]
    assert split_by_validity(valid, strict=True)[0].count() == 1
    with pytest.raises(SparkRuntimeException, match="request 1.*location.city"):
        split_by_validity(responses, strict=True)[0].count()


def test_count_json_paths_handles_deep_nesting_and_counts_each_request_once(
    responses_of,
):
    nested = {"leaf": [1, 2.5, None]}
    for _ in range(200):
        nested = {"in": nested}
    long_text = {"text": 'a\\"b' * 50_000}
    pretty_json = json.dumps(
        {"results": [long_text]}, indent=2, separators=(" , ", " : ")
    )
    path_counts = count_json_paths(
        responses_of(body(nested), body(long_text), pretty_json)
    )
    deep_path = "in." * 200 + "leaf[]"
    assert {row[:3] for row in path_counts.collect()} == {
        (deep_path, "number", 1),
        (deep_path, "null", 1),
        ("text", "string", 2),
    }


def test_count_json_paths_ignores_malformed_json(responses_of):
    values = ["01", "1.2.3", "-", "1e", '"\\x"', '"a\tb"', '"a" "b"', "tru", "1 2"]
    bodies = [
        body({"a": 1, "b": None, "c": "d"}).replace("null", value) for value in values
    ]
    assert count_json_paths(responses_of(*bodies)).collect() == []
