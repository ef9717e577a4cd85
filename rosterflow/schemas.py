"""Schemas for each pipeline stage, from the profile service to the serving table."""

from collections.abc import Iterable

PROFILE_TOPIC = "user_data"

# The nine fields of a profile message, in wire order, with their serving table types.
FIELD_TYPES = {
    "full_name": "string",
    "gender": "string",
    "location": "string",
    "city": "string",
    "country": "string",
    "postcode": "int",
    "latitude": "float",
    "longitude": "float",
    "email": "string",
}
RECORD_FIELDS = tuple(FIELD_TYPES)
VALUE_FIELDS = tuple(field for field in RECORD_FIELDS if field != "email")
COORDINATES = ("latitude", "longitude")

# Maps column names to JSON paths for the twelve values extracted from an API profile.
PROFILE_PATHS = {
    "title": "name.title",
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "city": "location.city",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "email": "email",
}

POSITION_COLUMNS = ("msg_partition", "msg_offset")
# Unkeyed messages are only ordered within a partition, so sort by timestamp, then by position.
MESSAGE_ORDER = ("msg_timestamp", *POSITION_COLUMNS)


def fields_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema string for the given record fields."""
    return ", ".join(f"{field} {FIELD_TYPES[field]}" for field in fields)


RECORD_SCHEMA = fields_schema(RECORD_FIELDS)
POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"
MESSAGE_ORDER_SCHEMA = f"msg_timestamp timestamp, {POSITION_SCHEMA}"

# The service declares no types, so values are read as strings. Only the postcode is passed through
# as is, so it is read as a variant to preserve its JSON type.
PROFILE_SCHEMA = """struct<
    gender: string,
    name: struct<title: string, first: string, last: string>,
    location: struct<
        street: struct<number: string, name: string>,
        city: string,
        country: string,
        postcode: variant,
        coordinates: struct<latitude: string, longitude: string>>,
    email: string>"""

RESPONSE_SCHEMA = (
    "request_id bigint, run_id bigint, fetched_at timestamp, http_status int, elapsed_ms int, "
    "body string"
)
# Non-UTF-8 response bodies are also stored as raw bytes.
LANDED_SCHEMA = f"{RESPONSE_SCHEMA}, raw_body binary"
MESSAGE_SCHEMA = (
    f"topic string, {POSITION_SCHEMA}, msg_timestamp timestamp, timestamp_type int, "
    "msg_key binary, msg_value binary"
)
HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"
OFFSET_LOG_SCHEMA = (
    "checkpoint_id bigint, batch_id bigint, msg_partition bigint, from_offset bigint, "
    "until_offset bigint, planned_at timestamp, committed_at timestamp"
)
ARCHIVE_SCHEMA = f"record_id bigint, sent_at timestamp, {RECORD_SCHEMA}"
SERVED_SCHEMA = f"email string, {fields_schema(VALUE_FIELDS)}, updated_at timestamp"
