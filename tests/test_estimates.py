"""Tests that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rosterflow.plans.capacity import estimates
from tests.comparing import query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_email_counts_are_within_five_percent(spark, data_dir):
    events = query(
        """SELECT msg_timestamp::DATE AS utc_day, email FROM keyed_messages
           UNION ALL
           SELECT make_timestamp(epoch_us(sent_at))::DATE, email
           FROM (SELECT DISTINCT * FROM profile_archive) WHERE email <> ''""",
        data_dir,
    )
    daily_rows = estimates.approx_distinct_emails(spark, data_dir).collect()
    assert sorted(row.utc_day for row in daily_rows) == sorted(
        {event["utc_day"] for event in events}
    )
    for row in daily_rows:
        event_ages = [
            ((row.utc_day - event["utc_day"]).days, event["email"]) for event in events
        ]
        assert row.sightings == sum(age == 0 for age, _ in event_ages)
        for estimate, window_days in (
            (row.day_emails, 1),
            (row.week_emails, 7),
            (row.total_emails, 9999),
        ):
            exact = len({email for age, email in event_ages if 0 <= age < window_days})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_size_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = query(
        """SELECT topic, msg_timestamp::DATE, list_sort(list(octet_length(msg_value)))
           FROM decoded_messages WHERE msg_value IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = sorted(estimates.approx_payload_sizes(spark, data_dir).collect())
    for row, group in zip(actual, groups, strict=True):
        topic, day, sizes = group.values()
        assert row[:4] == (topic, day, len(sizes), sizes[-1])
        for name, quantile in estimates.SIZE_PERCENTILES.items():
            ranks = range(
                bisect_left(sizes, row[name]) + 1, bisect_right(sizes, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.002 * len(sizes) + 1
            )


def test_detects_all_hot_emails(spark, data_dir):
    count_rows = query(
        "SELECT email, count(*) FROM keyed_messages GROUP BY email", data_dir
    )
    exact_counts = dict(row.values() for row in count_rows)
    total = sum(exact_counts.values())
    hot_emails = {
        email for email, count in exact_counts.items() if count >= 0.002 * total
    }
    actual = estimates.approx_hot_emails(spark, data_dir).collect()
    assert {row.email for row in actual} >= hot_emails
    for row in actual:
        assert row.total_messages == total
        assert exact_counts[row.email] >= 0.0015 * total
        assert 0 <= exact_counts[row.email] - row.estimated_messages <= 0.0005 * total


def test_known_emails_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    messages = query(
        "SELECT msg_partition, msg_offset, email FROM keyed_messages", data_dir
    )
    served = {
        row["email"] for row in query("SELECT email FROM served_profiles", data_dir)
    }
    actual = estimates.approx_known_emails(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        tuple(row.values()) for row in messages
    )
    assert all(row.maybe_known for row in actual if row.email in served)
    unserved = {row.email: row.maybe_known for row in actual if row.email not in served}
    assert sum(unserved.values()) <= 0.02 * len(unserved)
