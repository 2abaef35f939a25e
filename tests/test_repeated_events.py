"""Test that duplicate events are detected without shuffling the payloads of unique events."""

import random
from datetime import date

import pytest

from playmart.quality.audits import summarize_deliveries, distinct_events
from playmart.storage.scratch import spill
from tests.support import collect_multiset, make_event, make_log_df, measured

FIRST, SECOND = date(2021, 1, 1), date(2021, 1, 2)


@pytest.fixture(scope="module")
def log(spark):
    """Return wide events, one redelivered duplicate, and two events whose hashes collide because nulls are skipped."""
    events = [
        make_event(ts=n, user_agent=random.Random(n).randbytes(500).hex())
        for n in range(2000)
    ]
    return spill(
        make_log_df(
            spark,
            [
                *events,
                {**events[0], "file_day": SECOND},
                make_event(artist="x"),
                make_event(auth="x"),
            ],
        )
    )


def test_delivery_audit_does_not_shuffle_unique_event_payloads(spark, log):
    with measured(spark) as metrics:
        assert collect_multiset(
            summarize_deliveries(log), "file_day", "new_events", "repeats"
        ) == {(FIRST, 2002, 0): 1, (SECOND, 0, 1): 1}
    assert metrics["shuffled_bytes"] < 200_000


def test_deduplication_skips_shuffle_for_unique_events_and_handles_hash_collisions(
    spark, log
):
    with measured(spark) as metrics:
        assert collect_multiset(distinct_events(log), "file_day", "copies") == {
            (FIRST, 1): 2001,
            (FIRST, 2): 1,
        }
    assert metrics["shuffled_bytes"] < 200_000
