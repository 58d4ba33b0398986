"""Tests for tracking outage detection per event name."""

from datetime import timedelta

from tests.support.builders import FIRST_MONDAY, make_event, make_df
from weekglass.operators.tracking import detect_outages


def test_detects_low_volume_outage_and_each_day_of_long_outage(spark):
    daily_counts = {
        "purchase": [9] * 10 + [0] + [9] * 34,
        "page_view": [20] * 15 + [3] * 25 + [20] * 5,
        "one_off": [5],
    }
    events = [
        make_event(name, day=day)
        for name, counts in daily_counts.items()
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    expected = [("page_view", day, 3, 20) for day in range(15, 40)] + [
        ("purchase", 10, 0, 9)
    ]
    actual = sorted(detect_outages(make_df(spark, "web_events", events)).collect())
    assert actual == [
        (name, FIRST_MONDAY + timedelta(days=day), *counts)
        for name, day, *counts in expected
    ]
