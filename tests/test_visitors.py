"""Visitors of any period from stored daily sets."""

from datetime import date

import pytest

from clickhaven.operators.visitors import daily_visitors, visitors_by_period

DAY = 86_400_000


def test_gaps_and_odd_ids(spark):
    rows = [(1, 0, "a"), (-5, 0, "a"), (0, 0, "a"), (40_000, 6 * DAY, "a"), (1, 7 * DAY, "a"), (None, 40 * DAY, "a"),
            (2**40, 41 * DAY, "b"), (1, None, "a")]
    daily = daily_visitors(spark.createDataFrame([(g, t, "e", c) for g, t, c in rows],
                                                 "guid LONG, action_time LONG, event_id STRING, channel STRING"))
    found = {((r.day - date(1970, 1, 1)).days, r.uv_1day, r.uv_7days, r.uv_30days)
             for r in visitors_by_period(daily).where("grouping = 'all'").collect()}
    assert found == {(0, 3, 3, 3), (6, 1, 4, 4), (7, 1, 2, 4), (40, 0, 0, 0), (41, 1, 1, 1)}
    assert visitors_by_period(daily, [2]).where("channel = 'b'").first().uv_2days == 1
