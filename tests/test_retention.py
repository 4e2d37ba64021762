"""Retention counts distinct users by days since first appearance."""

from clickhaven.operators.traffic import retention_report

DAY = 86_400_000
T = 1_772_668_800_000  # 2026-03-05 00:00 UTC
DDL = ("seq BIGINT, guid BIGINT, releasechannel STRING, devicetype STRING, timestamp BIGINT, "
       "registerTime BIGINT, firstAccessTime BIGINT")


def test_retention(spark):
    rows = [
        (1, 1, "a", "x", T + 10, T - DAY, 0),          # registered yesterday: 1 day
        (2, 1, "a", "x", T + 20, T - DAY, 0),          # same user again
        (2, 1, "a", "x", T + 20, T - DAY, 0),          # repeated delivery
        (3, 2, "a", "x", T + 30, 0, T - 7 * DAY),      # first seen a week ago: 7 days
        (4, 3, "a", "x", T + 40, T - 8 * DAY, 0),      # too old: no column
        (5, 4, None, "x", T + 50, 0, T + 1),           # new today: no column, group kept
        (6, None, "a", "x", T + 60, 0, T - DAY),       # unresolved user: left out
        (7, 5, "a", "x", T - DAY + 5, T - 2 * DAY, 0),  # not active on as_of
    ]
    df = spark.createDataFrame(rows, DDL)
    got = {(r.releasechannel, r.devicetype): r for r in retention_report(df, "2026-03-05").collect()}
    a = got[("a", "x")]
    assert (a.CALC_DATE, a.ret_1day, a.ret_7day, a.ret_2day) == ("2026-03-05", 1, 1, 0)
    assert got[(None, "x")].ret_1day == 0
    assert len(got) == 2
    events = {(r.releasechannel, r.devicetype): r for r in retention_report(df, "2026-03-05", count="events").collect()}
    assert events[("a", "x")].ret_1day == 2
    default_day = retention_report(df).first().CALC_DATE
    assert default_day == "2026-03-05"
