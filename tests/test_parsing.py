"""Action CSV and JSON log parsing, including malformed input made up for the test."""

import pytest

from clickhaven.sources.actions import parse_actions, parse_actions_strict
from clickhaven.sources.logs import parse_log_messages
from clickhaven.operators.cleaning import clean_events, props_to_json


def test_lenient_actions(spark):
    lines = ["1,2,e,3,app", "1,2,e,3", "", "u1,2.5,e,,APP", " 1,2,e,3, app", '1,2,e,3,"wx,app"', "1,2,e,3,x,y"]
    df = spark.createDataFrame(list(enumerate(lines)), "msg_id BIGINT, line STRING")
    got = [tuple(r) for r in parse_actions(df).orderBy("msg_id").collect()]
    assert got == [(0, 1, 2, "e", 3, "app"), (3, None, None, "e", None, "APP"),
                   (4, None, 2, "e", 3, " app"), (5, 1, 2, "e", 3, "wx,app")]


def test_strict_actions_fail(spark):
    ok = spark.createDataFrame([("1,2,e,3",)], "line STRING")
    assert parse_actions_strict(ok).collect()[0].guid == 1
    bad = spark.createDataFrame([("1,2,e,3",), ("1,2,e,3,app",)], "line STRING")
    with pytest.raises(Exception):
        parse_actions_strict(bad).count()


def test_json_messages(spark):
    values = [
        '{"deviceid": "d", "eventid": "e", "timestamp": 1700000000001, "properties": {"b": "1", "a": "x"}}',
        '{"deviceId": "D", "eventId": "E", "timeStamp": 1700000000002, "latitude": 1.5}',
        '{"deviceid": "low", "deviceId": "camel"}',
        'ping', '', '{"deviceid": "d"', '[1, 2]',
    ]
    df = spark.createDataFrame(list(enumerate(values)), "msg_id BIGINT, value STRING")
    got = {r.msg_id: r for r in parse_log_messages(df).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[1].deviceid == "D" and got[1].timestamp == 1700000000002 and got[1].longitude == 0.0
    assert got[2].deviceid == "low" and got[2].timestamp == 0 and got[2].properties is None
    assert props_to_json(parse_log_messages(df)).filter("msg_id = 0").first().propsJson == '{"a":"x","b":"1"}'


def test_clean_events(spark):
    rows = [("d", "e", 1000000000001, {}), ("\t", "e", 1700000000000, {}), ("d", " ", 1700000000000, {}),
            ("d", "e", 1000000000000, {}), ("d", "e", 1700000000000, None), ("d　", "e", 1700000000000, {}),
            (" ", "e", 1700000000000, {})]
    df = spark.createDataFrame(rows, "deviceid STRING, eventid STRING, timestamp BIGINT, properties MAP<STRING,STRING>")
    assert [r.deviceid for r in clean_events(df).collect()] == ["d", "d　"]


def test_time_columns(spark):
    from clickhaven.operators.cleaning import with_time_columns
    df = with_time_columns(spark.createDataFrame([(1_700_000_000_123,)], "t BIGINT"), "t")
    row = df.first()
    assert row.rt.timestamp() * 1000 == 1_700_000_000_123 and row.pt is not None


def test_log_messages_must_be_one_json_object(spark):
    from clickhaven.sources.logs import parse_log_messages

    # Made-up messages: those with an odd number are no single JSON object.
    values = ['{"deviceid":"a","timestamp":1.772409882744E12}', '{"deviceid":"x"} xyz', '{"deviceid":"b","properties":"text"}',
              '{"deviceid":"x"},{"deviceid":"y"}', '{"deviceid":null,"deviceId":"c","timestamp":5}', "{'deviceid':'x'}",
              "{}", "[1]", '{"deviceId":"d","properties":{"k":"v"}}', '{"deviceid":"x"', '{"timestamp":7}', "ping"]
    df = spark.createDataFrame(list(enumerate(values)) + [(99, None), (101, "")], "msg_id BIGINT, value STRING")
    found = {r.msg_id: r for r in parse_log_messages(df).collect()}
    assert sorted(found) == [0, 2, 4, 6, 8, 10]
    assert [found[k].deviceid for k in (0, 2, 4, 8)] == ["a", "b", None, "d"]
    assert [found[k].timestamp for k in (0, 4, 6, 10)] == [1772409882744, 5, 0, 7]
    assert found[8].properties == {"k": "v"}


@pytest.mark.parametrize("line", ["1,2,e,", "1,2.0,e,3", "x,2,e,3", "1,2,e,3,app"])
def test_strict_actions_fail_on_anything_but_plain_integers(spark, line):
    from clickhaven.sources.actions import parse_actions_strict

    good = spark.createDataFrame([("1,2,e,3",)], "line STRING")
    assert [tuple(r) for r in parse_actions_strict(good).collect()] == [(1, 2, "e", 3)]
    with pytest.raises(Exception):
        parse_actions_strict(spark.createDataFrame([(line,)], "line STRING")).collect()
