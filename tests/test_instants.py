"""Test timestamp parsing and launch delay calculation against hand-calculated results."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from missionlake.functions.instants import (
    parse_timestamp,
    spelled,
    utc_date,
    utc_week,
    utc_year,
    written_year,
)
from missionlake.functions.launches import launch_delay

PARSEABLE_TIMESTAMPS = {
    "2020-02-29": "2020-02-29T00:00:00",
    "2020-02-29T23:59:59": "2020-02-29T23:59:59",
    "2020-02-29T10:00:00.123456Z": "2020-02-29T10:00:00.123456",
    "2010-01-01T00:30:00+02:00": "2009-12-31T22:30:00",
    "2010-01-01T00:00:00.5-18:00": "2010-01-01T18:00:00.5",
    "1582-10-10": "1582-10-10T00:00:00",
}
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "today",
        "2020",
        "2020-02",
        "2021-02-29",
        "2020-2-9",
        "20200229T100000Z",
        "２０２０-02-29",
    ),
    *(
        " 2020-02-29",
        "2020-02-29\n",
        "2020-02-29Z",
        "2020-02-29 10:00:00",
        "2020-02-29T10:00",
    ),
    *(
        "2020-02-29T24:00:00",
        "2020-02-29T23:59:60",
        "2020-02-29T10:00:00.1234567",
        "2020-02-29T10:00:00z",
    ),
    *(
        "2020-02-29T10:00:00+18:01",
        "2020-02-29T10:00:00+01:60",
        "2020-02-29T10:00:00+0100",
    ),
]
EXPECTED_DELAYS = {
    ("2020-01-01T10:00:00.000Z", "2020-01-01T12:59:59.000Z"): 10_799,
    ("2020-01-02", "2020-01-01T00:00:00"): -86_400,
    ("2020-01-01T00:00:00Z", "2020-01-01T00:00:01.9Z"): 1,
    ("2020-01-01T00:00:00.5Z", "2020-01-01T00:00:00Z"): 0,
    ("2020-01-01T00:00:00+01:00", "2020-01-01T00:00:00-01:00"): 7200,
    ("2020-01-01", "2020-01-02T00:00:00Z"): None,
    ("", "2020-01-02"): None,
    (None, "2020-01-02"): None,
}


def test_parses_only_valid_dates_in_supported_formats(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in [*PARSEABLE_TIMESTAMPS, *UNPARSEABLE_TIMESTAMPS]],
        "text string",
    )
    actual = dict(
        input_df.select("text", F.unix_micros(parse_timestamp("text"))).collect()
    )
    since_epoch = {
        text: datetime.fromisoformat(utc) - datetime(1970, 1, 1)
        for text, utc in PARSEABLE_TIMESTAMPS.items()
    }
    assert actual == dict.fromkeys(UNPARSEABLE_TIMESTAMPS) | {
        t: delta // timedelta(microseconds=1) for t, delta in since_epoch.items()
    }


def test_delay_truncates_toward_zero_and_is_null_for_mixed_timezone_awareness(spark):
    input_df = spark.createDataFrame(
        list(EXPECTED_DELAYS), "static_fire_date_utc string, date_utc string"
    )
    assert {
        (static_fire, launch): delay
        for static_fire, launch, delay in input_df.select("*", launch_delay()).collect()
    } == EXPECTED_DELAYS


def test_date_parts_use_utc_except_local_year(spark):
    input_df = spark.sql("SELECT '1970-01-01T00:30:00+02:00' AS text").withColumn(
        "time", parse_timestamp("text")
    )
    date_parts = input_df.select(
        written_year("text"), utc_year("time"), utc_date("time"), utc_week("time")
    ).first()
    assert list(map(str, date_parts)) == ["1970", "1969", "1969-12-31", "1969-12-29"]


def test_formats_timestamps_with_microsecond_precision():
    assert spelled(1) == "1970-01-01T00:00:00.000001Z"
