"""Test timestamp, number and amount parsing. All malformed input here is synthetic."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from hotcells.analyses.hotspots import find_revenue_hotspots
from hotcells.functions.clock import to_event_time, to_wall_clock, epoch_second
from hotcells.functions.parsing import parse_amount, parse_number, parse_time
from hotcells.operators.points import PointColumns, classify_records, valid_points
from hotcells.runtime import session_settings
from tests.samples import (
    TRIP_SCHEMA,
    parse_datetime,
    create_df,
    collect_sorted_rows,
    make_trip,
)


def collect_parsed_values(spark, parser, texts):
    df = create_df(spark, ((text,) for text in texts), "text string")
    return dict(df.select("text", parser("text")).collect())


def reference_parse_number(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def test_parse_number_matches_reference_grammar(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("01.+-ed \t", repeat=size)
    ]
    texts += [
        "NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "0X1P3",
        "1f",
        "1e999",
        "1e-999",
        "１",
        "1_0",
        "1\n",
    ]
    assert collect_parsed_values(spark, parse_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.floats().map(repr) | st.text("0123456789.,+-eE "), min_size=40, max_size=60
    )
)
def test_parse_number_rounds_to_nearest_double(spark, texts):
    assert collect_parsed_values(spark, parse_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_parse_time_is_strict_and_preserves_wall_clock_time(spark):
    valid = {
        "2015-01-05 10:11:12": parse_datetime("2015-01-05 10:11:12"),
        "  2015-1-1 1:2:3 ": parse_datetime("2015-01-01 01:02:03"),
        "2016-02-29": parse_datetime("2016-02-29"),
        "2015-03-08 02:30:00": parse_datetime("2015-03-08 02:30:00"),
    }
    invalid = [
        *(
            None,
            "",
            "2015",
            "2015-01",
            "2015-01-32 10:00:00",
            "2015-02-29",
            "0000-01-01",
        ),
        *(
            "2015-01-01 24:00:00",
            "2015-01-01 10:00:60",
            "2015-01-01 10:00",
            "2015-01-01T10:00:00",
        ),
        *("2015-01-01 10:00:00 junk", "2015-01-01 10:00:00Z", "2015-01-01 10:00:00.5"),
        *("2015-01-01 10:00:00\n", "2015-01-01  10:00:00", "01/05/2015 10:00:00"),
    ]
    assert collect_parsed_values(
        spark, parse_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_amount_rounds_exact_decimal_to_cents(spark):
    expected_cents = {
        **{
            "1.005": 101,
            "-2.675": -268,
            "0.004999": 0,
            " 12.5 ": 1250,
            "1.2345e2": 12345,
            "5.": 500,
        },
        **{"1e-999999999": 0, "1e20": 10**22, "5,25": None, "NaN": None, None: None},
    }
    expected_cents |= {"1e24": 10**26, "-9e35": -9 * 10**37}
    amounts = collect_parsed_values(spark, parse_amount, expected_cents)
    assert {
        text: amount and amount * 100 for text, amount in amounts.items()
    } == expected_cents


def test_large_amounts_are_not_silently_dropped(spark):
    rows = [(*make_trip(1, "2015-01-05"), "1e24"), (*make_trip(2, "2015-01-20"), "5")]
    points_df = valid_points(
        create_df(spark, rows, f"{TRIP_SCHEMA}, total_amount string")
    )
    assert find_revenue_hotspots(points_df, k=1).first().block_revenue == 1e24
    with pytest.raises(PySparkException, match="too large"):
        collect_parsed_values(spark, parse_amount, ["1e36"])


def test_records_are_classified_as_ok_outside_or_malformed(spark):
    trips = [
        make_trip(1, "2015-01-05"),
        make_trip(2, "2015-01-05", ("0", "0")),
        make_trip(3, "2015-01-05", (" NaN", "40.7")),
        make_trip(4, "2015-01-32", ("0", "0")),
        make_trip(5, "2015-01-05", ("NaN", "")),
        make_trip(6, None, ("x", None)),
    ]
    assert collect_sorted_rows(
        classify_records(create_df(spark, trips, TRIP_SCHEMA)),
        "trip_id",
        "status",
        "reason",
    ) == [
        (1, "ok", None),
        (2, "outside", None),
        (3, "outside", None),
        (4, "malformed", "invalid time"),
        (5, "malformed", "invalid latitude"),
        (6, "malformed", "invalid time, invalid longitude, invalid latitude"),
    ]


def test_supports_custom_source_column_names(spark):
    source_df = create_df(
        spark,
        [("2015-01-05", "1.5", "2")],
        "`seen at.utc` string, lon string, LAT string",
    )
    points_df = valid_points(source_df, PointColumns("seen at.utc", "lon", "LAT"))
    assert collect_sorted_rows(points_df, "ts", "lon", "lat") == [
        (parse_datetime("2015-01-05"), 1.5, 2.0)
    ]


def test_missing_columns_fail_fast_with_column_names(spark):
    with pytest.raises(ValueError, match="pickup_longitude.*pickup_latitude"):
        valid_points(create_df(spark, [], "tpep_pickup_datetime string"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_conversions_ignore_session_time_zone(spark, zone):
    times = [
        parse_datetime("1969-12-31 23:59:59"),
        parse_datetime("2015-03-08 02:30:00"),
        parse_datetime("2015-11-01 01:30:00"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(spark, zip(times), "ts timestamp_ntz").withColumn(
            "instant", to_event_time("ts")
        )
        result = collect_sorted_rows(
            df.select(to_wall_clock("instant"), epoch_second("ts"))
        )
    assert result == [
        (time, (time - parse_datetime("1970-01-01")).total_seconds()) for time in times
    ]
