"""Landed weather responses that are more or less than one JSON object."""

import datetime as dt

import pytest

from shelfcast.plans import weather
from shelfcast.sources.weather import decode_forecast, decode_weather_archive

AT = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
# A made-up response, and ways in which one may be damaged.
GOOD = '{"daily": {"time": ["2030-01-01"], "temperature_2m_max": [%s], "temperature_2m_min": [1], "precipitation_sum": [0]}}'
DAMAGED = [GOOD + " stray", GOOD + "}", GOOD + "]", GOOD + "," + GOOD, GOOD + ',"x":2', GOOD[:-1], "", "null", "[]", GOOD.replace('"', "'"), "x" + GOOD]


@pytest.mark.parametrize("decode", [decode_forecast, decode_weather_archive])
def test_only_whole_json_bodies_give_rows(spark, decode):
    bodies = [GOOD % 5, f" \n{GOOD % 6}\n ", None, *[b.replace("%s", "7") for b in DAMAGED]]
    rows = spark.createDataFrame([(f"r{i}", AT, b) for i, b in enumerate(bodies)], "region string, fetched_at timestamp, body string")
    assert sorted((r.region, r.temp_max) for r in decode(rows).collect()) == [("r0", 5.0), ("r1", 6.0)]


def test_a_second_body_of_the_same_time_is_taken_in(spark, tmp_path):
    def land(*temperatures):
        rows = [("r", AT, GOOD % t) for t in temperatures]
        spark.createDataFrame(rows, "region string, fetched_at timestamp, body string").write.mode("overwrite").parquet(f"{tmp_path}/weather_forecasts.parquet")
        return sorted(r.temp_max for r in weather.forecast_ingest(spark, str(tmp_path)).collect())

    assert land(5) == [5.0] and land(5, 6) == [5.0, 6.0] and land(5, 6) == [5.0, 6.0]
