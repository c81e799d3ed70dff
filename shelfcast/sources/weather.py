"""Decoding of landed weather responses (JSON text) into typed rows.

A response's ``daily`` object holds parallel arrays, one entry per day.
Parsing is ``from_json`` with a declared schema; text that is not valid JSON
(including truncated bodies) parses to no ``daily`` and yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.schemas import ARCHIVE_BODY, FORECAST_BODY

ARCHIVE_MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "rain_mm": "precipitation_sum",
}
FORECAST_MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "rain_mm": "precipitation_sum",
    "rain_prob": "precipitation_probability_max",
    "weather_code": "weathercode",
}
FORECAST_SIZES = {
    "n_temp_max": "temperature_2m_max",
    "n_temp_min": "temperature_2m_min",
    "n_rain": "precipitation_sum",
    "n_prob": "precipitation_probability_max",
    "n_code": "weathercode",
}


def _daily(body: Column, schema: T.StructType) -> Column:
    """The ``daily`` object of a body that is one JSON object and nothing else."""
    # Spark stops reading where an object ends. Inside another one, text after the
    # body is either an error or hides the last field.
    whole = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit('],"end":1}')),
                        T.StructType([T.StructField("bodies", T.ArrayType(schema)), T.StructField("end", T.IntegerType())]),
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = (F.size(whole["bodies"]) == 1) & (whole["end"] == 1)
    return F.when(alone, whole["bodies"][0]["daily"])


def archive_status(archive: DataFrame) -> DataFrame:
    """Each archive payload with ``daily`` parsed and a ``problem`` (NULL when valid).

    Valid: parses as JSON, ``daily`` holds time and the three measures, all of
    one length.
    """
    d = F.col("_d")
    arrays = [d.getField("time")] + [d.getField(v) for v in ARCHIVE_MEASURES.values()]
    missing = F.lit(False)
    for a in arrays:
        missing = missing | a.isNull()
    n = F.array_size(d.getField("time"))
    unequal = F.lit(False)
    for a in arrays[1:]:
        unequal = unequal | (F.array_size(a) != n)
    problem = (F.when(d.isNull(), "no_daily_or_bad_json")
               .when(missing, "missing_array")
               .when(unequal, "unequal_lengths"))
    return archive.withColumn("_d", _daily(F.col("body"), ARCHIVE_BODY)).withColumn("problem", problem)


def union_weather(archive: DataFrame) -> DataFrame:
    """One row per position of every valid payload, tagged with region and fetched_at.

    Refetched months appear once per fetch; invalid payloads add nothing.
    """
    valid = archive_status(archive).where(F.col("problem").isNull())
    exploded = valid.select("region", "fetched_at", "body", "_d",
                            F.posexplode(F.col("_d").getField("time")).alias("_i", "_t"))
    return exploded.select(
        "region", "fetched_at", "body",
        F.try_to_date(F.col("_t")).alias("date"),
        *[F.get(F.col("_d").getField(src), F.col("_i")).alias(name) for name, src in ARCHIVE_MEASURES.items()],
    )


def decode_weather_archive(archive: DataFrame) -> DataFrame:
    """One weather row per (region, date); the latest fetch wins, ties to the greater body.

    ``max_by`` is a partial aggregate, so refetches are reduced map-side.
    """
    rows = union_weather(archive).where(F.col("date").isNotNull())
    latest = F.max_by(F.struct(*ARCHIVE_MEASURES), F.struct("fetched_at", "body"))
    return (rows.groupBy("region", "date").agg(latest.alias("_w"))
            .select("region", "date", *[F.col("_w").getField(c).alias(c) for c in ARCHIVE_MEASURES]))


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Invalid archive payloads with region, fetch time and the reason."""
    return (archive_status(archive).where(F.col("problem").isNotNull())
            .select("region", "start_date", "end_date", "fetched_at", "problem"))


def parse_forecast(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with the parsed ``daily`` struct as ``_d`` (NULL when unparseable)."""
    return forecasts.withColumn("_d", _daily(F.col("body"), FORECAST_BODY))


def decode_forecast(forecasts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per response and forecast day, with each measure's array size.

    Days run 0 .. L-1 where L is the longest measure array; a measure past its
    own end, or JSON null, is NULL. Responses without ``daily`` give no rows.
    ``carry`` names input columns to keep on every row (e.g. ``body``).
    """
    d = F.col("_d")
    sizes = {name: F.coalesce(F.array_size(d.getField(src)), F.lit(0)).cast("int")
             for name, src in FORECAST_SIZES.items()}
    parsed = parse_forecast(forecasts).where(d.isNotNull()).withColumns(sizes)
    longest = F.greatest(*[F.col(n) for n in FORECAST_SIZES])
    days = F.when(longest > 0, F.sequence(F.lit(0), longest - 1)).otherwise(F.array().cast("array<int>"))
    exploded = parsed.select("*", F.explode(days).alias("day_index"))
    i = F.col("day_index")
    return exploded.select(
        "region", "fetched_at", i.cast("int").alias("day_index"),
        F.try_to_date(F.get(d.getField("time"), i)).alias("forecast_date"),
        *[F.get(d.getField(src), i).alias(name) for name, src in FORECAST_MEASURES.items()],
        *FORECAST_SIZES, *carry,
    )


def forecast_parse_failures(forecasts: DataFrame) -> DataFrame:
    """Responses that are not JSON or hold no ``daily`` object."""
    return parse_forecast(forecasts).where(F.col("_d").isNull()).select("region", "fetched_at")
