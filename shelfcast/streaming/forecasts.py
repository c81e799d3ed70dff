"""Latest forecast per region and target day, maintained from a stream of responses.

Each micro-batch decodes its responses and leaves, per (region,
forecast_date), the forecast with the latest ``fetched_at`` (ties to the
greater body text); readers choose among the batches likewise. Choosing the maximum is order-independent and idempotent,
so replays, restarts and late or repeated fetches all converge on the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.schemas import WEATHER_FORECASTS
from shelfcast.sources.weather import decode_forecast
from shelfcast.streaming.batches import store_batches

MEASURES = ("temp_max", "temp_min", "rain_mm", "rain_prob", "weather_code")
KEYS = ("region", "forecast_date")


def latest_positions(rows: DataFrame) -> DataFrame:
    """The row of the latest fetch per (region, forecast_date)."""
    others = [c for c in rows.columns if c not in KEYS]
    best = F.max_by(F.struct(*others), F.struct("fetched_at", "body"))
    return rows.groupBy(*KEYS).agg(best.alias("_v")).select(*KEYS, "_v.*")


def _positions(responses: DataFrame) -> DataFrame:
    rows = decode_forecast(responses, carry=("body",)).where(F.col("forecast_date").isNotNull())
    return latest_positions(rows.select(*KEYS, "fetched_at", "body", F.col("day_index").cast("int").alias("lead_days"), *MEASURES))


def maintain_latest_forecasts(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Bring the table up to date with newly landed forecast files."""
    store_batches(spark.readStream.schema(WEATHER_FORECASTS).parquet(source), _positions, table, checkpoint)


def read_latest_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """Current table: one row per (region, forecast_date) from its latest fetch."""
    return latest_positions(spark.read.parquet(table).drop("batch")).select(*KEYS, "fetched_at", "lead_days", *MEASURES)
