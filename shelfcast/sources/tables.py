"""A folder of input tables, one Parquet source per table name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import output_path
from shelfcast.sources import orders, schemas

ORDER_FEEDS = ("order_lines", "order_records")


class TableSet:
    """Typed access to the raw tables kept as ``<root>/<name>.parquet``.

    ``orders`` names another folder for the two order feeds.
    """

    def __init__(self, spark: SparkSession, root: str, orders: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders = orders

    @property
    def tag(self) -> str:
        """Short stable name of these input folders, so outputs of different inputs never mix."""
        return hashlib.sha1("\n".join(filter(None, (self.root, self.orders))).encode()).hexdigest()[:12]

    def output(self, *parts: str) -> str:
        """Path of an output derived from these inputs, under the session's shared folder."""
        return output_path(self.spark, "datasets", self.tag, *parts)

    def path(self, name: str) -> str:
        folder = self.orders if self.orders and name in ORDER_FEEDS else self.root
        return f"{folder}/{name}.parquet"

    def _read(self, name, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def order_lines(self) -> DataFrame:
        return orders.read_order_lines(self.spark, self.path("order_lines"))

    def order_records(self) -> DataFrame:
        return orders.read_order_records(self.spark, self.path("order_records"))

    def store_regions(self) -> DataFrame:
        return self._read("store_regions", schemas.STORE_REGIONS)

    def store_profiles(self) -> DataFrame:
        return self._read("store_profiles", schemas.STORE_PROFILES)

    def region_coords(self) -> DataFrame:
        return self._read("region_coords", schemas.REGION_COORDS)

    def holidays(self) -> DataFrame:
        return self._read("holidays", schemas.HOLIDAYS)

    def weather_archive(self) -> DataFrame:
        return self._read("weather_archive", schemas.WEATHER_ARCHIVE)

    def weather_forecasts(self) -> DataFrame:
        return self._read("weather_forecasts", schemas.WEATHER_FORECASTS)
