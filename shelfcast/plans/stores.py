"""Store dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stores as ops
from shelfcast.plans.common import tables, write_table
from shelfcast.sources import stores as src


def read_store_profiles(spark: SparkSession, root: str) -> DataFrame:
    return src.read_store_profiles(spark, tables(spark, root).path("store_profiles"))


def store_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Build and overwrite the store dimension; return it read back."""
    t = tables(spark, root)
    dim = src.store_dimension(t.store_regions(), t.store_profiles(), t.region_coords())
    cols = dim.columns
    return write_table(dim, t, "store_dimension").select(*cols)


def store_zone_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose zone label their surroundings contradict."""
    return ops.store_zone_consistency(read_store_profiles(spark, root))


# Reference SQL (DuckDB) of the store jobs.
READ_STORE_PROFILES_SQL = """
SELECT store_id, name, zone, ratios.residential AS residential, ratios.commercial AS commercial,
  ratios.industrial AS industrial, ratios.school AS school, ratios.office AS office, total_poi
FROM store_profiles
"""

STORE_DIMENSION_LOAD_SQL = """
WITH flat AS (""" + READ_STORE_PROFILES_SQL + """),
ids AS (SELECT store_id FROM store_regions UNION SELECT store_id FROM store_profiles)
SELECT i.store_id, r.region,
  CASE WHEN r.region IS NULL THEN NULL ELSE r.region IN (SELECT region FROM region_coords) END AS region_known,
  f.name, f.zone, f.residential, f.commercial, f.industrial, f.school, f.office, f.total_poi,
  CAST(f.residential + f.commercial + f.industrial + f.school + f.office AS INTEGER) AS ratio_sum
FROM ids i LEFT JOIN store_regions r ON i.store_id = r.store_id LEFT JOIN flat f ON i.store_id = f.store_id
"""

STORE_ZONE_CONSISTENCY_SQL = """
WITH flat AS (""" + READ_STORE_PROFILES_SQL + """),
judged AS (SELECT * FROM flat WHERE zone IS NOT NULL AND total_poi > 0
           AND residential + commercial + industrial + school + office IS NOT NULL),
mixes AS (
  SELECT zone AS other, sum(residential * total_poi) / sum(total_poi) AS a, sum(commercial * total_poi) / sum(total_poi) AS b,
    sum(industrial * total_poi) / sum(total_poi) AS c, sum(school * total_poi) / sum(total_poi) AS d,
    sum(office * total_poi) / sum(total_poi) AS e
  FROM judged GROUP BY zone),
near AS (
  SELECT store_id, zone, total_poi, other,
    abs(residential - a) + abs(commercial - b) + abs(industrial - c) + abs(school - d) + abs(office - e) AS distance
  FROM judged, mixes),
least AS (SELECT store_id, min(distance) AS least, min(distance) FILTER (WHERE zone = other) AS own FROM near GROUP BY store_id)
SELECT store_id, zone, total_poi, min(other) AS nearest_zone, own AS own_distance, arg_min(distance, other) AS nearest_distance
FROM near JOIN least USING (store_id) WHERE least < own - 0.000001 AND distance <= least + 0.000001
GROUP BY store_id, zone, total_poi, own
"""
