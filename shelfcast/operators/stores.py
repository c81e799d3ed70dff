"""Comparison of stores by the points of interest around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import RATIO_FIELDS as RATIOS

#: Distances this close count as equal.
TIE = 1e-6


def store_zone_consistency(profiles: DataFrame) -> DataFrame:
    """Stores whose surroundings resemble another zone's stores more than those of their own zone.

    ``profiles`` has one column per ratio. A zone's mix is the mean of its
    stores' ratios, weighted by their points of interest; the distance from a
    store is the sum of absolute differences. Stores without zone, ratios or
    points of interest are left out. There is one mix per zone, and every store
    carries them all while it is compared.
    """
    judged = profiles.where(" and ".join(f"{c} is not null" for c in ("zone", *RATIOS)) + " and total_poi > 0")
    mixes = (judged.groupBy("zone").agg(*[(F.sum(F.col(c).cast("double") * F.col("total_poi")) / F.sum("total_poi")).alias(c) for c in RATIOS])
             .agg(F.collect_list(F.struct("zone", *RATIOS))).scalar())

    def distance(mix: Column) -> Column:
        return sum((F.abs(F.col(c) - mix[c]) for c in RATIOS[1:]), F.abs(F.col(RATIOS[0]) - mix[RATIOS[0]]))

    near = F.transform("mixes", lambda m: F.struct(distance(m).alias("distance"), m["zone"].alias("zone")))
    compared = (judged.withColumn("mixes", mixes).select("store_id", "zone", "total_poi", near.alias("near"))
                .withColumn("own", F.filter("near", lambda n: n["zone"] == F.col("zone"))[0]["distance"])
                .withColumn("least", F.array_min("near")["distance"]))
    tied = F.filter("near", lambda n: n["distance"] <= F.col("least") + TIE)
    nearest = F.array_min(F.transform(tied, lambda n: F.struct(n["zone"].alias("zone"), n["distance"].alias("distance"))))
    return (compared.where(F.col("least") < F.col("own") - TIE).withColumn("nearest", nearest)
            .select("store_id", "zone", "total_poi", F.col("nearest.zone").alias("nearest_zone"),
                    F.col("own").alias("own_distance"), F.col("nearest.distance").alias("nearest_distance")))
