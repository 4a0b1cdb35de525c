"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters.

Each estimate is a mergeable sketch built map-side and merged after the
shuffle, so a hot group costs one small sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.cleaning import filter_moving
from meterwise.operators.joins import materialise

# HyperLogLog++ relative standard deviation. Even two deviations (0.02) stay within 5%; 0.01 also
# keeps the small per-vendor counts (tens of zones) within one zone of exact. The sketch is about 12 KB.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of n (0.1%, well inside 1%).
QUANTILE_ACCURACY = 1000


def approx_distinct_zones_per_vendor(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per vendor-month: estimated distinct non-NULL pick-up zones, and the exact trip count."""
    return trips.groupBy("vendor_id", "month").agg(
        F.approx_count_distinct("pu_location_id", rsd).alias("zones_estimate"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_distance_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: approximate median and 95th percentile of trip distance, and the exact trip count."""
    q = F.percentile_approx("trip_distance", [0.5, 0.95], accuracy)
    return (
        trips.groupBy("month")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("trips"))
        .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "trips")
    )


def approx_earnings_per_mile_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vendor over trips that moved: approximate 10th, 50th and 90th percentile of amount per mile."""
    rate = F.col("total_amount") / F.col("trip_distance")
    q = F.percentile_approx(rate, [0.1, 0.5, 0.9], accuracy)
    return (
        filter_moving(trips)
        .groupBy("vendor_id")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("trips"))
        .select("vendor_id", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"), "trips")
    )


def estimate_top_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pick-up zones holding at least ``share`` of all rows, with their trip counts.

    Zone ids come from a fixed set of a few hundred zones, so a grouped count
    with map-side partial aggregation already keeps at most one counter per
    zone in each task: memory is bounded by the zone set, not by the rows, and
    the counts are exact (an estimate with zero error). The per-zone counts
    (NULL zone included) are materialised once; the row total is their sum,
    a scalar subquery over that small table, so the trips are read once.
    """
    per_zone = materialise(trips.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips_estimate")))
    total = per_zone.agg(F.sum("trips_estimate")).scalar()
    return per_zone.where(
        F.col("pu_location_id").isNotNull() & (F.col("trips_estimate") >= total * F.lit(share))
    ).select("pu_location_id", "trips_estimate")


# Plain-SQL statement of the heavy-hitter report, whose counts are exact.
ESTIMATE_TOP_PICKUP_ZONES_SQL = """SELECT CAST(PULocationID AS BIGINT) AS pu_location_id, COUNT(*) AS trips_estimate
FROM taxi_trips WHERE PULocationID IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM taxi_trips)"""
