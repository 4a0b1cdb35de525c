"""One table of earnings for any mix of month, vendor, pick-up borough and payment type.

The trips are summed per month, vendor, zone and payment type first. These sums
are few, so looking up boroughs and adding up the subtotals of all sixteen mixes
costs next to nothing, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE, xsum
from meterwise.operators.cleaning import filter_moving

# What can be asked for, each with the flag that is true where all its values are summed.
DIMENSIONS = {"month": "all_months", "vendor_id": "all_vendors", "borough": "all_boroughs", "payment_type": "all_payments"}


def trip_earnings_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, earnings and earnings per mile of clean ``trips`` that moved, for every subset of ``DIMENSIONS``.

    A dimension that is summed over is NULL and its flag is true, which tells it from
    trips whose own value is NULL.
    """
    exact = {c: F.sum(F.col(c).try_cast(EXACT)).alias(c) for c in ("total_amount", "trip_distance")}
    per_zone = filter_moving(trips).groupBy("month", "vendor_id", "pu_location_id", "payment_type").agg(F.count("*").alias("trips"), *exact.values())
    placed = per_zone.join(zones.select(F.col("location_id").alias("pu_location_id"), "borough"), "pu_location_id", "left")
    amount, distance = (F.sum(c).cast("double") for c in exact)
    return placed.cube(*DIMENSIONS).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()),
        F.sum("trips").alias("trips"),
        amount.alias("earnings"),
        ratio(amount, distance).alias("earnings_per_mile"),
    )


def write_earnings_cube(spark: SparkSession, trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Write the summary as a new table at ``path``; returns it read back."""
    trip_earnings_cube(trips, zones).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# The same result as plain SQL over the delivered tables.
TRIP_EARNINGS_CUBE_SQL = f"""WITH {TRIPS_CTE}, {CLEAN_CTE},
placed AS (SELECT c.*, z.borough FROM clean c LEFT JOIN taxi_zones z ON z.location_id = c.pu_location_id WHERE c.trip_distance > 0)
SELECT month, vendor_id, borough, payment_type, GROUPING(month) = 1 AS all_months, GROUPING(vendor_id) = 1 AS all_vendors,
       GROUPING(borough) = 1 AS all_boroughs, GROUPING(payment_type) = 1 AS all_payments,
       COUNT(*) AS trips, {xsum("total_amount")} AS earnings, {xsum("total_amount")} / {xsum("trip_distance")} AS earnings_per_mile
FROM placed GROUP BY CUBE (month, vendor_id, borough, payment_type)"""
