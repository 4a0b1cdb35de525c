"""How long vendors wait for their next fare where they dropped a passenger off.

The next fare of a drop-off is the vendor's first later pick-up in that zone.
Moments are looked through day by day, so the busiest vendor and zone fill no
task with more than the seconds of a day. What a day has no answer for is the
first pick-up of a later day, found among one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import wall_clock_micros
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE
from meterwise.operators.cleaning import filter_moving

PLACE = ["vendor_id", "zone"]


def wait_for_next_fare(trips: DataFrame) -> DataFrame:
    """Per drop-off zone of clean ``trips`` that moved: ``dropoffs``, those ``followed`` by a fare and the ``median_wait_minutes``.

    Trips without vendor do not count. A pick-up at the very moment of the drop-off
    is not a later one. The median is exact: waits are counted first, and a busy zone has
    short ones, so there are few different waits to keep.
    """
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("zone"), F.col("pickup_ts").alias("ts"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("do_location_id").alias("zone"), F.col("dropoff_ts").alias("ts"), F.lit(1).alias("dropoffs")),
    )
    moments = (
        filter_moving(trips)
        .where("vendor_id is not null")
        .select("vendor_id", F.explode(ends).alias("e"))
        .where("e.zone is not null")
        .groupBy("vendor_id", "e.zone", "e.ts")
        .agg(F.sum("e.dropoffs").alias("dropoffs"), F.count_if(F.col("e.dropoffs") == 0).alias("pickups"))
        .withColumn("day", F.col("ts").cast("date"))
        .withColumn("pickup", F.when(F.col("pickups") > 0, F.col("ts")))
    )
    later = Window.rowsBetween(Window.unboundedPreceding, -1)
    same_day = F.last("pickup", ignorenulls=True).over(later.partitionBy(*PLACE, "day").orderBy(F.desc("ts")))
    asked = moments.withColumn("next", same_day).where("dropoffs > 0")
    days = moments.groupBy(*PLACE, "day").agg(F.min("pickup").alias("first"))
    another_day = F.last("first", ignorenulls=True).over(later.partitionBy(*PLACE).orderBy(F.desc("day")))
    found = asked.join(days.withColumn("another", another_day), [*PLACE, "day"]).withColumn("next", F.coalesce("next", "another"))
    wait = (wall_clock_micros("next") - wall_clock_micros("ts")) / 60_000_000
    waits = found.groupBy(F.col("zone").alias("do_location_id"), wait.alias("wait")).agg(F.sum("dropoffs").alias("n"))
    return waits.groupBy("do_location_id").agg(
        F.sum("n").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("followed"),
        F.percentile("wait", F.lit(0.5), F.col("n")).alias("median_wait_minutes"),
    )


# The same result as plain SQL over the delivered trip table.
WAIT_FOR_NEXT_FARE_SQL = f"""WITH {TRIPS_CTE}, {CLEAN_CTE},
fares AS (SELECT * FROM clean WHERE trip_distance > 0 AND vendor_id IS NOT NULL),
waits AS (
  SELECT d.do_location_id, date_diff('microsecond', d.dropoff_ts, p.pickup_ts) / 60000000.0 AS wait
  FROM fares d ASOF LEFT JOIN (SELECT DISTINCT vendor_id, pu_location_id, pickup_ts FROM fares) p
    ON p.vendor_id = d.vendor_id AND p.pu_location_id = d.do_location_id AND d.dropoff_ts < p.pickup_ts
  WHERE d.do_location_id IS NOT NULL)
SELECT do_location_id, COUNT(*) AS dropoffs, COUNT(wait) AS followed, CAST(MEDIAN(wait) AS DOUBLE) AS median_wait_minutes
FROM waits GROUP BY do_location_id"""
