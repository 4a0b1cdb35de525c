"""How busy vendors are: the most trips they have under way at one moment, and how many at each pick-up.

Every pick-up adds a trip under way and every drop-off takes one away. Changes
of the same moment are summed first. The running count is taken within each
day, and the days of a vendor-month are then put in a row, so no task holds
more than a day of one vendor however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE, xsum
from meterwise.operators.cleaning import is_cancelled
from meterwise.schema import VENDOR_MONTH


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per vendor-month of clean ``trips``: ``peak_trips``, the earliest ``peak_ts`` and ``earnings_per_taxi``.

    A trip is under way from its pick-up up to, but not including, its drop-off. A
    vendor-month whose trips take no time has a peak of 0 and no other values.
    """
    changes = F.array(
        F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("change"), F.col("total_amount").try_cast(EXACT).alias("amount")),
        F.struct(F.col("dropoff_ts").alias("ts"), F.lit(-1).alias("change"), F.lit(None).cast(EXACT).alias("amount")),
    )
    moments = (
        trips.select(*VENDOR_MONTH, F.explode(changes).alias("c"))
        .groupBy(*VENDOR_MONTH, "c.ts")
        .agg(F.sum("c.change").alias("change"), F.sum("c.amount").alias("amount"))
        .withColumn("day", F.col("ts").cast("date"))
    )
    in_day = Window.partitionBy(*VENDOR_MONTH, "day").orderBy("ts")
    days = moments.withColumn("under_way", F.sum("change").over(in_day)).groupBy(*VENDOR_MONTH, "day").agg(
        # The smallest of these has the most trips under way, and of equals the earliest moment.
        F.min(F.struct((-F.col("under_way")).alias("fewer"), "ts")).alias("peak"),
        F.sum("change").alias("change"),
        F.sum("amount").alias("amount"),
    )
    carried_over = F.sum("change").over(Window.partitionBy(*VENDOR_MONTH).orderBy("day")) - F.col("change")
    peaks = days.withColumn("carried_over", carried_over).groupBy(*VENDOR_MONTH).agg(
        F.min(F.struct((F.col("peak.fewer") - F.col("carried_over")).alias("fewer"), "peak.ts")).alias("peak"),
        F.sum("amount").cast("double").alias("earnings"),
    )
    top = -F.col("peak.fewer")
    return peaks.select(
        *VENDOR_MONTH, top.alias("peak_trips"), F.when(top > 0, F.col("peak.ts")).alias("peak_ts"), ratio("earnings", top).alias("earnings_per_taxi")
    )


def cancellations_under_load(trips: DataFrame) -> DataFrame:
    """Whether vendors cancel when they are busy: trips under way at cancelled and at other pick-ups of clean ``trips``.

    A trip's load is the number of the vendor's trips, from any month's file, that began
    before its pick-up and end after it. The means are NULL where there are no such trips.

    Begins and ends of a moment are summed first. The running count is taken within each
    day of a vendor and carried over from its earlier days, of which there is one row each.
    """
    takes_time = F.when(F.col("pickup_ts") < F.col("dropoff_ts"), 1).otherwise(0)
    cancelled = F.coalesce(is_cancelled(), F.lit(False))
    nothing = F.lit(None)
    # Of a moment, ends come first, then the question how many are under way, then begins.
    events = F.array(
        F.struct(F.col("dropoff_ts").alias("ts"), F.lit(0).alias("phase"), nothing.cast("int").alias("month"), nothing.cast("boolean").alias("cancelled"), (-takes_time).alias("change")),
        F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("phase"), F.col("month"), cancelled.alias("cancelled"), F.lit(0).alias("change")),
        F.struct(F.col("pickup_ts").alias("ts"), F.lit(2).alias("phase"), nothing.cast("int").alias("month"), nothing.cast("boolean").alias("cancelled"), takes_time.alias("change")),
    )
    moments = (
        trips.select("vendor_id", F.explode(events).alias("e"))
        .groupBy("vendor_id", "e.ts", "e.phase", "e.month", "e.cancelled")
        .agg(F.sum("e.change").alias("change"), F.count("*").alias("trips"))
        .withColumn("day", F.datediff("ts", F.lit("1970-01-01")))
    )
    under_way = F.sum("change").over(Window.partitionBy("vendor_id", "day").orderBy("ts", "phase"))
    days = moments.withColumn("load", F.col("trips") * under_way).groupBy("vendor_id", "day", "month", "cancelled").agg(
        F.sum("change").alias("change"), F.sum("trips").alias("trips"), F.sum("load").alias("load")
    )
    carried_over = F.coalesce(F.sum("change").over(Window.partitionBy("vendor_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    loads = days.withColumn("load", F.col("load") + F.col("trips") * carried_over).where("month is not null")

    def sums(which: str, name: str) -> list[Column]:
        n, load = (F.sum(F.when(F.expr(which), F.col(c)).otherwise(0)) for c in ("trips", "load"))
        return [n.alias(f"{name}_trips"), ratio(load, n).alias(f"{name}_load")]

    found = loads.groupBy(*VENDOR_MONTH).agg(*sums("cancelled", "cancelled"), *sums("NOT cancelled", "other"))
    return found.select(*VENDOR_MONTH, "cancelled_trips", "other_trips", "cancelled_load", "other_load")


# The same results as plain SQL over the delivered trip table, exact copies of a record counted once.
CANCELLATIONS_UNDER_LOAD_SQL = f"""WITH {TRIPS_CTE.replace("FROM taxi_trips", "FROM (SELECT DISTINCT * FROM taxi_trips) r")}, {CLEAN_CTE},
numbered AS (SELECT *, ROW_NUMBER() OVER () AS trip,
                    COALESCE(pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id, FALSE) AS cancelled FROM clean),
loads AS (
  SELECT a.trip, COUNT(b.trip) AS load FROM numbered a
  LEFT JOIN numbered b ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND b.pickup_ts < a.pickup_ts AND b.dropoff_ts > a.pickup_ts
  GROUP BY a.trip)
SELECT vendor_id, month, COUNT(*) FILTER (WHERE cancelled) AS cancelled_trips, COUNT(*) FILTER (WHERE NOT cancelled) AS other_trips,
       AVG(load) FILTER (WHERE cancelled) AS cancelled_load, AVG(load) FILTER (WHERE NOT cancelled) AS other_load
FROM numbered JOIN loads USING (trip) GROUP BY vendor_id, month"""
PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {TRIPS_CTE.replace("FROM taxi_trips", "FROM (SELECT DISTINCT * FROM taxi_trips) r")}, {CLEAN_CTE},
moments AS (
  SELECT vendor_id, month, ts, SUM(change) AS change
  FROM (SELECT vendor_id, month, pickup_ts AS ts, 1 AS change FROM clean
        UNION ALL SELECT vendor_id, month, dropoff_ts, -1 FROM clean) c GROUP BY vendor_id, month, ts),
running AS (SELECT *, SUM(change) OVER (PARTITION BY vendor_id, month ORDER BY ts) AS under_way FROM moments),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_id, month ORDER BY under_way DESC, ts) AS place FROM running),
earned AS (SELECT vendor_id, month, {xsum("total_amount")} AS earnings FROM clean GROUP BY vendor_id, month)
SELECT r.vendor_id, r.month, CAST(r.under_way AS BIGINT) AS peak_trips,
       CASE WHEN r.under_way > 0 THEN r.ts END AS peak_ts, e.earnings / NULLIF(r.under_way, 0) AS earnings_per_taxi
FROM ranked r JOIN earned e ON r.vendor_id IS NOT DISTINCT FROM e.vendor_id AND r.month = e.month
WHERE r.place = 1"""
