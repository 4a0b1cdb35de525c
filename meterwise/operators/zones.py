"""Reports by pick-up and drop-off zone, by payment method and by rate code.

Trips are first reduced to per-zone (or per-code) aggregates with
partial aggregation; only those small aggregates are joined to the
lookup tables. No trip row is ever joined or shuffled by zone, so the
strongly skewed airport and central zones cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE, xdec, xsum
from meterwise.operators.cleaning import filter_moving, is_cancelled

TOP_ROUTES = 10


def earnings_per_mile_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pick-up borough and month of moving trips: trips, earnings and earnings per mile.

    Trips with a NULL or unknown pick-up zone fall under borough NULL.
    Exact per-zone sums are regrouped by borough, so the result is exact.
    """
    per_zone = filter_moving(trips).groupBy("month", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").try_cast(EXACT)).alias("e"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).alias("d"),
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    return (
        per_zone.join(lookup, "pu_location_id", "left")
        .groupBy("borough", "month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("e").cast("double").alias("earnings"),
            F.sum("d").cast("double").alias("d"),
        )
        .select("borough", "month", "trips", "earnings", ratio("earnings", "d").alias("earnings_per_mile"))
    )


def payment_mix_by_month(trips: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Per month and payment code present (NULL its own row): description, trips and share of the month."""
    counts = trips.groupBy("month", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return (
        counts.join(payment_codes.select("payment_type", "description"), "payment_type", "left")
        .select(
            "month",
            "payment_type",
            "description",
            "trips",
            (F.col("trips") / month_total).alias("share"),
        )
    )


def rate_code_earnings(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Per rate code and month of moving trips: description, trips, earnings and earnings per mile.

    ``trips`` carries the ``rate_code`` column beside the trips table. A NULL
    code is its own row, and a code missing from ``rate_codes`` keeps a NULL
    description. Sums are exact, so the result does not depend on row order.
    """
    per_code = filter_moving(trips).groupBy("rate_code", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").try_cast(EXACT)).cast("double").alias("earnings"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).cast("double").alias("d"),
    )
    lookup = rate_codes.select(F.col("ratecode_id").cast("double").alias("rate_code"), "description")
    return per_code.join(lookup, "rate_code", "left").select(
        "rate_code", "description", "month", "trips", "earnings", ratio("earnings", "d").alias("earnings_per_mile")
    )


def cancelled_trips_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pick-up zone with a cancelled trip: zone, borough, cancelled trips and their share of the zone's trips.

    Both counts come from one grouped pass over the trips.
    """
    per_zone = (
        trips.groupBy("pu_location_id")
        .agg(
            F.count(F.when(is_cancelled(), 1)).alias("cancelled_trips"),
            F.count(F.lit(1)).alias("clean_trips"),
        )
        .where(F.col("cancelled_trips") > 0)
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "zone", "borough")
    return per_zone.join(lookup, "pu_location_id", "left").select(
        "pu_location_id",
        "zone",
        "borough",
        "cancelled_trips",
        (F.col("cancelled_trips") / F.col("clean_trips")).alias("share"),
    )


def top_routes_by_month(trips: DataFrame, zones: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """The ``n`` busiest pick-up to drop-off zone pairs of each month, with zone names.

    Ties go to the lower pick-up, then drop-off zone.
    """
    pairs = (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("month", "pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("trips"), "pu_location_id", "do_location_id")
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    pu = zones.select(F.col("location_id").alias("pu_location_id"), F.col("zone").alias("pu_zone"))
    do = zones.select(F.col("location_id").alias("do_location_id"), F.col("zone").alias("do_zone"))
    return (
        top.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .select(
            "month",
            F.col("rank").cast("long").alias("rank"),
            "pu_location_id",
            "do_location_id",
            "pu_zone",
            "do_zone",
            "trips",
        )
    )


def vendor_zone_coverage(trips: DataFrame) -> DataFrame:
    """Per vendor-month: number of distinct non-NULL pick-up zones, and trips."""
    return trips.groupBy("vendor_id", "month").agg(
        F.count_distinct("pu_location_id").alias("zones"),
        F.count(F.lit(1)).alias("trips"),
    )



def borough_cancellation_rate(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pick-up borough and month: clean trips, cancelled trips and the cancelled share.

    Trips with a NULL or unknown pick-up zone fall under borough NULL. Counts are
    taken per zone first and regrouped by borough after the lookup.
    """
    per_zone = trips.groupBy("month", "pu_location_id").agg(
        F.count(F.lit(1)).alias("clean_trips"), F.count(F.when(is_cancelled(), 1)).alias("cancelled_trips")
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    return (
        per_zone.join(lookup, "pu_location_id", "left")
        .groupBy("borough", "month")
        .agg(F.sum("clean_trips").alias("clean_trips"), F.sum("cancelled_trips").alias("cancelled_trips"))
        .withColumn("cancellation_rate", F.col("cancelled_trips") / F.col("clean_trips"))
    )


AIRPORT_SERVICE_ZONE = "Airports"


def airport_trip_earnings(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per vendor-month of moving trips: earnings per mile of airport pick-ups against all other pick-ups.

    Airport pick-ups are those in the Airports service zone. Exact sums are taken
    per vendor, month and zone, and regrouped after the zone lookup; a side with
    no trips has NULL values.
    """
    per_zone = filter_moving(trips).groupBy("vendor_id", "month", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").try_cast(EXACT)).alias("e"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).alias("d"),
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "service_zone")
    airport = F.coalesce(F.col("service_zone") == AIRPORT_SERVICE_ZONE, F.lit(False))
    grouped = (
        per_zone.join(lookup, "pu_location_id", "left")
        .groupBy("vendor_id", "month")
        .agg(
            F.sum(F.when(airport, F.col("trips")).otherwise(0)).alias("airport_trips"),
            F.sum(F.when(airport, F.col("e"))).cast("double").alias("ae"),
            F.sum(F.when(airport, F.col("d"))).cast("double").alias("ad"),
            F.sum(F.when(~airport, F.col("trips")).otherwise(0)).alias("other_trips"),
            F.sum(F.when(~airport, F.col("e"))).cast("double").alias("oe"),
            F.sum(F.when(~airport, F.col("d"))).cast("double").alias("od"),
        )
    )
    return grouped.select(
        "vendor_id",
        "month",
        "airport_trips",
        ratio("ae", "ad").alias("airport_earnings_per_mile"),
        "other_trips",
        ratio("oe", "od").alias("other_earnings_per_mile"),
    )



def zone_pair_earnings(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pick-up borough, drop-off borough and month of moving trips: trips, earnings and earnings per mile.

    Exact sums are taken per month and zone pair first (a bounded set: zones
    squared per month), then looked up and regrouped by borough pair, so no
    trip row is joined or shuffled by zone. A NULL or unknown zone falls under
    borough NULL on its side.
    """
    per_pair = filter_moving(trips).groupBy("month", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").try_cast(EXACT)).alias("e"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).alias("d"),
    )
    pu = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"))
    do = zones.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("do_borough"))
    return (
        per_pair.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .groupBy("pu_borough", "do_borough", "month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("e").cast("double").alias("earnings"),
            F.sum("d").cast("double").alias("d"),
        )
        .select(
            "pu_borough", "do_borough", "month", "trips", "earnings", ratio("earnings", "d").alias("earnings_per_mile")
        )
    )

# Plain-SQL statements of the same results over the delivered tables.
_WITH = f"WITH {TRIPS_CTE}, {CLEAN_CTE}"
EARNINGS_PER_MILE_BY_BOROUGH_SQL = f"""{_WITH}
SELECT z.borough, c.month, COUNT(*) AS trips, {xsum('c.total_amount')} AS earnings,
       {xsum('c.total_amount')} / NULLIF({xsum('c.trip_distance')}, 0) AS earnings_per_mile
FROM clean c LEFT JOIN taxi_zones z ON c.pu_location_id = z.location_id
WHERE c.trip_distance > 0 GROUP BY z.borough, c.month"""
PAYMENT_MIX_BY_MONTH_SQL = f"""WITH {TRIPS_CTE}
SELECT n.month, n.payment_type, p.description, n.trips,
       CAST(n.trips AS DOUBLE) / SUM(n.trips) OVER (PARTITION BY n.month) AS share
FROM (SELECT month, payment_type, COUNT(*) AS trips FROM trips GROUP BY month, payment_type) n
LEFT JOIN payment_codes p ON p.payment_type = n.payment_type"""
RATE_CODE_EARNINGS_SQL = f"""WITH rc AS (
  SELECT CAST(file_month AS INTEGER) AS month, CAST(RatecodeID AS DOUBLE) AS rate_code,
         CAST(payment_type AS BIGINT) AS payment_type, tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts, CAST(trip_distance AS DOUBLE) AS trip_distance,
         CASE WHEN CAST(payment_type AS BIGINT) = 3 THEN 0.0 ELSE CAST(total_amount AS DOUBLE) END AS total_amount
  FROM taxi_trips),
clean_rc AS (
  SELECT * FROM rc
  WHERE payment_type BETWEEN 1 AND 6 AND pickup_ts <= dropoff_ts AND total_amount >= 0 AND trip_distance >= 0)
SELECT c.rate_code, k.description, c.month, COUNT(*) AS trips, {xsum('c.total_amount')} AS earnings,
       {xsum('c.total_amount')} / NULLIF({xsum('c.trip_distance')}, 0) AS earnings_per_mile
FROM clean_rc c LEFT JOIN rate_codes k ON CAST(k.ratecode_id AS DOUBLE) = c.rate_code
WHERE c.trip_distance > 0 GROUP BY c.rate_code, k.description, c.month"""
CANCELLED_TRIPS_BY_ZONE_SQL = f"""{_WITH}
SELECT c.pu_location_id, z.zone, z.borough, c.cancelled_trips,
       CAST(c.cancelled_trips AS DOUBLE) / c.clean_trips AS share
FROM (SELECT pu_location_id,
             COUNT(*) FILTER (WHERE pickup_ts = dropoff_ts AND trip_distance = 0
                                    AND pu_location_id = do_location_id) AS cancelled_trips,
             COUNT(*) AS clean_trips
      FROM clean GROUP BY pu_location_id) c
LEFT JOIN taxi_zones z ON z.location_id = c.pu_location_id
WHERE c.cancelled_trips > 0"""
TOP_ROUTES_BY_MONTH_SQL = f"""{_WITH}
SELECT r.month, r.rank, r.pu_location_id, r.do_location_id, pz.zone AS pu_zone, dz.zone AS do_zone, r.trips
FROM (SELECT month, pu_location_id, do_location_id, trips,
             CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY trips DESC, pu_location_id, do_location_id)
                  AS BIGINT) AS rank
      FROM (SELECT month, pu_location_id, do_location_id, COUNT(*) AS trips FROM clean
            WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
            GROUP BY month, pu_location_id, do_location_id) p) r
LEFT JOIN taxi_zones pz ON pz.location_id = r.pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = r.do_location_id
WHERE r.rank <= {TOP_ROUTES}"""
VENDOR_ZONE_COVERAGE_SQL = f"""{_WITH}
SELECT vendor_id, month, COUNT(DISTINCT pu_location_id) AS zones, COUNT(*) AS trips
FROM clean GROUP BY vendor_id, month"""
BOROUGH_CANCELLATION_RATE_SQL = f"""{_WITH}
SELECT z.borough, c.month, COUNT(*) AS clean_trips,
       COUNT(*) FILTER (WHERE c.pickup_ts = c.dropoff_ts AND c.trip_distance = 0
                              AND c.pu_location_id = c.do_location_id) AS cancelled_trips,
       CAST(COUNT(*) FILTER (WHERE c.pickup_ts = c.dropoff_ts AND c.trip_distance = 0
                                   AND c.pu_location_id = c.do_location_id) AS DOUBLE) / COUNT(*) AS cancellation_rate
FROM clean c LEFT JOIN taxi_zones z ON z.location_id = c.pu_location_id
GROUP BY z.borough, c.month"""
_AIRPORT = f"COALESCE(z.service_zone = '{AIRPORT_SERVICE_ZONE}', FALSE)"
AIRPORT_TRIP_EARNINGS_SQL = f"""{_WITH}
SELECT c.vendor_id, c.month,
       COUNT(*) FILTER (WHERE {_AIRPORT}) AS airport_trips,
       CAST(SUM({xdec('c.total_amount')}) FILTER (WHERE {_AIRPORT}) AS DOUBLE)
         / NULLIF(CAST(SUM({xdec('c.trip_distance')}) FILTER (WHERE {_AIRPORT}) AS DOUBLE), 0)
         AS airport_earnings_per_mile,
       COUNT(*) FILTER (WHERE NOT {_AIRPORT}) AS other_trips,
       CAST(SUM({xdec('c.total_amount')}) FILTER (WHERE NOT {_AIRPORT}) AS DOUBLE)
         / NULLIF(CAST(SUM({xdec('c.trip_distance')}) FILTER (WHERE NOT {_AIRPORT}) AS DOUBLE), 0)
         AS other_earnings_per_mile
FROM clean c LEFT JOIN taxi_zones z ON z.location_id = c.pu_location_id
WHERE c.trip_distance > 0
GROUP BY c.vendor_id, c.month"""
ZONE_PAIR_EARNINGS_SQL = f"""{_WITH}
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, c.month, COUNT(*) AS trips,
       {xsum('c.total_amount')} AS earnings,
       {xsum('c.total_amount')} / NULLIF({xsum('c.trip_distance')}, 0) AS earnings_per_mile
FROM clean c
LEFT JOIN taxi_zones pz ON pz.location_id = c.pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = c.do_location_id
WHERE c.trip_distance > 0 GROUP BY pz.borough, dz.borough, c.month"""
