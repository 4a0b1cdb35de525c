"""Shared pieces of the plain-SQL statements of the reports.

Each report module carries, beside its DataFrame code, a SQL statement
that states the same result over the delivered tables (``taxi_trips``,
``taxi_zones``, ``payment_codes``) for any SQL engine with common-table
expressions and window functions. The tests run them on DuckDB and
compare. These are the pieces they share: the trips table, the cleaned
trips, exact sums and the per vendor-month earnings ratio.
"""

from __future__ import annotations


def xsum(expr: str) -> str:
    """Exact (decimal) sum of a double expression, as a double."""
    return f"CAST(SUM(TRY_CAST({expr} AS DECIMAL(24,6))) AS DOUBLE)"


def xdec(expr: str) -> str:
    """An expression as an exact decimal."""
    return f"TRY_CAST({expr} AS DECIMAL(24,6))"


TRIP_COLS = "vendor_id, month, pickup_ts, dropoff_ts, trip_distance, pu_location_id, do_location_id, payment_type"

# The trips table: source columns renamed, month from the file.
TRIPS_CTE = """trips AS (
  SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(file_month AS INTEGER) AS month,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(PULocationID AS BIGINT) AS pu_location_id,
         CAST(DOLocationID AS BIGINT) AS do_location_id, CAST(payment_type AS BIGINT) AS payment_type,
         CAST(total_amount AS DOUBLE) AS total_amount
  FROM taxi_trips)"""

# Cleaned trips: valid payment, no-charge amounts zeroed, time order, non-negative amount and distance.
CLEAN_CTE = f"""clean AS (
  SELECT {TRIP_COLS},
         CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END AS total_amount
  FROM trips
  WHERE payment_type BETWEEN 1 AND 6 AND pickup_ts <= dropoff_ts
    AND (CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END) >= 0 AND trip_distance >= 0)"""

# Cleaned trips with card trips net of a 2% fee, rounded to cents on the exact amount.
FEE_CTE = f"""fee AS (
  SELECT {TRIP_COLS},
         CASE WHEN payment_type = 1
              THEN CAST(ROUND(CAST(total_amount AS DECIMAL(20,6)) * CAST(0.98 AS DECIMAL(3,2)), 2) AS DOUBLE)
              ELSE total_amount END AS total_amount
  FROM clean)"""

# Raw trips with card trips surcharged by 2%, unrounded.
SURCHARGE_CTE = f"""sur AS (
  SELECT {TRIP_COLS},
         CASE WHEN payment_type = 1 THEN total_amount * CAST(1.02 AS DOUBLE) ELSE total_amount END AS total_amount
  FROM trips)"""


def epm_cte(source: str, name: str = "epm") -> str:
    """Per vendor-month of ``source`` trips that moved: earnings, total_distance, earnings_per_mile."""
    return f"""{name} AS (
  SELECT vendor_id, month, {xsum("total_amount")} AS earnings, {xsum("trip_distance")} AS total_distance,
         {xsum("total_amount")} / NULLIF({xsum("trip_distance")}, 0) AS earnings_per_mile
  FROM {source} WHERE trip_distance > 0 GROUP BY vendor_id, month)"""


def ranking_select(source: str) -> str:
    """Every vendor ranked within each month by summed amount over summed distance of ``source``."""
    return f"""SELECT vendor_id, month, earnings_per_mile,
       CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY earnings_per_mile DESC NULLS LAST,
                                vendor_id ASC NULLS FIRST) AS BIGINT) AS rank
FROM (SELECT vendor_id, month, {xsum("total_amount")} / NULLIF({xsum("trip_distance")}, 0) AS earnings_per_mile
      FROM {source} GROUP BY vendor_id, month) r"""


def cancelled_above_select(source: str) -> str:
    """Cancelled trips per vendor-month of ``source`` for non-NULL vendors above the benchmark."""
    return f"""SELECT vendor_id, month, COUNT(*) AS cancelled_trips
FROM {source}
WHERE pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id
  AND vendor_id IN (SELECT vendor_id FROM {source}_epm WHERE vendor_id IS NOT NULL GROUP BY vendor_id
                    HAVING AVG(earnings_per_mile) > (SELECT AVG(earnings_per_mile) FROM {source}_epm))
GROUP BY vendor_id, month"""


def billable_rate_select(source: str, grouped: bool) -> str:
    """Mean per-trip amount per mile over billable ``source`` trips, per vendor-month or overall."""
    rate = "SUM(total_amount / trip_distance) / COUNT(*)"
    where = "WHERE payment_type <> 6 AND trip_distance > 0"
    if grouped:
        return f"SELECT vendor_id, month, {rate} AS mean_trip_rate FROM {source} {where} GROUP BY vendor_id, month"
    return f"SELECT {rate} AS overall_trip_rate FROM {source} {where}"


def void_ratio_select(source: str, null_vendor: bool = False) -> str:
    """Void odds of ``source`` vendor-months at or above the benchmark rate."""
    same = "IS NOT DISTINCT FROM" if null_vendor else "="
    return f"""SELECT v.vendor_id, v.month, v.voided, v.non_voided,
       CAST(v.voided AS DOUBLE) / NULLIF(CAST(v.non_voided AS DOUBLE), 0) AS void_ratio
FROM (SELECT vendor_id, month, COUNT(*) FILTER (WHERE payment_type = 6) AS voided,
             COUNT(*) FILTER (WHERE payment_type <> 6) AS non_voided
      FROM {source} GROUP BY vendor_id, month) v
JOIN ({billable_rate_select(source, True)}) r ON r.vendor_id {same} v.vendor_id AND r.month = v.month
WHERE r.mean_trip_rate >= ({billable_rate_select(source, False)})"""


def top_vendors_select(source: str) -> str:
    """The ten vendors per month with the largest exact summed distance of ``source``."""
    return f"""SELECT vendor_id, month, total_distance, rank FROM (
  SELECT vendor_id, month, total_distance,
         CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY total_distance DESC NULLS LAST,
                                  vendor_id ASC NULLS FIRST) AS BIGINT) AS rank
  FROM (SELECT vendor_id, month, {xsum("trip_distance")} AS total_distance FROM {source} GROUP BY vendor_id, month) d
) t WHERE rank <= 10"""


def top_mean_fare_select(source: str, null_vendor: bool = False) -> str:
    """Mean fare per billable trip of ``source`` for each month's ten furthest-driving vendors.

    With ``null_vendor`` all ten are there, also the NULL one and those without a billable trip.
    """
    join, same = ("LEFT JOIN", "IS NOT DISTINCT FROM") if null_vendor else ("JOIN", "=")
    return f"""SELECT t.vendor_id, t.month, f.mean_fare
FROM ({top_vendors_select(source)}) t
{join} (SELECT vendor_id, month, {xsum("total_amount")} / COUNT(*) AS mean_fare
      FROM {source} WHERE payment_type <> 6 AND trip_distance > 0 GROUP BY vendor_id, month) f
ON t.vendor_id {same} f.vendor_id AND t.month = f.month"""
