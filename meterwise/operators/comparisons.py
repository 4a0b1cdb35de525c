"""Reports that set two views of the same vendor-months side by side.

The raw reports and the cleaned ones define earnings differently; these
reports show where that matters, how each month compares with January, and
what implausibly fast trips do to a vendor's figures. Every one of them groups
the trips once; benchmarks are taken from the small table of vendor-months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, at_least, clearly_above, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE, billable_rate_select, xsum
from meterwise.operators.cleaning import amount_no_charge_zeroed, filter_moving, first_failed_rule, is_billable
from meterwise.operators.joins import materialise
from meterwise.operators.raw_reports import vendor_month_sums
from meterwise.schema import VENDOR_MONTH

# Faster than this on average, no taxi gets anywhere.
MAX_MILES_PER_HOUR = 100


def compare_months_with_january(trips: DataFrame) -> DataFrame:
    """Mean trip rate of every vendor-month of raw ``trips`` against January's rate over all vendors.

    ``void_ratio`` is given where the vendor-month keeps up with January; equal rates
    keep up.
    """
    sums = materialise(vendor_month_sums(trips).where("billable > 0").select(*VENDOR_MONTH, "billable", "rate_sum", "voided", "non_voided"))
    january = sums.where("month = 1").agg(F.try_divide(F.sum("rate_sum"), F.sum("billable"))).scalar()
    rates = sums.withColumn("mean_trip_rate", F.try_divide("rate_sum", "billable")).withColumn("january_rate", january)
    keeps_up = at_least("mean_trip_rate", "january_rate")
    return rates.select(
        *VENDOR_MONTH, "mean_trip_rate", "january_rate", keeps_up.alias("keeps_up"), F.when(keeps_up, ratio("voided", "non_voided")).alias("void_ratio")
    )


def reconcile_draft_and_final(trips: DataFrame) -> DataFrame:
    """Raw and cleaned earnings of every vendor-month, and which vendors each of them calls above average."""
    draft = is_billable()
    final = first_failed_rule().isNull() & (F.col("trip_distance") > 0)
    counts = {"draft_trips": draft, "final_trips": final, "shared_trips": draft & final}
    amount, distance = (F.sum(F.when(final, c.try_cast(EXACT))).cast("double") for c in (amount_no_charge_zeroed(), F.col("trip_distance")))
    vendor_months = trips.groupBy(*VENDOR_MONTH).agg(
        *(F.count_if(kind).alias(name) for name, kind in counts.items()),
        F.sum(F.when(draft, ratio("total_amount", "trip_distance"))).alias("rate_sum"),
        ratio(amount, distance).alias("earnings_per_mile"),
    )
    vendor_months = materialise(vendor_months.where("draft_trips > 0 OR final_trips > 0"))
    draft_mean = vendor_months.agg(F.try_divide(F.sum("rate_sum"), F.sum("draft_trips"))).scalar()
    final_mean = vendor_months.agg(F.avg("earnings_per_mile")).scalar()
    compared = (
        vendor_months.withColumn("mean_trip_rate", F.try_divide("rate_sum", "draft_trips"))
        .withColumn("vendor_mean", F.avg("earnings_per_mile").over(Window.partitionBy("vendor_id")))
        .withColumns({"draft_mean": draft_mean, "final_mean": final_mean})
    )
    return compared.select(
        *VENDOR_MONTH,
        *counts,
        "mean_trip_rate",
        "earnings_per_mile",
        at_least("mean_trip_rate", "draft_mean").alias("draft_above"),
        clearly_above("vendor_mean", "final_mean").alias("final_above"),
    )


def is_implausible() -> Column:
    """Whether a trip covered its distance in less time than the fastest taxi needs."""
    # Beyond a billion miles the distance only has to stay a valid length of time.
    seconds = F.least("trip_distance", F.lit(1e9)) * (3600 / MAX_MILES_PER_HOUR)
    return F.col("dropoff_ts") < F.col("pickup_ts") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def implausible_trip_impact(trips: DataFrame) -> DataFrame:
    """Earnings per mile of every vendor-month of clean ``trips``, with and without the implausibly fast ones."""
    moving = filter_moving(trips).withColumn("implausible", is_implausible())

    def earnings_per_mile(kept: Column) -> Column:
        amount, distance = (F.sum(F.when(kept, F.col(c).try_cast(EXACT))).cast("double") for c in ("total_amount", "trip_distance"))
        return ratio(amount, distance)

    return moving.groupBy(*VENDOR_MONTH).agg(
        F.count("*").alias("trips"),
        F.count_if("implausible").alias("implausible_trips"),
        earnings_per_mile(F.lit(True)).alias("earnings_per_mile"),
        earnings_per_mile(~F.col("implausible")).alias("plausible_earnings_per_mile"),
    )


# Plain-SQL statements of the same results over the delivered trip table.
COMPARE_MONTHS_WITH_JANUARY_SQL = f"""WITH {TRIPS_CTE},
january AS ({billable_rate_select("(SELECT * FROM trips WHERE month = 1) t", False)}),
voids AS (SELECT vendor_id, month, COUNT(*) FILTER (WHERE payment_type = 6) AS voided,
                 COUNT(*) FILTER (WHERE payment_type <> 6) AS non_voided FROM trips GROUP BY vendor_id, month)
SELECT r.vendor_id, r.month, r.mean_trip_rate, j.overall_trip_rate AS january_rate,
       r.mean_trip_rate >= j.overall_trip_rate * (1 - 1e-9) AS keeps_up,
       CASE WHEN r.mean_trip_rate >= j.overall_trip_rate * (1 - 1e-9) THEN v.voided / NULLIF(v.non_voided, 0) END AS void_ratio
FROM ({billable_rate_select("trips", True)}) r CROSS JOIN january j
JOIN voids v ON v.vendor_id IS NOT DISTINCT FROM r.vendor_id AND v.month = r.month"""
_FINAL = """payment_type BETWEEN 1 AND 6 AND pickup_ts <= dropoff_ts AND trip_distance > 0
  AND (payment_type = 3 OR total_amount >= 0)"""
_DRAFT = "payment_type <> 6 AND trip_distance > 0"
RECONCILE_DRAFT_AND_FINAL_SQL = f"""WITH {TRIPS_CTE},
vm AS (
  SELECT vendor_id, month, COUNT(*) FILTER (WHERE {_DRAFT}) AS draft_trips, COUNT(*) FILTER (WHERE {_FINAL}) AS final_trips,
         COUNT(*) FILTER (WHERE {_DRAFT} AND {_FINAL}) AS shared_trips,
         SUM(total_amount / trip_distance) FILTER (WHERE {_DRAFT}) AS rate_sum,
         {xsum(f"CASE WHEN {_FINAL} THEN CASE WHEN payment_type = 3 THEN 0 ELSE total_amount END END")}
           / {xsum(f"CASE WHEN {_FINAL} THEN trip_distance END")} AS earnings_per_mile
  FROM trips GROUP BY vendor_id, month HAVING draft_trips > 0 OR final_trips > 0)
SELECT vendor_id, month, draft_trips, final_trips, shared_trips, rate_sum / NULLIF(draft_trips, 0) AS mean_trip_rate, earnings_per_mile,
       rate_sum / NULLIF(draft_trips, 0) >= (SELECT SUM(rate_sum) / SUM(draft_trips) FROM vm) * (1 - 1e-9) AS draft_above,
       AVG(earnings_per_mile) OVER (PARTITION BY vendor_id) > (SELECT AVG(earnings_per_mile) FROM vm) * (1 + 1e-12) AS final_above
FROM vm"""
IMPLAUSIBLE_TRIP_IMPACT_SQL = f"""WITH {TRIPS_CTE}, {CLEAN_CTE},
moving AS (
  SELECT *, ROUND(trip_distance * 100) * 360000 > date_diff('microsecond', pickup_ts, dropoff_ts) AS implausible
  FROM clean WHERE trip_distance > 0)
SELECT vendor_id, month, COUNT(*) AS trips, COUNT(*) FILTER (WHERE implausible) AS implausible_trips,
       {xsum("total_amount")} / {xsum("trip_distance")} AS earnings_per_mile,
       {xsum("CASE WHEN NOT implausible THEN total_amount END")}
         / {xsum("CASE WHEN NOT implausible THEN trip_distance END")} AS plausible_earnings_per_mile
FROM moving GROUP BY vendor_id, month"""
