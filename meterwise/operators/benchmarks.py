"""The earnings benchmark and the vendors above it, and their cancelled trips.

The overall benchmark is the unweighted mean of all vendor-month
earnings-per-mile ratios; a vendor's annual average is the unweighted
mean of its own monthly ratios. A vendor is *above average* when its
annual average is strictly greater than the benchmark, decided once for
the year.

All of it comes from one pass over the trips: one grouped aggregate per
vendor-month carries the moving trips' sums (and, for the cancellation
report, the count of cancelled trips; for what-if runs, the same sums
under card fees). The means are taken from that small table (which is
written to the shared checkpoint folder first where its users need
different columns of it, as Spark would group the trips twice otherwise): the annual means grouped by vendor, the
benchmark as a global aggregate inlined as a scalar subquery. No value
travels through Python, and no task ever holds all vendor-months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, clearly_above, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIP_COLS, TRIPS_CTE, cancelled_above_select, epm_cte
from meterwise.operators.cleaning import is_cancelled
from meterwise.operators.earnings import earnings_per_mile
from meterwise.operators.joins import materialise
from meterwise.operators.pricing import card_fee_amount
from meterwise.schema import VENDOR_MONTH


def earnings_sums(trips: DataFrame, fees: Mapping[str, float] | None = None) -> DataFrame:
    """Per vendor-month, in one grouped pass: exact sums of amount and distance over moving trips
    (``moving_earnings``, ``moving_distance``) and over all trips (``earnings``, ``total_distance``),
    and ``cancelled_trips``. For each ``prefix -> rate`` of ``fees`` the two amount sums are repeated
    with card trips net of that fee (``{prefix}moving_earnings``, ``{prefix}earnings``).
    """
    moving = F.col("trip_distance") > 0
    amounts = {"": F.col("total_amount")}
    for prefix, rate in (fees or {}).items():
        amounts[prefix] = card_fee_amount(rate)
    sums = []
    for prefix, amount in amounts.items():
        exact = amount.try_cast(EXACT)
        sums.append(F.sum(F.when(moving, exact)).cast("double").alias(f"{prefix}moving_earnings"))
        sums.append(F.sum(exact).cast("double").alias(f"{prefix}earnings"))
    return trips.groupBy(*VENDOR_MONTH).agg(
        *sums,
        F.sum(F.when(moving, F.col("trip_distance").try_cast(EXACT))).cast("double").alias("moving_distance"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).cast("double").alias("total_distance"),
        F.count(F.when(is_cancelled(), 1)).alias("cancelled_trips"),
    )


def _with_epm(sums: DataFrame, prefix: str) -> DataFrame:
    return sums.withColumn("earnings_per_mile", ratio(f"{prefix}moving_earnings", "moving_distance"))


def vendors_above_from_sums(sums: DataFrame, prefix: str = "") -> DataFrame:
    """Per vendor with a moving trip: annual_avg and overall_avg, from ``earnings_sums``.

    The overall mean is a global aggregate (partial per task, so no task sees
    all vendor-months) inlined as a scalar; the annual means are a grouped
    aggregate by vendor. Both need the same columns of ``sums``, so Spark computes it once.
    A vendor-month with no moving trip has a NULL ratio, which neither mean counts.
    """
    epm = _with_epm(sums, prefix)
    overall = epm.agg(F.avg("earnings_per_mile")).scalar()
    return (
        epm.groupBy("vendor_id")
        .agg(F.avg("earnings_per_mile").alias("annual_avg"))
        .where(F.col("annual_avg").isNotNull())
        .withColumn("overall_avg", overall)
    )


def cancelled_from_sums(sums: DataFrame, prefix: str = "") -> DataFrame:
    """Cancelled trips per vendor-month of non-NULL vendors above the benchmark, from ``earnings_sums``.

    Only vendor-month rows are read and joined; pass a materialised ``sums``.
    """
    above = (
        vendors_above_from_sums(sums, prefix)
        .where(F.col("vendor_id").isNotNull() & (clearly_above("annual_avg", "overall_avg")))
        .select("vendor_id")
    )
    return (
        sums.where(F.col("cancelled_trips") > 0)
        .join(above, "vendor_id", "left_semi")
        .select(*VENDOR_MONTH, "cancelled_trips")
    )


def overall_avg_earnings(trips: DataFrame) -> DataFrame:
    """One row: the unweighted mean of all vendor-month earnings-per-mile ratios (NULL if none)."""
    return earnings_per_mile(trips).agg(F.avg("earnings_per_mile").alias("overall_avg"))


def vendor_annual_avg(trips: DataFrame) -> DataFrame:
    """Per vendor (NULL included): the unweighted mean of its monthly ratios."""
    return earnings_per_mile(trips).groupBy("vendor_id").agg(F.avg("earnings_per_mile").alias("annual_avg"))


def attach_overall_avg(trips: DataFrame) -> DataFrame:
    """Per vendor with a moving trip: annual_avg and the overall benchmark.

    The trips are grouped once by vendor and month; both means share that result.
    """
    return vendors_above_from_sums(earnings_sums(trips))


def vendors_above_avg(trips: DataFrame) -> DataFrame:
    """Vendors whose annual average is strictly above the benchmark (NULL vendor included if it is)."""
    return attach_overall_avg(trips).where(clearly_above("annual_avg", "overall_avg"))


def trips_of_above_avg_vendors(trips: DataFrame) -> DataFrame:
    """Trips (any distance, repeats kept) of non-NULL vendors above the benchmark.

    The vendor list meets the trips in a semi join; Spark broadcasts the list if it
    turns out small enough.
    """
    vendors = vendors_above_avg(trips).where(F.col("vendor_id").isNotNull()).select("vendor_id")
    return trips.join(vendors, "vendor_id", "left_semi")


def cancelled_trips_above_avg(trips: DataFrame) -> DataFrame:
    """Cancelled trips per vendor-month of the non-NULL vendors above the benchmark.

    The trips are read once: cancellations are counted in the same
    vendor-month aggregate that yields the benchmark, and that small table is
    written to the shared checkpoint folder before the means and the semi join
    use it. No trip is joined or shuffled by vendor.
    """
    return cancelled_from_sums(materialise(earnings_sums(trips)))


# Plain-SQL statements of the same results over the delivered trip table.
_WITH = f"WITH {TRIPS_CTE}, {CLEAN_CTE}, {epm_cte('clean', 'clean_epm')}"
_BENCH = (
    "SELECT vendor_id, AVG(earnings_per_mile) AS annual_avg, "
    "(SELECT AVG(earnings_per_mile) FROM clean_epm) AS overall_avg FROM clean_epm GROUP BY vendor_id"
)
OVERALL_AVG_EARNINGS_SQL = f"{_WITH} SELECT AVG(earnings_per_mile) AS overall_avg FROM clean_epm"
VENDOR_ANNUAL_AVG_SQL = f"{_WITH} SELECT vendor_id, AVG(earnings_per_mile) AS annual_avg FROM clean_epm GROUP BY vendor_id"
ATTACH_OVERALL_AVG_SQL = f"{_WITH} {_BENCH}"
VENDORS_ABOVE_AVG_SQL = f"{_WITH} SELECT * FROM ({_BENCH}) b WHERE annual_avg > overall_avg"
TRIPS_OF_ABOVE_AVG_VENDORS_SQL = f"""{_WITH}
SELECT {TRIP_COLS}, total_amount FROM clean
WHERE vendor_id IN (SELECT vendor_id FROM ({_BENCH}) b WHERE annual_avg > overall_avg AND vendor_id IS NOT NULL)"""
CANCELLED_TRIPS_ABOVE_AVG_SQL = f"{_WITH} {cancelled_above_select('clean')}"
