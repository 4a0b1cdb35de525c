"""Reports on raw trips: per-trip rates, voided trips and the top ten by distance.

These reports read the trips as received, with no cleaning. A trip is
*billable* when it is not voided and moved. The mean per-trip rate of a
set of billable trips is the sum of each trip's amount per mile divided
by the number of trips (a NULL amount adds nothing but still counts),
and the year's benchmark is the same formula over every billable trip.
Each report is one grouped pass; per-month and per-vendor questions are
group keys and window partitions, never loops.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, at_least, exact_sum, ratio
from meterwise.functions.sql_text import (
    TRIPS_CTE,
    billable_rate_select,
    top_mean_fare_select,
    top_vendors_select,
    void_ratio_select,
    xsum,
)
from meterwise.operators.cleaning import filter_billable, is_billable
from meterwise.operators.joins import materialise
from meterwise.operators.pricing import card_surcharge_amount
from meterwise.schema import VENDOR_MONTH, VOIDED

TOP_N = 10


def _mean_trip_rate() -> Column:
    return F.try_divide(F.sum(ratio("total_amount", "trip_distance")), F.count(F.lit(1)))


def mean_trip_rate(trips: DataFrame) -> DataFrame:
    """Per vendor-month with a billable trip: mean of per-trip amount per mile."""
    return filter_billable(trips).groupBy(*VENDOR_MONTH).agg(_mean_trip_rate().alias("mean_trip_rate"))


def overall_trip_rate(trips: DataFrame) -> DataFrame:
    """One row: the mean per-trip rate over every billable trip of the period, weighted by trip."""
    return filter_billable(trips).agg(_mean_trip_rate().alias("overall_trip_rate"))


def vendor_month_sums(trips: DataFrame, surcharges: Mapping[str, float] | None = None) -> DataFrame:
    """Everything the raw-trip reports need, per vendor-month, in one grouped pass.

    Columns: ``billable`` (billable trips), ``rate_sum`` (sum of their amount
    per mile), ``fare_sum`` (exact sum of their amounts), ``total_distance``
    (exact, over all rows), ``voided`` and ``non_voided``. For each
    ``prefix -> rate`` of ``surcharges``, ``{prefix}rate_sum`` and
    ``{prefix}fare_sum`` repeat the sums with card trips surcharged.
    """
    billable = is_billable()
    amounts = {"": F.col("total_amount")}
    for prefix, rate in (surcharges or {}).items():
        amounts[prefix] = card_surcharge_amount(rate)
    sums = []
    for prefix, amount in amounts.items():
        sums.append(F.sum(F.when(billable, F.try_divide(amount, F.col("trip_distance")))).alias(f"{prefix}rate_sum"))
        sums.append(F.sum(F.when(billable, amount.try_cast(EXACT))).alias(f"{prefix}fare_sum"))
    return trips.groupBy(*VENDOR_MONTH).agg(
        F.count(F.when(billable, 1)).alias("billable"),
        *sums,
        exact_sum("trip_distance").alias("total_distance"),
        F.count(F.when(F.col("payment_type") == VOIDED, 1)).alias("voided"),
        F.count(F.when(F.col("payment_type") != VOIDED, 1)).alias("non_voided"),
    )


def above_rate_from_sums(sums: DataFrame, prefix: str = "") -> DataFrame:
    """Vendor-months at or above the period's rate, from ``vendor_month_sums``.

    The period's rate (all per-trip rates over all billable trips) is a global
    aggregate of the vendor-month sums, partial per task, inlined as a scalar
    subquery; no trip is read again. ``sums`` is read twice, so pass a
    materialised table.
    """
    bench = sums.agg(F.try_divide(F.sum(f"{prefix}rate_sum"), F.sum("billable"))).scalar()
    return sums.withColumn("mean_trip_rate", F.try_divide(F.col(f"{prefix}rate_sum"), F.col("billable"))).where(
        (F.col("billable") > 0) & at_least("mean_trip_rate", bench)
    )


def void_ratio_from_sums(sums: DataFrame, prefix: str = "") -> DataFrame:
    """Void odds of qualifying vendor-months, the NULL vendor's included, from ``vendor_month_sums``."""
    return above_rate_from_sums(sums, prefix).select(
        *VENDOR_MONTH,
        "voided",
        "non_voided",
        ratio(F.col("voided").cast("double"), F.col("non_voided").cast("double")).alias("void_ratio"),
    )


def top_mean_fare_from_sums(sums: DataFrame, prefix: str = "", n: int = TOP_N) -> DataFrame:
    """Mean fare per billable trip of each month's ``n`` furthest-driving vendors, from ``vendor_month_sums``.

    The NULL vendor may be among them; a vendor without a billable trip has a NULL mean.
    """
    return _ranked_by_distance(sums, n).select(
        *VENDOR_MONTH, "billable", F.try_divide(F.col(f"{prefix}fare_sum").cast("double"), F.col("billable")).alias("mean_fare")
    )


def vendor_months_above_rate(trips: DataFrame, benchmark: DataFrame | None = None) -> DataFrame:
    """Vendor-months whose mean per-trip rate is at or above the benchmark rate (inclusive).

    The benchmark is the overall rate of ``benchmark``, by default the same
    trips, in which case one grouped pass answers it (its small vendor-month
    table is written to the shared checkpoint folder and read for both the
    rates and the benchmark); another benchmark set is a scalar subquery over
    that set.
    """
    if benchmark is None:
        return above_rate_from_sums(materialise(vendor_month_sums(trips))).select(*VENDOR_MONTH, "mean_trip_rate")
    bench = overall_trip_rate(benchmark).scalar()
    return mean_trip_rate(trips).where(at_least("mean_trip_rate", bench))


def void_counts(trips: DataFrame) -> DataFrame:
    """Per vendor-month: voided (payment type 6) and non-voided trips; a NULL type is in neither."""
    return trips.groupBy(*VENDOR_MONTH).agg(
        F.count(F.when(F.col("payment_type") == VOIDED, 1)).alias("voided"),
        F.count(F.when(F.col("payment_type") != VOIDED, 1)).alias("non_voided"),
    )


def void_ratio_above_avg(trips: DataFrame, benchmark: DataFrame | None = None) -> DataFrame:
    """Voided-to-non-voided odds of the vendor-months at or above the benchmark rate.

    With the default benchmark, the counts, the rates and the benchmark all come
    from one grouped pass, materialised as a small vendor-month table. A NULL
    vendor is left out. Zero ratios are kept.
    """
    if benchmark is None:
        return void_ratio_from_sums(materialise(vendor_month_sums(trips))).where("vendor_id IS NOT NULL")
    qualifying = vendor_months_above_rate(trips, benchmark).select(*VENDOR_MONTH)
    return (
        void_counts(trips)
        .join(qualifying, VENDOR_MONTH, "left_semi")
        .withColumn("void_ratio", ratio(F.col("voided").cast("double"), F.col("non_voided").cast("double")))
    )


def vendor_month_distance(trips: DataFrame) -> DataFrame:
    """Per vendor-month: exact total distance over all rows, negative and voided included."""
    return trips.groupBy(*VENDOR_MONTH).agg(exact_sum("trip_distance").alias("total_distance"))


def _ranked_by_distance(vm: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("month").orderBy(
        F.col("total_distance").desc_nulls_last(), F.col("vendor_id").asc_nulls_first()
    )
    return vm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def top_vendors_by_distance(trips: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` vendors with the largest total distance in each month, with their rank.

    NULL totals rank last; ties go to the lower vendor id, NULL first. The
    window runs over vendor-month totals only, and Spark keeps at most ``n``
    rows per month before the final sort.
    """
    return _ranked_by_distance(vendor_month_distance(trips), n)


def mean_fare_per_trip(trips: DataFrame) -> DataFrame:
    """Per vendor-month with a billable trip: exact sum of amounts over the billable row count."""
    return (
        filter_billable(trips)
        .groupBy(*VENDOR_MONTH)
        .agg(F.try_divide(exact_sum("total_amount"), F.count(F.lit(1))).alias("mean_fare"))
    )


def top_vendors_mean_fare(trips: DataFrame, n: int = TOP_N, ranking_trips: DataFrame | None = None) -> DataFrame:
    """Mean fare per billable trip for each month's ``n`` furthest-driving vendors.

    The top vendors are ranked on ``ranking_trips``, by default the same trips,
    in which case one grouped pass answers it. A top vendor without a billable
    trip gives no row; a NULL vendor is left out.
    """
    if ranking_trips is None:
        top = top_mean_fare_from_sums(vendor_month_sums(trips), n=n)
        return top.where("vendor_id IS NOT NULL AND billable > 0").drop("billable")
    top = top_vendors_by_distance(ranking_trips, n).select(*VENDOR_MONTH)
    return mean_fare_per_trip(trips).join(top, VENDOR_MONTH, "left_semi")


def top_vendor_months_count(trips: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per vendor ever in a month's top ``n`` by distance: months in the top and best rank."""
    return (
        top_vendors_by_distance(trips, n)
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("months_in_top"), F.min("rank").alias("best_rank"))
    )


# Plain-SQL statements of the same results over the delivered trip table.
_WITH = f"WITH {TRIPS_CTE}"
MEAN_TRIP_RATE_SQL = f"{_WITH} {billable_rate_select('trips', True)}"
OVERALL_TRIP_RATE_SQL = f"{_WITH} {billable_rate_select('trips', False)}"
VOID_COUNTS_SQL = f"""{_WITH}
SELECT vendor_id, month, COUNT(*) FILTER (WHERE payment_type = 6) AS voided,
       COUNT(*) FILTER (WHERE payment_type <> 6) AS non_voided
FROM trips GROUP BY vendor_id, month"""
VENDOR_MONTHS_ABOVE_RATE_SQL = (
    f"{_WITH} SELECT * FROM ({billable_rate_select('trips', True)}) r "
    f"WHERE mean_trip_rate >= ({billable_rate_select('trips', False)})"
)
VOID_RATIO_ABOVE_AVG_SQL = f"{_WITH} {void_ratio_select('trips')}"
VENDOR_MONTH_DISTANCE_SQL = (
    f"{_WITH} SELECT vendor_id, month, {xsum('trip_distance')} AS total_distance FROM trips GROUP BY vendor_id, month"
)
TOP_VENDORS_BY_DISTANCE_SQL = f"{_WITH} {top_vendors_select('trips')}"
MEAN_FARE_PER_TRIP_SQL = f"""{_WITH}
SELECT vendor_id, month, {xsum('total_amount')} / COUNT(*) AS mean_fare
FROM trips WHERE payment_type <> 6 AND trip_distance > 0 GROUP BY vendor_id, month"""
TOP_VENDORS_MEAN_FARE_SQL = f"{_WITH} {top_mean_fare_select('trips')}"
TOP_VENDOR_MONTHS_COUNT_SQL = f"""{_WITH}
SELECT vendor_id, COUNT(*) AS months_in_top, MIN(rank) AS best_rank
FROM ({top_vendors_select('trips')}) t GROUP BY vendor_id"""
