"""Earnings per mile per vendor and month, and the reports built on it.

Earnings per mile is a ratio of sums: the vendor-month's summed amount
over its summed distance. Sums are exact (decimal) so they do not depend
on row order. Trips are grouped by vendor and month with partial
(map-side) aggregation, so a vendor holding a large share of the trips
never concentrates rows in one task; windows run only over the small
vendor-month aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, exact_sum, ratio
from meterwise.functions.sql_text import CLEAN_CTE, TRIPS_CTE, epm_cte, ranking_select, xdec, xsum
from meterwise.operators.cleaning import filter_moving
from meterwise.schema import VENDOR_MONTH

PREVIEW_ROWS = 20


def vendor_month_totals(trips: DataFrame) -> DataFrame:
    """Per vendor and month: ``earnings`` (sum of amounts) and ``total_distance``."""
    return trips.groupBy(*VENDOR_MONTH).agg(
        exact_sum("total_amount").alias("earnings"),
        exact_sum("trip_distance").alias("total_distance"),
    )


def earnings_per_mile(trips: DataFrame) -> DataFrame:
    """Per vendor and month of trips that moved: earnings, total_distance and earnings_per_mile.

    Money of zero-distance trips is excluded.
    """
    return vendor_month_totals(filter_moving(trips)).withColumn(
        "earnings_per_mile", ratio("earnings", "total_distance")
    )


def earnings_report(trips: DataFrame) -> DataFrame:
    """Earnings per mile per vendor and month, ordered by vendor (NULL first), then month."""
    return (
        earnings_per_mile(trips)
        .select(*VENDOR_MONTH, "earnings_per_mile")
        .orderBy(F.col("vendor_id").asc_nulls_first(), F.col("month").asc())
    )


def report_preview(report: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of an ordered report, as a console view shows them."""
    return report.limit(n)


def ranked_within_month(vm: DataFrame, value: str) -> DataFrame:
    """Adds ``rank`` per month by ``value`` descending (NULL last), ties by vendor ascending (NULL first)."""
    w = Window.partitionBy("month").orderBy(F.col(value).desc_nulls_last(), F.col("vendor_id").asc_nulls_first())
    return vm.withColumn("rank", F.row_number().over(w).cast("long"))


def monthly_earnings_ranking(trips: DataFrame) -> DataFrame:
    """Every vendor ranked within each month by earnings per mile, zero-distance money included.

    A vendor-month whose distance sums to 0 has a NULL ratio and ranks last.
    No limit; ordered by month, then rank.
    """
    return monthly_ranking_rows(trips).orderBy("month", "rank")


def monthly_ranking_rows(trips: DataFrame) -> DataFrame:
    """The rows of the monthly ranking, unordered (for further windows or joins)."""
    vm = vendor_month_totals(trips).select(
        *VENDOR_MONTH, ratio("earnings", "total_distance").alias("earnings_per_mile")
    )
    return ranked_within_month(vm, "earnings_per_mile")


def earnings_month_over_month(trips: DataFrame) -> DataFrame:
    """Change in each vendor's earnings per mile from its previous active month."""
    epm = earnings_per_mile(trips).select(*VENDOR_MONTH, "earnings_per_mile")
    w = Window.partitionBy("vendor_id").orderBy("month")
    return (
        epm.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_earnings_per_mile", F.lag("earnings_per_mile").over(w))
        .withColumn("change", F.col("earnings_per_mile") - F.col("prev_earnings_per_mile"))
    )


def cumulative_vendor_earnings(trips: DataFrame) -> DataFrame:
    """Year-to-date earnings and distance per vendor, month by month.

    The running sums are taken over exact monthly sums, so they are exact too.
    """
    monthly = trips.groupBy(*VENDOR_MONTH).agg(
        F.sum(F.col("total_amount").try_cast(EXACT)).alias("e"),
        F.sum(F.col("trip_distance").try_cast(EXACT)).alias("d"),
    )
    w = Window.partitionBy("vendor_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        *VENDOR_MONTH,
        F.col("e").cast("double").alias("earnings"),
        F.sum("e").over(w).cast("double").alias("ytd_earnings"),
        F.sum("d").over(w).cast("double").alias("ytd_distance"),
    )


def vendor_rank_stability(trips: DataFrame) -> DataFrame:
    """Per vendor-month of the monthly ranking: its rank, its rank in its previous ranked month, and the
    places gained (positive) or lost since then. The window runs over ranking rows only."""
    ranking = monthly_ranking_rows(trips)
    w = Window.partitionBy("vendor_id").orderBy("month")
    return ranking.select(
        *VENDOR_MONTH,
        "rank",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("rank").over(w).alias("prev_rank"),
        (F.lag("rank").over(w) - F.col("rank")).alias("places_gained"),
    )



def vendor_share_of_month(trips: DataFrame) -> DataFrame:
    """Per vendor-month: trips and earnings, and the vendor's share of the month's trips and earnings.

    The shares divide by month totals taken with a window over the vendor-month
    sums only, so no trip row is shuffled by month. A NULL vendor is its own row
    and counts in the month's totals; a month whose earnings sum to 0 has a NULL
    earnings share.
    """
    monthly = trips.groupBy(*VENDOR_MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").try_cast(EXACT)).alias("e"),
    )
    month = Window.partitionBy("month")
    return monthly.select(
        *VENDOR_MONTH,
        "trips",
        F.col("e").cast("double").alias("earnings"),
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        ratio(F.col("e").cast("double"), F.sum("e").over(month).cast("double")).alias("earnings_share"),
    )

# Plain-SQL statements of the same results over the delivered trip table.
_WITH = f"WITH {TRIPS_CTE}, {CLEAN_CTE}"
VENDOR_MONTH_TOTALS_SQL = (
    f"{_WITH} SELECT vendor_id, month, {xsum('total_amount')} AS earnings, {xsum('trip_distance')} AS total_distance "
    "FROM clean GROUP BY vendor_id, month"
)
EARNINGS_PER_MILE_SQL = f"{_WITH}, {epm_cte('clean')} SELECT * FROM epm"
EARNINGS_REPORT_SQL = (
    f"{_WITH}, {epm_cte('clean')} SELECT vendor_id, month, earnings_per_mile FROM epm "
    "ORDER BY vendor_id ASC NULLS FIRST, month ASC"
)
REPORT_PREVIEW_SQL = f"{EARNINGS_REPORT_SQL} LIMIT {PREVIEW_ROWS}"
MONTHLY_EARNINGS_RANKING_SQL = f"{_WITH} {ranking_select('clean')} ORDER BY month, rank"
EARNINGS_MONTH_OVER_MONTH_SQL = f"""{_WITH}, {epm_cte('clean')}
SELECT vendor_id, month, earnings_per_mile,
       LAG(month) OVER w AS prev_month,
       LAG(earnings_per_mile) OVER w AS prev_earnings_per_mile,
       earnings_per_mile - LAG(earnings_per_mile) OVER w AS change
FROM epm WINDOW w AS (PARTITION BY vendor_id ORDER BY month)"""
CUMULATIVE_VENDOR_EARNINGS_SQL = f"""{_WITH}
SELECT vendor_id, month, CAST(e AS DOUBLE) AS earnings,
       CAST(SUM(e) OVER w AS DOUBLE) AS ytd_earnings, CAST(SUM(d) OVER w AS DOUBLE) AS ytd_distance
FROM (SELECT vendor_id, month, SUM({xdec('total_amount')}) AS e, SUM({xdec('trip_distance')}) AS d
      FROM clean GROUP BY vendor_id, month) m
WINDOW w AS (PARTITION BY vendor_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
VENDOR_RANK_STABILITY_SQL = f"""{_WITH}
SELECT vendor_id, month, rank, LAG(month) OVER w AS prev_month, LAG(rank) OVER w AS prev_rank,
       LAG(rank) OVER w - rank AS places_gained
FROM ({ranking_select('clean')}) r WINDOW w AS (PARTITION BY vendor_id ORDER BY month)"""
VENDOR_SHARE_OF_MONTH_SQL = f"""{_WITH}
SELECT vendor_id, month, trips, CAST(e AS DOUBLE) AS earnings,
       CAST(trips AS DOUBLE) / SUM(trips) OVER w AS trip_share,
       CAST(e AS DOUBLE) / NULLIF(CAST(SUM(e) OVER w AS DOUBLE), 0) AS earnings_share
FROM (SELECT vendor_id, month, COUNT(*) AS trips, SUM({xdec('total_amount')}) AS e
      FROM clean GROUP BY vendor_id, month) m
WINDOW w AS (PARTITION BY month)"""
