"""What-if reports: the same reports after a card fee or a card surcharge.

Each scenario reprices the card trips and recomputes the whole report,
benchmark included, so the vendors that qualify may change. They are
compositions of the repricing and report operators. ``card_fee_sweep``
evaluates several fee rates in a single pass over the trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, PRICE, amount_micros, cents_net_of_fee, clearly_above, ratio
from meterwise.functions.sql_text import (
    CLEAN_CTE,
    FEE_CTE,
    SURCHARGE_CTE,
    TRIPS_CTE,
    billable_rate_select,
    cancelled_above_select,
    epm_cte,
    ranking_select,
    top_mean_fare_select,
    void_ratio_select,
    xsum,
)
from meterwise.operators.benchmarks import cancelled_trips_above_avg
from meterwise.operators.cleaning import filter_moving
from meterwise.operators.joins import materialise
from meterwise.operators.raw_reports import mean_trip_rate, overall_trip_rate, top_vendors_mean_fare, void_ratio_above_avg
from meterwise.operators.earnings import earnings_report, monthly_earnings_ranking
from meterwise.operators.pricing import DEFAULT_RATE, apply_card_fee, apply_card_surcharge
from meterwise.schema import CARD, VENDOR_MONTH

# Fee rates compared by the sweep.
SWEEP_RATES = (0.0, 0.01, 0.02, 0.03, 0.05)


def fee_earnings_report(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Earnings report of clean trips net of the card fee."""
    return earnings_report(apply_card_fee(trips, rate))


def fee_cancelled_trips(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Cancelled trips of vendors above the benchmark once the fee is taken (benchmark recomputed)."""
    return cancelled_trips_above_avg(apply_card_fee(trips, rate))


def fee_monthly_ranking(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly earnings-per-mile ranking net of the card fee."""
    return monthly_earnings_ranking(apply_card_fee(trips, rate))


def surcharge_mean_trip_rate(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Mean per-trip rate of raw trips with the card surcharge."""
    return mean_trip_rate(apply_card_surcharge(trips, rate))


def surcharge_overall_trip_rate(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """The year's benchmark per-trip rate with the card surcharge."""
    return overall_trip_rate(apply_card_surcharge(trips, rate))


def surcharge_void_ratio(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Void odds of vendor-months at or above the surcharged benchmark rate."""
    return void_ratio_above_avg(apply_card_surcharge(trips, rate))


def surcharge_top_mean_fare(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Surcharged mean fare of each month's ten furthest-driving vendors (the ten do not change)."""
    return top_vendors_mean_fare(apply_card_surcharge(trips, rate))


def _fee_earnings(cents: str) -> Column:
    """Exact vendor-month earnings: the other amounts plus the repriced card cents (NULL when both are)."""
    card = F.col(cents).cast(EXACT) * F.lit(Decimal("0.01"))
    return F.when(F.col("other").isNull() & F.col(cents).isNull(), F.lit(None)).otherwise(
        (F.coalesce(F.col("other"), F.lit(0)) + F.coalesce(card, F.lit(0))).cast(EXACT)
    )


def card_fee_sweep(trips: DataFrame, rates: Sequence[float] = SWEEP_RATES) -> DataFrame:
    """Per fee rate and vendor: annual average earnings per mile, the benchmark, and whether it is above.

    All rates come from one grouped pass over the moving trips: the exact
    repriced sum for every rate is a column of the same aggregate. The
    per-rate vendor-month ratios are unpivoted into a small table, written to
    the shared checkpoint folder, and averaged per rate and vendor and per
    rate; the per-rate benchmarks (one row per rate of ``rates``, so they are broadcast) meet the vendor rows in a
    join on the rate.
    """
    amount = F.col("total_amount").try_cast(PRICE)
    card = F.col("payment_type") == CARD
    # Card amounts are repriced in whole cents with long arithmetic (exact, and far
    # cheaper per trip than decimal arithmetic); other amounts are summed once for all rates.
    cents = [
        F.sum(F.when(card, cents_net_of_fee("amount_micros", amount, r))).alias(f"c{i}") for i, r in enumerate(rates)
    ]
    vm = (
        filter_moving(trips)
        .withColumn("amount_micros", F.when(card, amount_micros(amount)))
        .groupBy(*VENDOR_MONTH)
        .agg(
            F.sum(F.when(card, F.lit(None)).otherwise(amount)).alias("other"),
            *cents,
            F.sum(F.col("trip_distance").try_cast(EXACT)).cast("double").alias("d"),
        )
    )
    per_rate = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(r)).alias("rate"), ratio(_fee_earnings(f"c{i}").cast("double"), "d").alias("epm"))
                for i, r in enumerate(rates)
            ]
        )
    ).alias("x")
    long = materialise(vm.select(*VENDOR_MONTH, per_rate).select(*VENDOR_MONTH, "x.rate", "x.epm"))
    overall = long.groupBy("rate").agg(F.avg("epm").alias("overall_avg"))
    return (
        long.groupBy("rate", "vendor_id")
        .agg(F.avg("epm").alias("annual_avg"))
        .join(F.broadcast(overall), "rate")
        .withColumn("above", clearly_above("annual_avg", "overall_avg"))
        .select("rate", "vendor_id", "annual_avg", "overall_avg", "above")
    )


# Fee rates searched for each vendor's break-even: 0% to 10% in steps of half a percent.
BREAK_EVEN_RATES = tuple(round(i * 0.005, 3) for i in range(21))


def fee_break_even_rate(trips: DataFrame, rates: Sequence[float] = BREAK_EVEN_RATES) -> DataFrame:
    """Per vendor: the smallest card-fee rate of the grid at which it is no longer above the benchmark.

    ``break_even_rate`` is 0.0 for a vendor that is not above the benchmark
    even without a fee, and NULL for one that stays above at every rate of the
    grid; ``above_without_fee`` tells the two apart from the rest. The whole grid
    comes from the one-pass sweep.
    """
    sweep = card_fee_sweep(trips, rates)
    first = min(rates)
    return sweep.groupBy("vendor_id").agg(
        F.min(F.when(~F.col("above"), F.col("rate"))).alias("break_even_rate"),
        F.max(F.when(F.col("rate") == F.lit(float(first)), F.col("above"))).alias("above_without_fee"),
    )


# Plain-SQL statements of the same results over the delivered trip table (rate 2%).
_FEE = f"WITH {TRIPS_CTE}, {CLEAN_CTE}, {FEE_CTE}"
_SUR = f"WITH {TRIPS_CTE}, {SURCHARGE_CTE}"
FEE_EARNINGS_REPORT_SQL = (
    f"{_FEE}, {epm_cte('fee')} SELECT vendor_id, month, earnings_per_mile FROM epm "
    "ORDER BY vendor_id ASC NULLS FIRST, month ASC"
)
FEE_CANCELLED_TRIPS_SQL = f"{_FEE}, {epm_cte('fee', 'fee_epm')} {cancelled_above_select('fee')}"
FEE_MONTHLY_RANKING_SQL = f"{_FEE} {ranking_select('fee')} ORDER BY month, rank"
SURCHARGE_MEAN_TRIP_RATE_SQL = f"{_SUR} {billable_rate_select('sur', True)}"
SURCHARGE_OVERALL_TRIP_RATE_SQL = f"{_SUR} {billable_rate_select('sur', False)}"
SURCHARGE_VOID_RATIO_SQL = f"{_SUR} {void_ratio_select('sur')}"
SURCHARGE_TOP_MEAN_FARE_SQL = f"{_SUR} {top_mean_fare_select('sur')}"
def card_fee_sweep_sql(rates: Sequence[float]) -> str:
    """The fee sweep over ``rates`` as plain SQL."""
    values = ", ".join(f"({r})" for r in rates)
    return f"""WITH {TRIPS_CTE}, {CLEAN_CTE},
rates(rate) AS (VALUES {values}),
vm AS (
  SELECT r.rate, c.vendor_id, c.month,
         CAST(SUM(CASE WHEN c.payment_type = 1
                       THEN ROUND(CAST(c.total_amount AS DECIMAL(20,6)) * (1 - CAST(r.rate AS DECIMAL(4,3))), 2)
                       ELSE CAST(c.total_amount AS DECIMAL(20,6)) END) AS DOUBLE)
           / NULLIF({xsum('c.trip_distance')}, 0) AS epm
  FROM clean c, rates r WHERE c.trip_distance > 0 GROUP BY r.rate, c.vendor_id, c.month)
SELECT CAST(v.rate AS DOUBLE) AS rate, v.vendor_id, AVG(v.epm) AS annual_avg, o.overall_avg,
       AVG(v.epm) > o.overall_avg AS above
FROM vm v JOIN (SELECT rate, AVG(epm) AS overall_avg FROM vm GROUP BY rate) o ON o.rate = v.rate
GROUP BY v.rate, v.vendor_id, o.overall_avg"""


CARD_FEE_SWEEP_SQL = card_fee_sweep_sql(SWEEP_RATES)
FEE_BREAK_EVEN_RATE_SQL = f"""SELECT vendor_id, MIN(rate) FILTER (WHERE NOT above) AS break_even_rate,
       BOOL_OR(above) FILTER (WHERE rate = {float(min(BREAK_EVEN_RATES))}) AS above_without_fee
FROM ({card_fee_sweep_sql(BREAK_EVEN_RATES)}) s GROUP BY vendor_id"""
