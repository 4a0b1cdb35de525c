"""Cleaning rules and trip predicates.

The final reports run over *clean* trips: a valid payment code, the
amount of no-charge trips set to zero, drop-off not before pick-up, and
neither a negative amount nor a negative distance. The rules run in that
order, so a negative no-charge trip stays, at zero. A NULL in a tested
value fails the test. Every function is a lazy ``DataFrame -> DataFrame``
of the trips table; the predicates are plain column comparisons that
reach the Parquet scan where they test one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.sql_text import CLEAN_CTE, TRIP_COLS, TRIPS_CTE
from meterwise.schema import NO_CHARGE, VALID_PAYMENT_RANGE, VOIDED

# Names of the cleaning rules, in the order they are applied.
RULES = ("payment", "time_order", "amount", "distance")


def valid_payment() -> Column:
    lo, hi = VALID_PAYMENT_RANGE
    return F.col("payment_type").between(lo, hi)


def time_ordered() -> Column:
    return F.col("pickup_ts") <= F.col("dropoff_ts")


def nonneg_amount() -> Column:
    return F.col("total_amount") >= 0


def nonneg_distance() -> Column:
    return F.col("trip_distance") >= 0


def amount_no_charge_zeroed() -> Column:
    """total_amount, or 0.0 for a no-charge trip (even when negative or NULL)."""
    return F.when(F.col("payment_type") == NO_CHARGE, F.lit(0.0)).otherwise(F.col("total_amount"))


def is_cancelled() -> Column:
    """No time elapsed, no distance, same pick-up and drop-off zone."""
    return (
        (F.col("pickup_ts") == F.col("dropoff_ts"))
        & (F.col("trip_distance") == 0)
        & (F.col("pu_location_id") == F.col("do_location_id"))
    )


def is_billable() -> Column:
    """Billable in the raw-trip reports: not voided and with positive distance."""
    return (F.col("payment_type") != VOIDED) & (F.col("trip_distance") > 0)


def filter_valid_payment(trips: DataFrame) -> DataFrame:
    """Trips whose payment code is 1 to 6."""
    return trips.where(valid_payment())


def zero_no_charge(trips: DataFrame) -> DataFrame:
    """Set the amount of no-charge trips (payment type 3) to 0.0."""
    return trips.withColumn("total_amount", amount_no_charge_zeroed())


def filter_time_order(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off is not before their pick-up; equal times stay."""
    return trips.where(time_ordered())


def filter_nonneg_amount(trips: DataFrame) -> DataFrame:
    return trips.where(nonneg_amount())


def filter_nonneg_distance(trips: DataFrame) -> DataFrame:
    return trips.where(nonneg_distance())


def clean_trips(trips: DataFrame) -> DataFrame:
    """The cleaning rules in order. Idempotent."""
    return (
        trips.transform(filter_valid_payment)
        .transform(zero_no_charge)
        .transform(filter_time_order)
        .transform(filter_nonneg_amount)
        .transform(filter_nonneg_distance)
    )


def filter_moving(trips: DataFrame) -> DataFrame:
    """Trips with positive distance: the basis of earnings per mile."""
    return trips.where(F.col("trip_distance") > 0)


def filter_cancelled(trips: DataFrame) -> DataFrame:
    """Cancelled trips, whatever their payment type."""
    return trips.where(is_cancelled())


def filter_billable(trips: DataFrame) -> DataFrame:
    """Raw trips that are not voided and moved; invalid codes and bad amounts stay."""
    return trips.where(is_billable())


def first_failed_rule() -> Column:
    """Name of the first cleaning rule a raw trip fails, NULL if it passes all.

    The amount rule sees the amount after no-charge trips are set to zero.
    """
    return (
        F.when(~F.coalesce(valid_payment(), F.lit(False)), F.lit("payment"))
        .when(~F.coalesce(time_ordered(), F.lit(False)), F.lit("time_order"))
        .when(~F.coalesce(amount_no_charge_zeroed() >= 0, F.lit(False)), F.lit("amount"))
        .when(~F.coalesce(nonneg_distance(), F.lit(False)), F.lit("distance"))
    )


def tag_cleaning_outcome(trips: DataFrame, column: str = "outcome") -> DataFrame:
    """Every raw trip with ``column`` = ``kept`` or the first rule it fails.

    Kept rows carry the cleaned amount; rejected rows keep their values as received.
    """
    rule = first_failed_rule()
    return trips.withColumn(
        "total_amount", F.when(rule.isNull(), amount_no_charge_zeroed()).otherwise(F.col("total_amount"))
    ).withColumn(column, F.coalesce(rule, F.lit("kept")))


# Plain-SQL statements of the same results over the delivered trip table.
_T = f"WITH {TRIPS_CTE}"
_C = f"WITH {TRIPS_CTE}, {CLEAN_CTE}"
_ALL = f"{TRIP_COLS}, total_amount"
FILTER_VALID_PAYMENT_SQL = f"{_T} SELECT {_ALL} FROM trips WHERE payment_type BETWEEN 1 AND 6"
ZERO_NO_CHARGE_SQL = (
    f"{_T} SELECT {TRIP_COLS}, CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END AS total_amount FROM trips"
)
FILTER_TIME_ORDER_SQL = f"{_T} SELECT {_ALL} FROM trips WHERE pickup_ts <= dropoff_ts"
FILTER_NONNEG_AMOUNT_SQL = f"{_T} SELECT {_ALL} FROM trips WHERE total_amount >= 0"
FILTER_NONNEG_DISTANCE_SQL = f"{_T} SELECT {_ALL} FROM trips WHERE trip_distance >= 0"
FILTER_BILLABLE_SQL = f"{_T} SELECT {_ALL} FROM trips WHERE payment_type <> 6 AND trip_distance > 0"
CLEAN_TRIPS_SQL = f"{_C} SELECT {_ALL} FROM clean"
FILTER_MOVING_SQL = f"{_C} SELECT {_ALL} FROM clean WHERE trip_distance > 0"
FILTER_CANCELLED_SQL = (
    f"{_C} SELECT {_ALL} FROM clean "
    "WHERE pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id"
)
