"""Data-quality reports over trip records as received.

Trip files are dirty: repeated rows, rows filed in the wrong month,
totals that disagree with their components, flags in mixed case. These
reports measure that, each in one grouped pass. Functions that need
columns beyond the trips table take the records in their source
spelling (``records``); the others take the trips table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, exact_sum, normalised_flag, year_month_label
from meterwise.functions.sql_text import CLEAN_CTE, TRIP_COLS, TRIPS_CTE, xdec, xsum
from meterwise.operators.cleaning import amount_no_charge_zeroed, valid_payment
from meterwise.schema import FARE_COMPONENTS, FILE_MONTH, TRIP_COLUMNS, TRIP_YEAR

# Largest gap, in dollars, between a total and the sum of its components that is not a mismatch.
MISMATCH_TOLERANCE = 0.01


def in_file_month(ts: str | Column, month: str | Column) -> Column:
    """True when ``ts`` falls in the covered year and in ``month``; NULL when ``ts`` is NULL."""
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.col(month) if isinstance(month, str) else month
    return (F.year(t) == TRIP_YEAR) & (F.month(t) == m)


def late_trip_records(trips: DataFrame) -> DataFrame:
    """Per file month and pick-up year-month that differ: the number of trip records.

    Rows with a NULL pick-up are left out.
    """
    return (
        trips.where(F.col("pickup_ts").isNotNull() & ~in_file_month("pickup_ts", "month"))
        .groupBy("month", year_month_label("pickup_ts").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def fare_total_mismatch(records: DataFrame) -> DataFrame:
    """Per file month: rows, rows whose total differs from its components by more than a cent, NULL totals.

    A NULL component counts as 0. The component sum is exact.
    """
    component_sum = sum(
        (F.coalesce(F.col(c).try_cast(EXACT), F.lit(0).cast(EXACT)) for c in FARE_COMPONENTS),
        F.lit(0).cast(EXACT),
    )
    gap = F.abs(F.col("total_amount").try_cast(EXACT) - component_sum)
    return records.groupBy(F.col(FILE_MONTH).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("total_amount").isNotNull() & (gap > MISMATCH_TOLERANCE), 1)).alias("mismatched"),
        F.count(F.when(F.col("total_amount").isNull(), 1)).alias("null_total"),
    )


# Data-quality rules of the validation report, each tested on its own.
VALIDATION_RULES = (
    "payment_invalid",
    "time_order",
    "amount_negative",
    "distance_negative",
    "pickup_outside_month",
    "vendor_missing",
)


def _violations(trips: DataFrame) -> dict[str, Column]:
    return {
        "payment_invalid": ~F.coalesce(valid_payment(), F.lit(False)),
        "time_order": ~F.coalesce(F.col("dropoff_ts") >= F.col("pickup_ts"), F.lit(False)),
        "amount_negative": ~F.coalesce(amount_no_charge_zeroed() >= 0, F.lit(False)),
        "distance_negative": ~F.coalesce(F.col("trip_distance") >= 0, F.lit(False)),
        "pickup_outside_month": ~F.coalesce(in_file_month("pickup_ts", "month"), F.lit(False)),
        "vendor_missing": F.col("vendor_id").isNull(),
    }


def validate_trip_records(trips: DataFrame) -> DataFrame:
    """Per file month and rule: the month's rows and the rows breaking the rule.

    All rules are counted in one grouped pass (one conditional count per
    rule), then unpivoted into one row per rule.
    """
    checks = _violations(trips)
    wide = trips.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(cond, 1)).alias(rule) for rule, cond in checks.items()],
    )
    return wide.unpivot(["month", "rows"], list(VALIDATION_RULES), "rule", "violations").select(
        "month", "rule", "rows", "violations"
    )


def compare_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trip records of which ``old`` and ``new`` hold different numbers: the record, ``old_copies`` and ``new_copies``.

    Records are equal if all trips-table columns are, NULL equal to NULL. Copies are
    counted before anything is shuffled.
    """
    both = old.select(*TRIP_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).union(new.select(*TRIP_COLUMNS, F.lit(0), F.lit(1)))
    counts = both.groupBy(*TRIP_COLUMNS).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    return counts.where("old_copies <> new_copies")


def remove_repeated_trip_records(trips: DataFrame) -> DataFrame:
    """One row per distinct trip record (NULL equal to NULL) with ``copies``, the rows it stands for.

    Repeats collapse in the map-side partial aggregate, so a record repeated
    many times never piles up in one task.
    """
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def store_forward_flag_profile(records: DataFrame) -> DataFrame:
    """Per vendor and normalised store-and-forward flag (Y, N or NULL): trips."""
    return records.groupBy(
        F.col("VendorID").cast("long").alias("vendor_id"),
        normalised_flag("store_and_fwd_flag").alias("flag"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Per month and pick-up hour: trips, exact earnings and mean distance."""
    return trips.groupBy("month", F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("earnings"),
        F.try_divide(exact_sum("trip_distance"), F.count("trip_distance")).alias("mean_distance"),
    )


# Plain-SQL statements of the same results over the delivered trip table.
_WITH = f"WITH {TRIPS_CTE}"
LATE_TRIP_RECORDS_SQL = f"""{_WITH}
SELECT month, strftime(pickup_ts, '%Y-%m') AS pickup_month, COUNT(*) AS trips
FROM trips
WHERE pickup_ts IS NOT NULL AND NOT (year(pickup_ts) = {TRIP_YEAR} AND month(pickup_ts) = month)
GROUP BY 1, 2"""
_COMPONENT_SUM = " + ".join(f"COALESCE({xdec(c)}, 0)" for c in FARE_COMPONENTS)
FARE_TOTAL_MISMATCH_SQL = f"""SELECT CAST(file_month AS INTEGER) AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE total_amount IS NOT NULL
                          AND ABS({xdec('total_amount')} - ({_COMPONENT_SUM})) > {MISMATCH_TOLERANCE}) AS mismatched,
       COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_total
FROM taxi_trips GROUP BY 1"""
_RULE_TESTS = {
    "payment_invalid": "NOT COALESCE(payment_type BETWEEN 1 AND 6, FALSE)",
    "time_order": "NOT COALESCE(dropoff_ts >= pickup_ts, FALSE)",
    "amount_negative": "NOT COALESCE((CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END) >= 0, FALSE)",
    "distance_negative": "NOT COALESCE(trip_distance >= 0, FALSE)",
    "pickup_outside_month": f"NOT COALESCE(year(pickup_ts) = {TRIP_YEAR} AND month(pickup_ts) = month, FALSE)",
    "vendor_missing": "vendor_id IS NULL",
}
VALIDATE_TRIP_RECORDS_SQL = f"{_WITH} " + " UNION ALL ".join(
    f"SELECT month, '{rule}' AS rule, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {test}) AS violations "
    "FROM trips GROUP BY month"
    for rule, test in _RULE_TESTS.items()
)
REMOVE_REPEATED_TRIP_RECORDS_SQL = f"""{_WITH}
SELECT {TRIP_COLS}, total_amount, COUNT(*) AS copies FROM trips GROUP BY ALL"""
STORE_FORWARD_FLAG_PROFILE_SQL = """SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       CASE WHEN upper(trim(store_and_fwd_flag)) IN ('Y', 'N') THEN upper(trim(store_and_fwd_flag)) END AS flag,
       COUNT(*) AS trips
FROM taxi_trips GROUP BY 1, 2"""
HOURLY_TRIP_PROFILE_SQL = f"""{_WITH}, {CLEAN_CTE}
SELECT month, CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS trips, {xsum('total_amount')} AS earnings,
       {xsum('trip_distance')} / NULLIF(COUNT(trip_distance), 0) AS mean_distance
FROM clean GROUP BY 1, 2"""
