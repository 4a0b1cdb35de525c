"""Small hand-written trips tables for the tests. All values are made up for the tests."""

from datetime import datetime, timedelta

from meterwise.schema import TRIP_SCHEMA

T0 = datetime(2022, 1, 10, 8, 0, 0)


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def trip(vendor, month, pickup, dropoff, distance, pu, do, payment, amount):
    return (vendor, month, pickup, dropoff, distance, pu, do, payment, amount)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


# Odd rows on purpose: a negative no-charge trip, reversed and missing times, an invalid
# payment code, a NULL vendor, a vendor with only zero-distance trips, a cancelled trip, a repeat.
GOLDEN = [
    trip(1, 1, at(0), at(10), 2.0, 10, 20, 1, 10.0),  # card, moving
    trip(1, 1, at(0), at(0), 0.0, 5, 5, 2, 3.0),  # cancelled, money only in the ranking
    trip(1, 1, at(0), at(5), 1.0, 10, 11, 3, -7.0),  # no charge, negative: kept at 0
    trip(1, 1, at(5), at(0), 1.0, 1, 2, 1, 5.0),  # drop-off before pick-up: dropped
    trip(1, 1, at(0), None, 1.0, 1, 2, 1, 5.0),  # no drop-off: dropped
    trip(2, 1, at(0), at(1), 4.0, 1, 2, 1, 1.75),  # card fee 2% gives 1.72
    trip(2, 1, at(0), at(1), 4.0, 1, 2, 7, 9.0),  # invalid payment code: dropped
    trip(None, 1, at(0), at(1), 1.0, 1, 2, 2, 4.0),  # NULL vendor
    trip(3, 1, at(0), at(0), 0.0, 8, 8, 1, 2.0),  # only zero distance: NULL ratio
    trip(3, 1, at(0), at(0), 0.0, 8, 8, 1, 2.0),  # exact repeat of the row above
    trip(1, 2, at(0), at(30), 5.0, 10, 20, 1, 20.0),
    trip(1, 2, at(0), at(3), -1.0, 10, 20, 2, 5.0),  # negative distance: dropped
    trip(1, 2, at(0), at(3), 1.0, 10, 20, 2, None),  # NULL amount: dropped
]
