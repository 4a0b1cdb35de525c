"""Sketch-based summaries against brute-force answers over the same tables."""

import bisect

import pytest
from pyspark.sql import functions as F

from meterwise import jobs


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/odd"


def within_rank(sorted_values, value, q, tolerance):
    """True when ``value`` sits within ``tolerance * n`` ranks of the exact ``q`` quantile."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_distinct_zone_estimates_are_within_five_percent(spark, tables_dir):
    est = jobs.approx_distinct_zones_per_vendor(spark, tables_dir)
    exact = jobs.raw_trips(spark, tables_dir).groupBy("vendor_id", "month").agg(
        F.count_distinct("pu_location_id").alias("zones"), F.count(F.lit(1)).alias("n")
    )
    got = {(r.vendor_id, r.month): (r.zones_estimate, r.trips) for r in est.collect()}
    want = {(r.vendor_id, r.month): (r.zones, r.n) for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, (zones, n) in want.items():
        assert got[key][1] == n
        assert abs(got[key][0] - zones) <= 0.05 * max(zones, 1)


def test_distance_quantiles_are_within_one_percent_of_rank(spark, tables_dir):
    clean = jobs.clean(spark, tables_dir)
    by_month = {}
    for r in clean.select("month", "trip_distance").collect():
        by_month.setdefault(r.month, []).append(r.trip_distance)
    for r in jobs.approx_distance_quantiles(spark, tables_dir).collect():
        values = sorted(by_month[r.month])
        assert r.trips == len(values)
        assert within_rank(values, r.p50, 0.5, 0.01)
        assert within_rank(values, r.p95, 0.95, 0.01)


def test_rate_quantiles_are_within_one_percent_of_rank(spark, tables_dir):
    moving = jobs.clean(spark, tables_dir).where("trip_distance > 0")
    by_vendor = {}
    for r in moving.select("vendor_id", (F.col("total_amount") / F.col("trip_distance")).alias("x")).collect():
        by_vendor.setdefault(r.vendor_id, []).append(r.x)
    for r in jobs.approx_earnings_per_mile_quantiles(spark, tables_dir).collect():
        values = sorted(by_vendor[r.vendor_id])
        assert r.trips == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert within_rank(values, v, q, 0.01)


def test_top_pickup_zones_hold_the_promised_bounds(spark, tables_dir):
    raw = jobs.raw_trips(spark, tables_dir)
    total = raw.count()
    exact = {r.pu_location_id: r.n for r in raw.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.pu_location_id: r.trips_estimate for r in jobs.estimate_top_pickup_zones(spark, tables_dir).collect()}
    for zone, n in exact.items():
        if zone is None:
            continue
        if n >= 0.01 * total:
            assert zone in got
        if n < 0.009 * total:
            assert zone not in got
    for zone, est in got.items():
        assert exact[zone] <= est <= exact[zone] + 0.001 * total
