"""Busiest routes from monthly sketches, against counts of all routes."""

import random

import pytest
from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.plans import busy_routes


def exact(trips):
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
    rows = trips.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").withColumn("period", F.explode(F.array(quarter, F.lit("year"))))
    found = {}
    for r in rows.groupBy("period", "pu_location_id", "do_location_id").count().collect():
        found.setdefault(r.period, {})[r.pu_location_id, r.do_location_id] = r["count"]
    return found


def assert_within_bounds(report, want, count):
    got = {}
    for r in report.orderBy("period", "rank").collect():
        got.setdefault(r.period, []).append(r)
    assert got.keys() == want.keys()
    for period, counts in want.items():
        rows = got[period]
        assert [r["rank"] for r in rows] == list(range(1, min(count, len(counts)) + 1))
        last = rows[-1].trips_estimate
        named = {(r.pu_location_id, r.do_location_id): r for r in rows}
        assert all(abs(r.trips_estimate - counts[route]) <= r.max_error for route, r in named.items())
        # Whatever is left out has no more trips than the last one named, but for the error.
        assert all(n <= last + rows[0].max_error for route, n in counts.items() if route not in named)


def test_delivered_trips(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        tables_dir = f"{data_dir}/{folder}"
        assert_within_bounds(jobs.busiest_routes_per_quarter(spark, tables_dir), exact(jobs.raw_trips(spark, tables_dir)), 10)


@pytest.mark.parametrize("tracked", [48, 200])
def test_more_routes_than_counters(spark, scratch, tracked):
    """Made-up skewed routes: a few hold half of the trips, thousands the rest."""
    rng = random.Random(tracked)
    rows = [(rng.randint(1, 12), int(rng.paretovariate(0.7)) % 5000, rng.choice([1, 1, 1, 2, 3, None])) for _ in range(20_000)]
    trips = spark.createDataFrame(rows, "month int, pu_location_id long, do_location_id long")
    busy_routes.add_months(spark, trips.where("month < 7"), f"{scratch}/months", tracked)
    table = busy_routes.add_months(spark, trips.where("month >= 7"), f"{scratch}/months", tracked)
    assert_within_bounds(busy_routes.busiest_routes(table, 5, tracked), exact(trips), 5)
