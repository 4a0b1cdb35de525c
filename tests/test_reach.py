"""Distinct counts merged from monthly sketches, against exact ones."""

from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.plans import busy_routes, reach


def exact(trips):
    """Trips, zones and routes by vendor and period."""
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
    rows = trips.withColumn("period", F.explode(F.array(quarter, F.lit("year")))).groupBy("vendor_id", "period")
    found = rows.agg(F.count("*"), F.count_distinct("pu_location_id"), F.count_distinct("pu_location_id", "do_location_id"))
    return {tuple(r[:2]): tuple(r[2:]) for r in found.collect()}


def assert_close(report, want):
    got = {tuple(r[:2]): tuple(r[2:]) for r in report.collect()}
    assert got.keys() == want.keys()
    for key, (trips, *distinct) in want.items():
        assert got[key][0] == trips
        assert all(abs(a - b) <= 0.04 * b for a, b in zip(got[key][1:], distinct, strict=True)), (key, got[key], distinct)


def test_estimates_are_close(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        assert_close(jobs.quarterly_vendor_reach(spark, f"{data_dir}/{folder}"), exact(jobs.raw_trips(spark, f"{data_dir}/{folder}")))


def test_a_restated_month_replaces_its_own_sketches_only(spark, data_dir, scratch):
    trips = jobs.raw_trips(spark, f"{data_dir}/odd")
    restated = trips.where("month = 3 AND vendor_id = 2")
    reach.add_months(spark, trips.where("month <= 6"), f"{scratch}/months")
    reach.add_months(spark, trips.where("month > 6"), f"{scratch}/months")
    table = reach.add_months(spark, restated, f"{scratch}/months")
    assert_close(reach.quarterly_reach(table), exact(trips.where("month <> 3").unionByName(restated)))


def test_no_trips(spark, data_dir, scratch):
    none = jobs.raw_trips(spark, f"{data_dir}/odd").limit(0)
    assert reach.quarterly_reach(reach.add_months(spark, none, f"{scratch}/reach")).count() == 0
    assert busy_routes.busiest_routes(busy_routes.add_months(spark, none, f"{scratch}/routes")).count() == 0
