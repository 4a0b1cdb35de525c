"""Means that are equal stay equal however their parts were added up."""

import pytest
from pyspark.sql import functions as F

from meterwise.functions.columns import normalised_flag
from meterwise.operators import benchmarks, comparisons, raw_reports, scenarios
from meterwise.plans import reports

from .trip_rows import at, trip, trips_df


@pytest.mark.parametrize("parts", [1, 5])
def test_equal_annual_means_are_not_above_average(spark, parts):
    months = [(1, 1), (1, 2), (1, 3), (2, 1)]
    trips = trips_df(spark, [trip(v, m, at(0), at(9), 1.0, 1, 2, 2, 0.1) for v, m in months]).repartition(parts)
    assert benchmarks.attach_overall_avg(trips).count() == 2
    assert benchmarks.vendors_above_avg(trips).count() == 0
    assert benchmarks.trips_of_above_avg_vendors(trips).count() == 0
    assert scenarios.card_fee_sweep(trips).where("above").count() == 0


def test_two_cents_above_twenty_million_dollars_are_above(spark):
    rows = [trip(v, 1, at(0), at(9), 1.0, 1, 2, 2, amount) for v, amount in ((1, 20_000_000.0), (2, 20_000_000.02))]
    assert [r.vendor_id for r in benchmarks.vendors_above_avg(trips_df(spark, rows)).collect()] == [2]


@pytest.mark.parametrize("parts", [1, 3])
def test_equal_trip_rates_reach_the_benchmark(spark, scratch, parts):
    trips = trips_df(spark, [trip(v, 1, at(0), at(9), 1.0, 1, 2, 2, 0.1) for v in (1, 2, 2)]).repartition(parts)
    assert raw_reports.vendor_months_above_rate(trips).count() == 2
    assert raw_reports.vendor_months_above_rate(trips, benchmark=trips).count() == 2
    assert raw_reports.void_ratio_above_avg(trips, benchmark=trips).count() == 2
    assert comparisons.compare_months_with_january(trips).where("keeps_up").count() == 2
    run = reports.draft_report_run(spark, trips, f"{scratch}/draft-{parts}")
    assert run.where("report = 'void_ratio'").count() == 2


def test_report_run_has_every_vendor(spark, scratch):
    rows = [
        trip(None, 1, at(0), at(9), 1.0, 1, 2, 2, 9.0),  # no vendor
        trip(7, 1, at(0), at(9), 3.0, 1, 2, 6, 1.0),  # only voided trips: no billable one to divide by
        trip(None, 1, at(0), at(9), 1.0, 1, 2, 6, 1.0),
    ]
    trips = trips_df(spark, rows)
    run = reports.draft_report_run(spark, trips, f"{scratch}/draft")
    got = {(r.report, r.vendor_id): r.value for r in run.collect() if not r.report.startswith("surcharge")}
    assert got == {("mean_trip_rate", None): 9.0, ("void_ratio", None): 1.0, ("top_mean_fare", None): 9.0, ("top_mean_fare", 7): None}
    assert raw_reports.void_ratio_above_avg(trips).count() == 0
    assert raw_reports.top_vendors_mean_fare(trips).count() == 0
    assert raw_reports.top_vendors_mean_fare(trips, ranking_trips=trips).count() == 0


def test_flags_are_trimmed_of_all_white_space(spark):
    flags = spark.createDataFrame([("y\t",), ("\nN ",), ("yes",), (None,)], "flag string")
    assert [r[0] for r in flags.select(normalised_flag(F.col("flag"))).collect()] == ["Y", "N", None, None]
