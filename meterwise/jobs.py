"""Report jobs over a folder of delivered tables.

Each function takes a Spark session and a folder holding the delivered
Parquet tables (``taxi_trips.parquet`` plus the ``taxi_zones``,
``payment_codes`` and ``rate_codes`` lookups) and returns the report as a
DataFrame. Jobs that write tables, and reports that use one grouped result
several times, write to a new folder under the session's
``spark.checkpoint.dir`` before they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import (
    approx,
    benchmarks,
    cleaning,
    comparisons,
    corrections,
    earnings,
    earnings_cube,
    fleet,
    forecasts,
    pricing,
    quality,
    raw_reports,
    routes,
    scenarios,
    usual_fares,
    waiting,
    zones,
)
from meterwise.plans import busy_routes, keyed_table, reach, reports, tables
from meterwise.plans.workspace import run_folder
from meterwise.sources import trips as sources


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered trip records, source spelling."""
    return spark.read.parquet(table_path(tables_dir, "taxi_trips"))


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table: every delivered record, typed and renamed, month from its file."""
    return sources.trips_from_records(raw_records(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, tables_dir))


def zones_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "taxi_zones"))


# Loading ---------------------------------------------------------------------------------


def scan_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed rows of all twelve monthly files, each with its ``source_month``."""
    year = sources.delivered_year(raw_records(spark, tables_dir))
    return year.select(*[c for c in year.columns if c != "month"], F.col("month").alias("source_month"))


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_trips(spark, tables_dir)


def period_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.period_row_counts(spark, raw_trips(spark, tables_dir))


def load_monthly_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    year = sources.delivered_year(raw_records(spark, tables_dir))
    return tables.load_trips(spark, year, f"{run_folder(spark, 'trips')}/trips")


def clean_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = tables.clean_trip_table(spark, raw_trips(spark, tables_dir), run_folder(spark, "clean_trips"))
    return out.clean


def remove_repeated_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.remove_repeated_trip_records(raw_trips(spark, tables_dir))


# Cleaning and repricing ------------------------------------------------------------------


def filter_valid_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_valid_payment(raw_trips(spark, tables_dir))


def zero_no_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.zero_no_charge(raw_trips(spark, tables_dir))


def filter_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_time_order(raw_trips(spark, tables_dir))


def filter_nonneg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_nonneg_amount(raw_trips(spark, tables_dir))


def filter_nonneg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_nonneg_distance(raw_trips(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir)


def filter_moving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_moving(clean(spark, tables_dir))


def filter_billable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_billable(raw_trips(spark, tables_dir))


def filter_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_cancelled(clean(spark, tables_dir))


def apply_card_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.apply_card_fee(clean(spark, tables_dir))


def apply_card_surcharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.apply_card_surcharge(raw_trips(spark, tables_dir))


# Earnings per mile and its benchmark (clean trips) ---------------------------------------


def vendor_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.vendor_month_totals(clean(spark, tables_dir))


def earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.earnings_per_mile(clean(spark, tables_dir))


def earnings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.earnings_report(clean(spark, tables_dir))


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.report_preview(earnings.earnings_report(clean(spark, tables_dir)))


def monthly_earnings_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.monthly_earnings_ranking(clean(spark, tables_dir))


def earnings_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.earnings_month_over_month(clean(spark, tables_dir))


def cumulative_vendor_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.cumulative_vendor_earnings(clean(spark, tables_dir))


def overall_avg_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.overall_avg_earnings(clean(spark, tables_dir))


def vendor_annual_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.vendor_annual_avg(clean(spark, tables_dir))


def attach_overall_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.attach_overall_avg(clean(spark, tables_dir))


def vendors_above_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.vendors_above_avg(clean(spark, tables_dir))


def trips_of_above_avg_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.trips_of_above_avg_vendors(clean(spark, tables_dir))


def cancelled_trips_above_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.cancelled_trips_above_avg(clean(spark, tables_dir))


# Raw-trip reports -------------------------------------------------------------------------


def mean_trip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.mean_trip_rate(raw_trips(spark, tables_dir))


def overall_trip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.overall_trip_rate(raw_trips(spark, tables_dir))


def void_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.void_counts(raw_trips(spark, tables_dir))


def vendor_months_above_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.vendor_months_above_rate(raw_trips(spark, tables_dir))


def void_ratio_above_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.void_ratio_above_avg(raw_trips(spark, tables_dir))


def vendor_month_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.vendor_month_distance(raw_trips(spark, tables_dir))


def mean_fare_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.mean_fare_per_trip(raw_trips(spark, tables_dir))


def top_vendors_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.top_vendors_by_distance(raw_trips(spark, tables_dir))


def top_vendors_mean_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.top_vendors_mean_fare(raw_trips(spark, tables_dir))


def top_vendor_months_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.top_vendor_months_count(raw_trips(spark, tables_dir))


# What-if reports --------------------------------------------------------------------------


def fee_earnings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.fee_earnings_report(clean(spark, tables_dir))


def fee_cancelled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.fee_cancelled_trips(clean(spark, tables_dir))


def fee_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.fee_monthly_ranking(clean(spark, tables_dir))


def surcharge_mean_trip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.surcharge_mean_trip_rate(raw_trips(spark, tables_dir))


def surcharge_overall_trip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.surcharge_overall_trip_rate(raw_trips(spark, tables_dir))


def surcharge_void_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.surcharge_void_ratio(raw_trips(spark, tables_dir))


def surcharge_top_mean_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.surcharge_top_mean_fare(raw_trips(spark, tables_dir))


def card_fee_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.card_fee_sweep(clean(spark, tables_dir))


def fee_break_even_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.fee_break_even_rate(clean(spark, tables_dir))


def vendor_rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.vendor_rank_stability(clean(spark, tables_dir))


def vendor_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earnings.vendor_share_of_month(clean(spark, tables_dir))


# Two views side by side -------------------------------------------------------------------


def compare_months_with_january(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.compare_months_with_january(raw_trips(spark, tables_dir))


def reconcile_draft_and_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.reconcile_draft_and_final(raw_trips(spark, tables_dir))


def implausible_trip_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report; the implausible trips themselves are written to a table of their own for review."""
    trips = clean(spark, tables_dir)
    fast = cleaning.filter_moving(trips).where(comparisons.is_implausible())
    fast.write.mode("errorifexists").parquet(f"{run_folder(spark, 'review')}/implausible_trips")
    return comparisons.implausible_trip_impact(trips)


def learn_usual_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = raw_records(spark, tables_dir)
    return usual_fares.usual_fares(cleaning.clean_trips(sources.trips_from_records(records, extra=["RatecodeID", "fare_amount"])))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of a record, equal in every delivered column, count once."""
    trips = sources.trips_from_records(raw_records(spark, tables_dir).distinct())
    return fleet.peak_trips_under_way(cleaning.clean_trips(trips))


def cancellations_under_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of a record, equal in every delivered column, count once."""
    trips = sources.trips_from_records(raw_records(spark, tables_dir).distinct())
    return fleet.cancellations_under_load(cleaning.clean_trips(trips))


# Trips with an id, and their corrections --------------------------------------------------


def trip_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = spark.read.parquet(table_path(tables_dir, "trip_deliveries"))
    return sources.trips_from_records(records, extra=corrections.DELIVERY_COLUMNS)


def merge_trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'keyed_trips')}/trips"
    return corrections.current_trips(corrections.merge_deliveries(spark, trip_deliveries(spark, tables_dir), path))


def merge_deliveries_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery as a bucketed table, and all later ones merged into it bucket by bucket."""
    deliveries, folder = trip_deliveries(spark, tables_dir), run_folder(spark, "keyed_table")
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed_table.create_keyed_table(deliveries.where("delivery = 1"), f"{name}_first", f"{folder}/first", buckets)
    later = deliveries.where("delivery > 1")
    return keyed_table.trips_of(keyed_table.merge_delivery(spark, f"{name}_first", later, f"{name}_merged", f"{folder}/merged"))


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.restatement_impact(trip_deliveries(spark, tables_dir))


# Zones, payments, quality -----------------------------------------------------------------


def earnings_per_mile_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.earnings_per_mile_by_borough(clean(spark, tables_dir), zones_table(spark, tables_dir))


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = spark.read.parquet(table_path(tables_dir, "payment_codes"))
    return zones.payment_mix_by_month(raw_trips(spark, tables_dir), codes)


def rate_code_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = cleaning.clean_trips(sources.trips_from_records(raw_records(spark, tables_dir), extra=["RatecodeID"]))
    codes = spark.read.parquet(table_path(tables_dir, "rate_codes"))
    return zones.rate_code_earnings(trips, codes)


def cancelled_trips_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.cancelled_trips_by_zone(clean(spark, tables_dir), zones_table(spark, tables_dir))


def top_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.top_routes_by_month(clean(spark, tables_dir), zones_table(spark, tables_dir))


def borough_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.borough_cancellation_rate(clean(spark, tables_dir), zones_table(spark, tables_dir))


def airport_trip_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.airport_trip_earnings(clean(spark, tables_dir), zones_table(spark, tables_dir))


def zone_pair_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_pair_earnings(clean(spark, tables_dir), zones_table(spark, tables_dir))


def vendor_zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.vendor_zone_coverage(clean(spark, tables_dir))


def like_for_like_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.like_for_like_earnings(clean(spark, tables_dir))


def zone_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.zone_worth(clean(spark, tables_dir))


def wait_for_next_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waiting.wait_for_next_fare(clean(spark, tables_dir))


def forecast_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick-ups to expect in the last quarter, from every delivered trip of the first nine months."""
    return forecasts.forecast_hourly_pickups(raw_trips(spark, tables_dir))


def trip_earnings_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'earnings_cube')}/trip_earnings"
    return earnings_cube.write_earnings_cube(spark, clean(spark, tables_dir), zones_table(spark, tables_dir), path)


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_trip_records(raw_trips(spark, tables_dir))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fare_total_mismatch(raw_records(spark, tables_dir))


def hourly_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hourly_trip_profile(clean(spark, tables_dir))


def store_forward_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.store_forward_flag_profile(raw_records(spark, tables_dir))


def validate_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report, written as a table and read back."""
    path = f"{run_folder(spark, 'quality')}/trip_record_quality"
    quality.validate_trip_records(raw_trips(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Approximate summaries --------------------------------------------------------------------


def approx_distinct_zones_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_zones_per_vendor(raw_trips(spark, tables_dir))


def quarterly_vendor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones and routes that each vendor serves per quarter, from sketches kept by month."""
    return reach.quarterly_reach(reach.add_months(spark, raw_trips(spark, tables_dir), f"{run_folder(spark, 'reach')}/months"))


def busiest_routes_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest routes of each quarter and of the year, from sketches kept by month."""
    return busy_routes.busiest_routes(busy_routes.add_months(spark, raw_trips(spark, tables_dir), f"{run_folder(spark, 'busy_routes')}/months"))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distance_quantiles(clean(spark, tables_dir))


def approx_earnings_per_mile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_earnings_per_mile_quantiles(clean(spark, tables_dir))


def estimate_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.estimate_top_pickup_zones(raw_trips(spark, tables_dir))


# Whole report runs ------------------------------------------------------------------------


def final_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.final_report_run(spark, raw_trips(spark, tables_dir), run_folder(spark, "final_reports"))


def draft_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.draft_report_run(spark, raw_trips(spark, tables_dir), run_folder(spark, "draft_reports"))
