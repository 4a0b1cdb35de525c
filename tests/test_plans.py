"""Physical plans: pushdown, pruning, no Python in the hot path, no pair-producing joins."""

from meterwise import jobs
from meterwise.operators import benchmarks, cleaning, raw_reports, earnings


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_earnings_report_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = plan_of(jobs.earnings_report(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(payment_type)" in plan
    assert "GreaterThanOrEqual(payment_type,1)" in plan
    assert "fare_amount" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_report_uses_python_or_pair_producing_joins(spark, data_dir):
    for name in (
        "cancelled_trips_above_avg",
        "void_ratio_above_avg",
        "top_vendors_mean_fare",
        "card_fee_sweep",
        "top_routes_by_month",
        "earnings_per_mile_by_borough",
        "monthly_earnings_ranking",
        "validate_trip_records",
    ):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_cancellations_are_counted_in_the_benchmark_pass(spark, data_dir):
    """The vendor-month table behind the cancellation report reads the trips once, with partial
    aggregates keyed by vendor and month as the only shuffle of trip data."""
    raw = jobs.clean(spark, f"{data_dir}/sf0.001")
    plan = plan_of(benchmarks.earnings_sums(raw))
    assert plan.count("FileScan parquet") == 1
    assert "partial_count" in plan and "partial_sum" in plan
    assert "Exchange hashpartitioning(vendor_id" in plan


def test_the_benchmark_is_a_global_aggregate_not_a_whole_table_window(spark, data_dir):
    for name in ("cancelled_trips_above_avg", "void_ratio_above_avg", "estimate_top_pickup_zones"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        # The trips were read once into the materialised table; the report reads only that.
        assert "FileScan parquet" not in plan, name
        # A window without partition keys would pull every row into one task.
        assert "windowspecdefinition(specifiedwindowframe" not in plan, name


def test_building_a_report_starts_no_job(spark, data_dir):
    """Once the table is opened (its footer read), building reports runs nothing."""
    sc = spark.sparkContext
    raw = jobs.raw_trips(spark, f"{data_dir}/sf0.001")
    sc.setJobGroup("build-only", "building without running")
    try:
        earnings.monthly_earnings_ranking(cleaning.clean_trips(raw))
        raw_reports.mean_trip_rate(raw)
        raw_reports.top_vendors_mean_fare(raw)
        benchmarks.earnings_sums(cleaning.clean_trips(raw), {"fee_": 0.02})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(sc.statusTracker().getJobIdsForGroup("build-only")) == []


RAW_ROW_JOBS = ("scan_monthly_files", "union_months", "load_monthly_trip_files", "clean_trip_table")


def shuffles_of_raw_rows(plan: str) -> list[str]:
    """Exchanges whose input reaches a file scan without an aggregate, window or limit in between."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line and "Exchange rangepartitioning" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if any(k in below for k in ("HashAggregate", "SortAggregate", "Window", "Limit")):
                break
            if "FileScan" in below or "Scan parquet" in below:
                bad.append(line.strip())
                break
    return bad


def test_no_report_shuffles_raw_trip_rows(spark, data_dir):
    """Every shuffle carries partial aggregates or aggregated rows, never raw trips, so a hot key costs
    one partial row per task."""
    for name in dir(jobs):
        fn = getattr(jobs, name)
        if not callable(fn) or name.startswith("_") or name in RAW_ROW_JOBS:
            continue
        if fn.__module__ != jobs.__name__ or name in ("table_path", "raw_records", "raw_trips", "clean", "zones_table"):
            continue
        if name in ("final_report_run", "draft_report_run", "validate_trip_records", "trips_of_above_avg_vendors"):
            continue
        plan = plan_of(fn(spark, f"{data_dir}/sf0.001"))
        assert shuffles_of_raw_rows(plan) == [], name
