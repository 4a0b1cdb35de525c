"""Whole report runs: every report of a family, each written as its own table.

A run reads the trips once. ``final_report_run`` cleans them and
aggregates them into one vendor-month table of exact sums (plain and net
of the card fee); ``draft_report_run`` aggregates the raw trips into one
vendor-month table of rate, fare, distance and void sums (plain and with
the card surcharge). That table is written to the run's folder, and the
six reports of the family are computed from it, each written as its own
table. The run returns all of them stacked in one long table
(report, vendor_id, month, value[, rank]) read back from what was written.
Report tables are written to new paths only: an existing path is an error,
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import ratio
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
)
from meterwise.operators.benchmarks import cancelled_from_sums, earnings_sums
from meterwise.operators.cleaning import clean_trips
from meterwise.operators.earnings import ranked_within_month
from meterwise.operators.pricing import DEFAULT_RATE
from meterwise.operators.raw_reports import top_mean_fare_from_sums, vendor_month_sums, void_ratio_from_sums
from meterwise.schema import VENDOR_MONTH


def _long(report: str, df: DataFrame, value: str, with_rank: bool) -> DataFrame:
    cols = [
        F.lit(report).alias("report"),
        *VENDOR_MONTH,
        F.col(value).cast("double").alias("value"),
    ]
    if with_rank:
        cols.append((F.col("rank") if "rank" in df.columns else F.lit(None)).cast("long").alias("rank"))
    return df.select(*cols)


def _write_each(spark: SparkSession, out_dir: str, reports: dict[str, DataFrame]) -> DataFrame:
    stacked = None
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        stacked = back if stacked is None else stacked.unionByName(back)
    return stacked


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def final_reports(sums: DataFrame) -> dict[str, DataFrame]:
    """The six final reports, in long form, from ``earnings_sums(clean, {"fee_": rate})``."""
    out = {}
    for prefix in ("", "fee_"):
        epm = sums.where(F.col("moving_distance").isNotNull()).select(
            *VENDOR_MONTH, ratio(f"{prefix}moving_earnings", "moving_distance").alias("value")
        )
        ranking = ranked_within_month(
            sums.select(*VENDOR_MONTH, ratio(f"{prefix}earnings", "total_distance").alias("value")), "value"
        )
        out[f"{prefix}earnings_per_mile"] = _long(f"{prefix}earnings_per_mile", epm, "value", True)
        out[f"{prefix}cancelled_trips"] = _long(
            f"{prefix}cancelled_trips", cancelled_from_sums(sums, prefix), "cancelled_trips", True
        )
        out[f"{prefix}monthly_ranking"] = _long(f"{prefix}monthly_ranking", ranking, "value", True)
    return out


def final_report_run(spark: SparkSession, trips: DataFrame, out_dir: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Clean once, aggregate once, then write the six final reports, each as its own table under ``out_dir``.

    Columns: report, vendor_id, month, value, rank (NULL outside the ranking reports).
    """
    sums = _written(spark, earnings_sums(clean_trips(trips), {"fee_": rate}), f"{out_dir}/vendor_month_sums")
    return _write_each(spark, out_dir, final_reports(sums))


def draft_reports(sums: DataFrame) -> dict[str, DataFrame]:
    """The six raw-trip reports, in long form, from ``vendor_month_sums(trips, {"surcharge_": rate})``.

    Every vendor counts, the NULL one too; a value whose divisor is 0 is NULL.
    """
    out = {}
    for prefix in ("", "surcharge_"):
        rate = sums.where(F.col("billable") > 0).select(
            *VENDOR_MONTH, F.try_divide(F.col(f"{prefix}rate_sum"), F.col("billable")).alias("value")
        )
        out[f"{prefix}mean_trip_rate"] = _long(f"{prefix}mean_trip_rate", rate, "value", False)
        out[f"{prefix}void_ratio"] = _long(f"{prefix}void_ratio", void_ratio_from_sums(sums, prefix), "void_ratio", False)
        out[f"{prefix}top_mean_fare"] = _long(
            f"{prefix}top_mean_fare", top_mean_fare_from_sums(sums, prefix), "mean_fare", False
        )
    return out


def draft_report_run(spark: SparkSession, trips: DataFrame, out_dir: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Aggregate the raw trips once, then write the six raw-trip reports, each as its own table.

    Columns: report, vendor_id, month, value.
    """
    sums = _written(spark, vendor_month_sums(trips, {"surcharge_": rate}), f"{out_dir}/vendor_month_sums")
    return _write_each(spark, out_dir, draft_reports(sums))


def _long_sql(report: str, select: str, value: str, rank: str | None) -> str:
    rank_col = f", {rank} AS rank" if rank is not None else ""
    return f"SELECT '{report}' AS report, vendor_id, month, CAST({value} AS DOUBLE) AS value{rank_col} FROM ({select}) x"


# Plain-SQL statements of the same results over the delivered trip table (rate 2%).
FINAL_REPORT_RUN_SQL = (
    f"WITH {TRIPS_CTE}, {CLEAN_CTE}, {FEE_CTE}, {epm_cte('clean', 'clean_epm')}, {epm_cte('fee', 'fee_epm')} "
    + " UNION ALL ".join(
        [
            _long_sql("earnings_per_mile", "SELECT * FROM clean_epm", "earnings_per_mile", "CAST(NULL AS BIGINT)"),
            _long_sql("cancelled_trips", cancelled_above_select("clean"), "cancelled_trips", "CAST(NULL AS BIGINT)"),
            _long_sql("monthly_ranking", ranking_select("clean"), "earnings_per_mile", "rank"),
            _long_sql("fee_earnings_per_mile", "SELECT * FROM fee_epm", "earnings_per_mile", "CAST(NULL AS BIGINT)"),
            _long_sql("fee_cancelled_trips", cancelled_above_select("fee"), "cancelled_trips", "CAST(NULL AS BIGINT)"),
            _long_sql("fee_monthly_ranking", ranking_select("fee"), "earnings_per_mile", "rank"),
        ]
    )
)
DRAFT_REPORT_RUN_SQL = f"WITH {TRIPS_CTE}, {SURCHARGE_CTE} " + " UNION ALL ".join(
    [
        _long_sql("mean_trip_rate", billable_rate_select("trips", True), "mean_trip_rate", None),
        _long_sql("void_ratio", void_ratio_select("trips", True), "void_ratio", None),
        _long_sql("top_mean_fare", top_mean_fare_select("trips", True), "mean_fare", None),
        _long_sql("surcharge_mean_trip_rate", billable_rate_select("sur", True), "mean_trip_rate", None),
        _long_sql("surcharge_void_ratio", void_ratio_select("sur", True), "void_ratio", None),
        _long_sql("surcharge_top_mean_fare", top_mean_fare_select("sur", True), "mean_fare", None),
    ]
)
