"""Merging deliveries of keyed trips, and fares learnt from earlier months."""

from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.operators import corrections


def test_merging_one_by_one_equals_all_at_once(spark, data_dir, scratch):
    deliveries = jobs.trip_deliveries(spark, f"{data_dir}/odd")
    whole = corrections.merge_deliveries(spark, deliveries, f"{scratch}/whole")
    assert {r.outcome for r in whole.select("outcome").distinct().collect()} == {"current", "withdrawn", "conflict"}
    merged = None
    numbers = [r[0] for r in deliveries.select("delivery").distinct().orderBy("delivery").collect()]
    for step, number in enumerate([*numbers, numbers[-1]]):  # the last one twice
        merged = corrections.merge_deliveries(spark, deliveries.where(F.col("delivery") == number), f"{scratch}/{step}", merged)
    for outcome in ("current", "conflict"):
        a, b = (m.where(F.col("outcome") == outcome).select(*whole.columns) for m in (merged, whole))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_learnt_fares_come_close(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    found = jobs.learn_usual_fares(spark, tables_dir)
    usual = jobs.raw_records(spark, tables_dir).where("file_month <= 9 AND fare_amount > 0").agg(F.median("fare_amount")).first()[0]
    ours, plain, missing = found.agg(
        F.median(F.abs(F.col("usual_fare") - F.col("fare_amount"))), F.median(F.abs(F.lit(usual) - F.col("fare_amount"))), F.count_if(F.col("usual_fare").isNull())
    ).first()
    assert missing == 0 and ours < plain / 3
