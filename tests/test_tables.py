"""Loading monthly files, restating a month, cleaning with quarantine."""

import pytest
from pyspark.sql import functions as F
from meterwise.sources import trips as sources
from .trip_rows import GOLDEN, trips_df

SOURCE_NAMES = {
    "vendor_id": "VendorID",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
}


def write_month_files(spark, folder, rows):
    """One Parquet file per month in the source spelling; month 2 drifts in column order, case and type."""
    df = trips_df(spark, rows)
    paths = {}
    for m in sorted({r[1] for r in rows}):
        part = df.where(F.col("month") == m).drop("month")
        for new, old in SOURCE_NAMES.items():
            part = part.withColumnRenamed(new, old)
        if m == 2:
            part = part.select(
                F.col("total_amount").alias("Total_Amount"),
                F.col("payment_type").cast("double"),
                *[c for c in part.columns if c not in ("total_amount", "payment_type")],
            )
        paths[m] = f"{folder}/tripdata_2022-{m:02d}.parquet"
        part.coalesce(1).write.parquet(paths[m])
    return paths


def test_monthly_files_load_by_name_and_keep_every_row(spark, scratch):
    paths = write_month_files(spark, scratch, GOLDEN)
    frames = sources.scan_monthly_files(spark, paths, months=[1, 2])
    year = sources.union_months(frames)
    assert year.columns == list(trips_df(spark, GOLDEN).columns)
    assert sorted(year.collect(), key=str) == sorted(trips_df(spark, GOLDEN).collect(), key=str)


def test_missing_month_or_column_is_named(spark, scratch):
    paths = write_month_files(spark, scratch, GOLDEN)
    with pytest.raises(sources.MissingInputError, match="month 3"):
        sources.scan_monthly_files(spark, paths, months=[1, 2, 3])
    broken = f"{scratch}/broken.parquet"
    spark.read.parquet(paths[1]).drop("trip_distance").write.parquet(broken)
    with pytest.raises(sources.MissingInputError, match="trip_distance"):
        sources.scan_monthly_files(spark, {1: broken}, months=[1])


def test_delivered_table_missing_month_is_named(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/taxi_trips.parquet").where("file_month <> 5")
    with pytest.raises(sources.MissingInputError, match=r"\[5\]"):
        sources.delivered_year(records)
