"""Tables that tell trips apart while files stream in: corrected trips, and records that must count once.

Every micro-batch writes a part of its own, named for its number. A batch that
is run again after a stop writes the same part again, so nothing is lost or
doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.columns import exact_sum, ratio
from meterwise.operators.cleaning import clean_trips, filter_moving
from meterwise.operators.corrections import DELIVERY_COLUMNS, merged_states
from meterwise.schema import FILE_MONTH, TRIP_COLUMNS, TRIP_SCHEMA, VENDOR_MONTH
from meterwise.sources.trips import trips_from_records
from meterwise.streaming.jobs import RECORD_SCHEMA, _opened, _run, check_files, trip_file_stream

BATCH = T.StructField("batch", T.LongType())
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField(FILE_MONTH, T.IntegerType()),
        *RECORD_SCHEMA,
    ]
)


def stream_corrected_trips(spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a live table of trips whose states arrive in any order: ``trip_id``, ``delivery``, ``outcome`` and the trip.

    The state store holds each trip's latest delivery, and a micro-batch writes the trips that it
    changed. ``outcome`` is ``current``, ``withdrawn`` or, where rows of the latest delivery
    differ, ``conflict``; one of these rows is shown. States grow with the number of trips, so a
    cluster should keep them in the RocksDB state store.
    """
    check_files(spark, source, DELIVERY_SCHEMA)
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    states = merged_states(trips_from_records(reader.parquet(source), extra=DELIVERY_COLUMNS))

    def write_batch(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={number}")

    _run(spark, states.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    changes = _opened(spark, table_path, T.StructType([*states.schema, BATCH]), "/batch=0")
    columns = [c for c in states.columns if c != "trip_id"]
    return changes.groupBy("trip_id").agg(F.max(F.struct("batch", *columns)).alias("s")).select("trip_id", *(f"s.{c}" for c in columns))


def stream_corrected_earnings(spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Earnings per mile of every vendor-month over the trips that stand after all corrections so far."""
    live = stream_corrected_trips(spark, source, table_path, checkpoint, max_files_per_trigger)
    moving = filter_moving(clean_trips(live.where("outcome = 'current'").select(*TRIP_COLUMNS)))
    earnings, distance = exact_sum("total_amount"), exact_sum("trip_distance")
    return moving.groupBy(*VENDOR_MONTH).agg(F.count("*").alias("trips"), earnings.alias("earnings"), ratio(earnings, distance).alias("earnings_per_mile"))


@dataclass(frozen=True)
class OnceOutput:
    """Trip records, each once, and how many repeats were left out per file."""

    trips: DataFrame
    repeats: DataFrame


def stream_trips_once(spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> OnceOutput:
    """Add arriving trip files to the trips table, each record once however often and late it comes again.

    Records are the same if all columns of the trips table are equal, NULL equal to NULL. The month
    is one of them, so a micro-batch is compared with the months that it holds and
    no others; nothing has to be remembered between batches.
    """
    trips_path, repeats_path = f"{out_path}/trips", f"{out_path}/repeats"
    written = T.StructType([*TRIP_SCHEMA, T.StructField("source_file", T.StringType()), BATCH])
    counted = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("records", T.LongType()), T.StructField("repeats", T.LongType()), BATCH])

    def table() -> DataFrame:
        return _opened(spark, trips_path, written, "/batch=-1/month=0")

    def write_batch(batch: DataFrame, number: int) -> None:
        months = [r.month for r in batch.select("month").distinct().collect()]
        earlier = table().where(F.col("month").isin(months) & (F.col("batch") < number))
        rows = batch.withColumn("known", F.lit(False)).unionByName(earlier.drop("batch").withColumn("known", F.lit(True)))
        records = rows.groupBy(*TRIP_COLUMNS).agg(F.max("known").alias("known"), F.min("source_file").alias("source_file"))
        records.where("NOT known").drop("known").write.mode("overwrite").partitionBy("month").parquet(f"{trips_path}/batch={number}")
        kept = table().where(F.col("batch") == number).groupBy("source_file").agg(F.count("*").alias("kept"))
        files = batch.groupBy("source_file").agg(F.count("*").alias("records")).join(kept, "source_file", "left")
        counts = files.select("source_file", "records", (F.col("records") - F.coalesce("kept", F.lit(0))).alias("repeats"))
        counts.write.mode("overwrite").parquet(f"{repeats_path}/batch={number}")

    trips = trip_file_stream(spark, source, max_files_per_trigger, extra=["source_file"])
    _run(spark, trips.writeStream.foreachBatch(write_batch), checkpoint)
    return OnceOutput(table().select(*TRIP_COLUMNS), _opened(spark, repeats_path, counted, "/batch=-1").drop("batch"))
