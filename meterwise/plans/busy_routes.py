"""The busiest routes over any span of months, from small sketches that are kept month by month.

Counting every pair of zones takes memory for every pair. A sketch keeps counters
for the frequent ones only and still says how far they may be off, whatever the
spread of the trips. Sketches of several months merge into that of all of them, so
a new or restated month reads its own trips only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterwise.plans.tables import write_months

# Routes that a sketch has counters for. Up to that many different ones are counted exactly.
TRACKED_ROUTES = 20_000


def error_share(tracked: int) -> float:
    """The largest error of a count, as a share of all counted trips: 3.5 over the size of the sketch's hash table.

    That is the smallest power of two of which ``tracked`` is at most three quarters.
    """
    return 3.5 / (1 << (-(-tracked * 4 // 3) - 1).bit_length())


def add_months(spark: SparkSession, trips: DataFrame, path: str, tracked: int = TRACKED_ROUTES) -> DataFrame:
    """Put the months in ``trips`` into the sketch table at ``path``, replacing what it holds for them; returns the table.

    Trips with an unknown zone have no route and are left out.
    """
    known = trips.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    route = "concat_ws(':', pu_location_id, do_location_id)"
    sketches = known.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), F.expr(f"approx_top_k_accumulate({route}, {tracked})").alias("routes"))
    write_months(sketches, path)
    return spark.read.schema(sketches.schema).parquet(path)


def busiest_routes(sketches: DataFrame, count: int = 10, tracked: int = TRACKED_ROUTES) -> DataFrame:
    """The ``count`` busiest routes per quarter (``Q1`` to ``Q4``) and of the ``year``, by estimated trips.

    ``max_error`` is how far an estimate may be off at most. Routes with equal estimates are
    ranked by their zones. ``tracked`` is that of the sketches.
    """
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
    merged = sketches.withColumn("period", F.explode(F.array(quarter, F.lit("year")))).groupBy("period")
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(routes, {tracked}), {count})")
    routes = merged.agg(F.sum("trips").alias("trips"), top.alias("top")).select("period", "trips", F.explode("top").alias("t"))
    zones = F.split("t.item", ":")
    named = routes.select(
        "period",
        zones[0].cast("long").alias("pu_location_id"),
        zones[1].cast("long").alias("do_location_id"),
        F.col("t.count").alias("trips_estimate"),
        F.ceil(F.col("trips") * error_share(tracked)).alias("max_error"),
    )
    order = Window.partitionBy("period").orderBy(F.desc("trips_estimate"), "pu_location_id", "do_location_id")
    return named.select("period", F.row_number().over(order).alias("rank"), *named.columns[1:])
