"""Distinct counts over any span of months, from a small table that is kept month by month.

Distinct counts cannot be added up: a zone served in two months counts once. So
each month leaves a sketch of what it saw, and sketches of several months merge
into that of all of them. A new or restated month reads its own trips only, and a
report reads no trips at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.tables import write_months

# Log2 of a sketch's cells. The standard error is 0.8%, and a sketch takes 16 KB at most.
SKETCH_CELLS = 14


def add_months(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Put the months in ``trips`` into the sketch table at ``path``, replacing what it holds for them; returns the table.

    One row per vendor and month: its trips, and sketches of the pick-up zones it
    served and of its routes (pairs of known zones).
    """
    route = F.when(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull(), F.xxhash64("pu_location_id", "do_location_id"))
    sketches = trips.groupBy("vendor_id", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg("pu_location_id", SKETCH_CELLS).alias("zones"),
        F.hll_sketch_agg(route, SKETCH_CELLS).alias("routes"),
    )
    write_months(sketches, path)
    return spark.read.schema(sketches.schema).parquet(path)


def quarterly_reach(sketches: DataFrame) -> DataFrame:
    """Trips of each vendor with estimates of its distinct zones and routes, per quarter (``Q1`` to ``Q4``) and for the ``year``."""
    quarter = F.concat(F.lit("Q"), F.ceil(F.col("month") / 3).cast("string"))
    merged = sketches.withColumn("period", F.explode(F.array(quarter, F.lit("year")))).groupBy("vendor_id", "period")
    return merged.agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("zones")).alias("zones_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate"),
    )
