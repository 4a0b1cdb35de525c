"""A large table of trips with ids, into which small deliveries are merged without shuffling it.

The table is bucketed by trip id: all that is known of a trip lies in the
bucket of its id. A delivery is dealt over as many buckets and joined to the
table bucket by bucket. So only the delivery travels through the cluster; the
table is read and written where it lies. Each merge writes a new version and
leaves the one before as it is, so a merge that stops halfway can be run again.

A trip has one row: the number of its highest delivery, and the smallest and the
largest row which that delivery gave it. They differ only if nobody can tell
which one holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.corrections import latest_states
from meterwise.schema import TRIP_COLUMNS


def _write(states: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    states.write.bucketBy(buckets, "trip_id").sortBy("trip_id").option("path", path).saveAsTable(table)
    return states.sparkSession.table(table)


def create_keyed_table(deliveries: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """A new keyed table named ``table`` with its files at ``path``; returns it.

    Every merge works on one bucket per task, so a bucket should hold what fits a task well.
    """
    return _write(latest_states(deliveries.repartition(buckets, "trip_id")), table, path, buckets)


def bucket_count(spark: SparkSession, table: str) -> int:
    """How many buckets a table has."""
    return int(spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Num Buckets'").first()["data_type"])


def merged_with_delivery(spark: SparkSession, table: str, delivery: DataFrame) -> DataFrame:
    """The rows of ``table`` once ``delivery`` is merged in. Merging a delivery again changes nothing."""
    old = spark.table(table).alias("old")
    new = latest_states(delivery.repartition(bucket_count(spark, table), "trip_id")).alias("new")
    older, newer = F.col("old.delivery"), F.col("new.delivery")

    def pick(column: str, if_equal: Column) -> Column:
        kept = F.when(older.isNull() | (newer > older), F.col(f"new.{column}")).when(newer.isNull() | (newer < older), F.col(f"old.{column}"))
        return kept.otherwise(if_equal).alias(column)

    return old.join(new, "trip_id", "full").select(
        "trip_id", pick("delivery", older), pick("low", F.least("old.low", "new.low")), pick("high", F.greatest("old.high", "new.high"))
    )


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, new_table: str, path: str) -> DataFrame:
    """Merge ``delivery`` into ``table`` and write the result as ``new_table`` with its files at ``path``; returns it."""
    return _write(merged_with_delivery(spark, table, delivery), new_table, path, bucket_count(spark, table))


def trips_of(states: DataFrame) -> DataFrame:
    """The trips of a keyed table that are neither withdrawn nor in conflict."""
    return states.where("low <=> high AND NOT low.withdrawn").select("trip_id", *[F.col(f"high.{c}").alias(c) for c in TRIP_COLUMNS], "delivery")
