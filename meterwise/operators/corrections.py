"""Trips with an id that later deliveries correct, withdraw or add.

Each delivered row is the state of one trip in one delivery. A trip's latest
rows are those of its highest delivery; copies of one row count once. If they
still differ, nobody can tell which one holds, so the trip is in conflict.

The smallest and the largest of a trip's latest rows say all of this: they are
equal unless there is a conflict. So a trip is one partial aggregate wherever
its rows lie, and merging what is left of earlier deliveries with new ones
gives the same table as merging all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.columns import EXACT, ratio
from meterwise.functions.sql_text import xsum
from meterwise.operators.cleaning import clean_trips, filter_moving
from meterwise.schema import TRIP_COLUMNS, VENDOR_MONTH

# Beside the trips-table columns: what a delivered row says about its trip's state.
DELIVERY_COLUMNS = ["trip_id", "delivery", "withdrawn"]


def latest_states(deliveries: DataFrame) -> DataFrame:
    """One row per trip: its highest ``delivery``, and the smallest and largest row (``low``, ``high``) it has there."""
    values = F.struct("withdrawn", *TRIP_COLUMNS)
    latest = deliveries.groupBy("trip_id").agg(
        F.max(F.struct("delivery", values.alias("state"))).alias("top"),
        F.min(F.struct((-F.col("delivery")).alias("newest_first"), values.alias("state"))).alias("bottom"),
    )
    return latest.select("trip_id", "top.delivery", F.col("bottom.state").alias("low"), F.col("top.state").alias("high"))


def merged_states(deliveries: DataFrame) -> DataFrame:
    """The latest rows of every trip with their ``outcome``: ``current``, ``withdrawn`` or ``conflict``.

    A current or withdrawn trip has one row, a trip in conflict two that differ.
    The result can be merged again with later deliveries.
    """
    low, high = F.col("low"), F.col("high")
    # False sorts before true, so the smallest row is withdrawn only if all are.
    outcome = F.when(low["withdrawn"], "withdrawn").when(low.eqNullSafe(high), "current").otherwise("conflict")
    states = F.when(outcome == "conflict", F.array(low, high)).otherwise(F.array(high))
    return latest_states(deliveries).select("trip_id", "delivery", outcome.alias("outcome"), F.explode(states).alias("s")).select(
        "trip_id", "delivery", "outcome", "s.*"
    )


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Merge ``deliveries`` into a new trips table at ``path``, written by outcome; returns it read back.

    ``earlier`` is the result of a merge before. Trips in conflict and withdrawn ones
    are set aside under their own outcome, as later deliveries may settle them.
    """
    rows = deliveries.select(*DELIVERY_COLUMNS, *TRIP_COLUMNS)
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*rows.columns))
    merged = merged_states(rows)
    merged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def current_trips(merged: DataFrame) -> DataFrame:
    """The trips table of a merge: one row per trip that is neither withdrawn nor in conflict."""
    return merged.where("outcome = 'current'").select("trip_id", *TRIP_COLUMNS, "delivery")


def restatement_impact(deliveries: DataFrame) -> DataFrame:
    """Earnings per mile of every vendor-month as first delivered and as it stands now, with the change.

    Both versions come from one pass over the deliveries. Vendor-months that did not
    change are reported too.
    """
    values = F.struct("withdrawn", *TRIP_COLUMNS)
    first = F.when(F.col("delivery") == 1, values)
    states = deliveries.groupBy("trip_id").agg(
        F.min(first).alias("first_low"),
        F.max(first).alias("first_high"),
        F.min(F.struct((-F.col("delivery")).alias("newest_first"), values.alias("state"))).alias("low"),
        F.max(F.struct("delivery", values.alias("state"))).alias("high"),
    )
    versions = F.array(
        F.struct(F.lit("first").alias("version"), F.col("first_low").alias("low"), F.col("first_high").alias("high")),
        F.struct(F.lit("current").alias("version"), F.col("low.state").alias("low"), F.col("high.state").alias("high")),
    )
    trips = states.select(F.explode(versions).alias("v")).where("v.low <=> v.high AND NOT v.low.withdrawn").select("v.version", "v.high.*")
    moving = filter_moving(clean_trips(trips))
    sums = []
    for version in ("first", "current"):
        here = F.col("version") == version
        amount, distance = (F.sum(F.when(here, F.col(c).try_cast(EXACT))).cast("double") for c in ("total_amount", "trip_distance"))
        sums += [F.count_if(here).alias(f"{version}_trips"), ratio(amount, distance).alias(f"{version}_earnings_per_mile")]
    return moving.groupBy(*VENDOR_MONTH).agg(*sums).select(
        *VENDOR_MONTH,
        "first_trips",
        "current_trips",
        "first_earnings_per_mile",
        "current_earnings_per_mile",
        (F.col("current_earnings_per_mile") - F.col("first_earnings_per_mile")).alias("change"),
    )


# Plain-SQL statements of the same results over the delivered table of keyed trips.
_STATE = """CAST(VendorID AS BIGINT) AS vendor_id, CAST(file_month AS INTEGER) AS month, tpep_pickup_datetime AS pickup_ts,
       tpep_dropoff_datetime AS dropoff_ts, trip_distance, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       payment_type, total_amount"""


def _settled(name: str, rows: str) -> str:
    """Trips whose distinct ``rows`` are a single one that is not withdrawn."""
    return f"""{name} AS (
  SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY trip_id) AS versions FROM (SELECT DISTINCT * FROM {rows}) d) v
  WHERE versions = 1 AND NOT withdrawn)"""


_LATEST = "(SELECT * FROM trip_deliveries QUALIFY delivery = MAX(delivery) OVER (PARTITION BY trip_id)) l"
_FIRST = "(SELECT * FROM trip_deliveries WHERE delivery = 1) f"
MERGE_TRIP_CORRECTIONS_SQL = f"WITH {_settled('latest', _LATEST)} SELECT trip_id, {_STATE}, delivery FROM latest"


def _version_sql(name: str) -> str:
    return f"""SELECT vendor_id, month, COUNT(*) AS trips, {xsum("amount")} / {xsum("trip_distance")} AS epm
  FROM (SELECT *, CASE WHEN payment_type = 3 THEN 0.0 ELSE total_amount END AS amount FROM (SELECT {_STATE} FROM {name}) s) c
  WHERE payment_type BETWEEN 1 AND 6 AND pickup_ts <= dropoff_ts AND amount >= 0 AND trip_distance > 0
  GROUP BY vendor_id, month"""


RESTATEMENT_IMPACT_SQL = f"""WITH {_settled('latest', _LATEST)}, {_settled('earliest', _FIRST)},
now AS ({_version_sql('latest')}), before AS ({_version_sql('earliest')})
SELECT COALESCE(n.vendor_id, b.vendor_id) AS vendor_id, COALESCE(n.month, b.month) AS month,
       COALESCE(b.trips, 0) AS first_trips, COALESCE(n.trips, 0) AS current_trips,
       b.epm AS first_earnings_per_mile, n.epm AS current_earnings_per_mile, n.epm - b.epm AS change
FROM now n FULL JOIN before b ON n.vendor_id IS NOT DISTINCT FROM b.vendor_id AND n.month = b.month"""
