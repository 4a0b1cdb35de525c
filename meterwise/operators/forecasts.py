"""Pick-ups to expect per zone and hour, from the months before.

A zone's pick-ups follow the hour of the day, and the city's follow the day of
the week. A zone with few pick-ups says little about its own hours, so the
city's hours count with it, for about as much as ``CITY_WEIGHT`` pick-ups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARN_FROM, FORECAST_FROM, FORECAST_TO = datetime(2022, 1, 1), datetime(2022, 10, 1), datetime(2023, 1, 1)
CITY_WEIGHT = 48


def forecast_hourly_pickups(trips: DataFrame, start: datetime = LEARN_FROM, split: datetime = FORECAST_FROM, end: datetime = FORECAST_TO) -> DataFrame:
    """``expected_pickups`` of every zone for every hour (``hour_start``) from ``split`` to ``end``.

    Learnt from pick-ups between ``start`` and ``split``; zones without any are left out, hours without any are not. All three are midnights.
    """
    at = F.col("pickup_ts")
    learnt = trips.where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(split).cast("timestamp_ntz")) & F.col("pu_location_id").isNotNull())
    counts = learnt.groupBy("pu_location_id", F.hour(at).alias("hour"), F.weekday(at).alias("weekday")).agg(F.count("*").alias("n"))

    # The city's share of each hour, and how busy each weekday is beside the mean day; both have a fixed size.
    days = [(start + timedelta(days=d)).weekday() for d in range((split - start).days)]
    city = counts.groupBy("hour", "weekday").agg(F.sum("n").alias("n")).collect()
    total = max(sum(r.n for r in city), 1)
    hours = [sum(r.n for r in city if r.hour == h) / total for h in range(24)]
    weekdays = [sum(r.n for r in city if r.weekday == w) / max(days.count(w), 1) * len(days) / total for w in range(7)]

    def known(values: list[float], place: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)), place)

    per_zone = counts.groupBy("pu_location_id").agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).alias(f"h{h}") for h in range(24)))
    all_hours = F.sequence(F.lit(split).cast("timestamp_ntz"), F.lit(end - timedelta(hours=1)).cast("timestamp_ntz"), F.make_dt_interval(hours=F.lit(1)))
    spread = per_zone.select("pu_location_id", "n", F.array(*(f"h{h}" for h in range(24))).alias("by_hour"), F.explode(all_hours).alias("hour_start"))
    hour = F.hour("hour_start")
    share = (F.get("by_hour", hour) + CITY_WEIGHT * known(hours, hour)) / (F.col("n") + CITY_WEIGHT)
    expected = F.col("n") / len(days) * share * known(weekdays, F.weekday("hour_start"))
    return spread.select("pu_location_id", "hour_start", expected.alias("expected_pickups"))
