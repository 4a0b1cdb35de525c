"""Zone worth against a linear solver, the forecast against what came, and cases that SQL does not tell apart."""

from datetime import datetime

import numpy as np
import pytest

from meterwise import jobs
from meterwise.operators.quality import compare_deliveries

from .trip_rows import GOLDEN, at, trips_df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_worth_solves_its_equations(spark, data_dir, folder):
    trips = jobs.filter_moving(spark, f"{data_dir}/{folder}").select("pu_location_id", "do_location_id", "total_amount").toPandas()
    trips = trips[trips.pu_location_id.notna()]
    zones = sorted(trips.pu_location_id.unique())
    place = {z: i for i, z in enumerate(zones)}
    shares, paid, count = np.zeros((len(zones), len(zones))), np.zeros(len(zones)), np.zeros(len(zones))
    for start, end, amount in trips.itertuples(index=False):
        count[place[start]] += 1
        paid[place[start]] += amount
        if end in place:
            shares[place[start], place[end]] += 1
    worth = np.linalg.solve(np.eye(len(zones)) - 0.9 * shares / count[:, None], paid / count)
    got = {r.pu_location_id: (r.trips, r.worth) for r in jobs.zone_worth(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(zones)
    assert all(got[z] == (count[i], pytest.approx(worth[i], rel=1e-6)) for z, i in place.items())


def test_forecast_beats_the_mean_of_each_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    trips = jobs.raw_trips(spark, folder).where("pu_location_id is not null").selectExpr("pu_location_id AS zone", "pickup_ts", "hour(pickup_ts) AS hour").toPandas()
    learnt = trips[(trips.pickup_ts >= datetime(2022, 1, 1)) & (trips.pickup_ts < datetime(2022, 10, 1))]
    came = trips[(trips.pickup_ts >= datetime(2022, 10, 1)) & (trips.pickup_ts < datetime(2023, 1, 1))].groupby(["zone", "hour"]).size()
    forecast = jobs.forecast_hourly_pickups(spark, folder)
    assert forecast.count() == learnt.zone.nunique() * 92 * 24
    assert forecast.where("NOT coalesce(expected_pickups >= 0 AND NOT isnan(expected_pickups), false)").count() == 0
    found = forecast.groupBy("pu_location_id", "hour_start").count().where("count > 1").count()
    assert found == 0
    by_hour = forecast.selectExpr("pu_location_id AS zone", "hour(hour_start) AS hour", "expected_pickups").groupBy("zone", "hour").sum().toPandas().set_index(["zone", "hour"])["sum(expected_pickups)"]
    flat = by_hour.index.get_level_values("zone").map(learnt.groupby("zone").size()) / 273 / 24 * 92
    actual = came.reindex(by_hour.index, fill_value=0)
    assert ((by_hour - actual) ** 2).sum() <= 0.5 * ((flat - actual) ** 2).sum()


def test_deliveries_differ_by_their_copies(spark):
    old, new = trips_df(spark, GOLDEN), trips_df(spark, [*GOLDEN[1:], GOLDEN[7], GOLDEN[7]])
    changed = {(r.vendor_id, r.total_amount): (r.old_copies, r.new_copies) for r in compare_deliveries(old, new).collect()}
    assert changed == {(1, 10.0): (1, 0), (None, 4.0): (1, 3)}
    assert compare_deliveries(old, old).count() == 0
