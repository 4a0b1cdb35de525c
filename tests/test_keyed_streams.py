"""Streams that tell trips apart: any order, repeats, stops and restarts give the same result."""

import os
import random

import pytest
from pyspark.sql import functions as F

from meterwise import jobs
from meterwise.operators import corrections
from meterwise.streaming.keyed import stream_corrected_earnings, stream_corrected_trips, stream_trips_once

from .compare import normalised
from .trip_rows import at


def undo_last_commit(progress):
    newest = max(int(name) for name in os.listdir(f"{progress}/commits") if name.isdigit())
    for name in (str(newest), f".{newest}.crc"):
        if os.path.exists(f"{progress}/commits/{name}"):
            os.remove(f"{progress}/commits/{name}")


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_in_any_order_give_the_merged_table(spark, data_dir, scratch, seed):
    rows = spark.read.parquet(f"{data_dir}/odd/trip_deliveries.parquet").where("trip_id % 7 = 0")
    parts = rows.withColumn("part", F.pmod(F.xxhash64("*", F.lit(seed)), F.lit(3)))
    order, paths = random.Random(seed).sample(range(3), 3), (f"{scratch}/live", f"{scratch}/progress")
    for number, part in enumerate([*order, order[0]]):  # one part comes twice
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{scratch}/in/{number}.parquet")
        stream_corrected_trips(spark, f"{scratch}/in/*", *paths)
    undo_last_commit(paths[1])
    live = stream_corrected_trips(spark, f"{scratch}/in/*", *paths)
    typed = jobs.sources.trips_from_records(rows, extra=corrections.DELIVERY_COLUMNS)
    merged = corrections.merged_states(typed)
    assert live.count() == rows.select("trip_id").distinct().count()
    standing = [df.where("outcome = 'current'").select("trip_id", "delivery", "vendor_id", "month", "total_amount") for df in (live, merged)]
    assert normalised(standing[0].collect()) == normalised(standing[1].collect())
    report = stream_corrected_earnings(spark, f"{scratch}/in/*", *paths)
    assert {(r.vendor_id, r.month): r.trips for r in report.collect()} == {
        (r.vendor_id, r.month): r.current_trips for r in corrections.restatement_impact(typed).collect() if r.current_trips
    }
