"""Merging deliveries into a bucketed table."""

import uuid

from meterwise import jobs
from meterwise.operators import corrections
from meterwise.plans import keyed_table
from tests.test_plans import plan_of


def names(count):
    return [f"trips_{uuid.uuid4().hex}" for _ in range(count)]


def test_one_by_one_in_any_order_equals_all_at_once(spark, data_dir, scratch):
    deliveries = jobs.trip_deliveries(spark, f"{data_dir}/odd")
    numbers = [r[0] for r in deliveries.select("delivery").distinct().orderBy("delivery").collect()]
    order = [*numbers[::-1], numbers[0]]  # the newest first, and one twice
    tables = names(len(order))
    table = keyed_table.create_keyed_table(deliveries.where(f"delivery = {order[0]}"), tables[0], f"{scratch}/0", 3)
    for step, number in enumerate(order[1:], 1):
        table = keyed_table.merge_delivery(spark, tables[step - 1], deliveries.where(f"delivery = {number}"), tables[step], f"{scratch}/{step}")
    got, want = keyed_table.trips_of(table), corrections.current_trips(corrections.merged_states(deliveries))
    assert got.columns == want.columns and got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_the_delivery_is_shuffled(spark, data_dir, scratch):
    """Also where the table has other buckets than the session has shuffle partitions (8)."""
    deliveries = jobs.trip_deliveries(spark, f"{data_dir}/sf0.001")
    for buckets in (5, 8, 16):
        (table,) = names(1)
        keyed_table.create_keyed_table(deliveries, table, f"{scratch}/{buckets}", buckets)
        plan = plan_of(keyed_table.merged_with_delivery(spark, table, deliveries.where("delivery = 2")))
        assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(trip_id" in plan
        assert f"SelectedBucketsCount: {buckets} out of {buckets}" in plan


def test_empty_delivery_changes_nothing(spark, data_dir, scratch):
    deliveries = jobs.trip_deliveries(spark, f"{data_dir}/sf0.001")
    first, second = names(2)
    before = keyed_table.create_keyed_table(deliveries, first, f"{scratch}/a", 4)
    after = keyed_table.merge_delivery(spark, first, deliveries.limit(0), second, f"{scratch}/b")
    assert after.exceptAll(before).count() == 0 and after.count() == before.count()
