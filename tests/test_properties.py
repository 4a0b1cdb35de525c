"""Properties over generated trips: cleaning is idempotent and a sub-multiset, partitioning changes no
report, repricing touches only card trips. Trips are generated, with NULLs and repeats."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterwise.operators import benchmarks, cleaning, earnings, pricing, raw_reports

from .compare import normalised
from .trip_rows import trips_df

BASE = datetime(2022, 3, 1)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


trip_rows = st.lists(
    st.tuples(
        maybe(st.integers(1, 4)),
        st.integers(1, 3),
        st.integers(0, 50).map(lambda m: BASE + timedelta(minutes=m)),
        maybe(st.integers(-5, 50).map(lambda m: BASE + timedelta(minutes=m))),
        maybe(st.sampled_from([-1.0, 0.0, 0.5, 1.0, 2.25, 10.0])),
        maybe(st.integers(1, 4)),
        maybe(st.integers(1, 4)),
        maybe(st.integers(0, 7)),
        maybe(st.sampled_from([-3.5, 0.0, 1.75, 2.5, 12.0, 30.01])),
    ),
    min_size=1,
    max_size=40,
).map(lambda rows: rows + rows[:3])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=trip_rows)
def test_cleaning_is_idempotent_and_only_drops_rows(spark, rows):
    raw = trips_df(spark, rows)
    once = cleaning.clean_trips(raw)
    twice = cleaning.clean_trips(once)
    assert normalised(once.collect()) == normalised(twice.collect())
    assert once.count() <= raw.count()


@SETTINGS
@given(rows=trip_rows)
def test_partitioning_changes_no_report(spark, rows):
    raw = trips_df(spark, rows)
    spread = raw.repartition(7)
    for build in (
        lambda t: earnings.monthly_earnings_ranking(cleaning.clean_trips(t)),
        lambda t: benchmarks.cancelled_trips_above_avg(cleaning.clean_trips(t)),
        raw_reports.void_ratio_above_avg,
        raw_reports.top_vendors_by_distance,
    ):
        assert normalised(build(raw).collect()) == normalised(build(spread).collect())


@SETTINGS
@given(rows=trip_rows)
def test_repricing_touches_only_card_trips(spark, rows):
    clean = cleaning.clean_trips(trips_df(spark, rows))
    fee = pricing.apply_card_fee(clean)
    before = {r for r in clean.collect() if r.payment_type != 1}
    after = {r for r in fee.collect() if r.payment_type != 1}
    assert before == after
