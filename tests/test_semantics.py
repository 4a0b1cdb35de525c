"""Hand-checked results on small trips: the cases that tell look-alike definitions apart."""

import pytest

from meterwise.operators import benchmarks, cleaning, raw_reports, earnings, pricing, quality, zones

from .trip_rows import GOLDEN, at, trip, trips_df


def as_dict(df, key=("vendor_id", "month")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_cleaning_keeps_negative_no_charge_at_zero(spark):
    clean = cleaning.clean_trips(trips_df(spark, GOLDEN))
    rows = clean.collect()
    assert len(rows) == 8
    no_charge = [r for r in rows if r.payment_type == 3]
    assert [r.total_amount for r in no_charge] == [0.0]


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_trips(trips_df(spark, GOLDEN))
    twice = cleaning.clean_trips(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_first_failed_rule_names_each_rejected_row(spark):
    tagged = cleaning.tag_cleaning_outcome(trips_df(spark, GOLDEN)).collect()
    outcomes = sorted(r.outcome for r in tagged)
    assert outcomes.count("kept") == 8
    assert outcomes.count("time_order") == 2
    assert outcomes.count("payment") == 1
    assert outcomes.count("distance") == 1
    assert outcomes.count("amount") == 1


def test_earnings_per_mile_excludes_zero_distance_money(spark):
    epm = as_dict(earnings.earnings_per_mile(cleaning.clean_trips(trips_df(spark, GOLDEN))))
    assert epm[(1, 1)]["earnings"] == 10.0
    assert epm[(1, 1)]["earnings_per_mile"] == pytest.approx(10.0 / 3.0)
    assert (3, 1) not in epm
    assert epm[(None, 1)]["earnings_per_mile"] == 4.0


def test_ranking_includes_zero_distance_money_and_puts_null_last(spark):
    ranking = earnings.monthly_earnings_ranking(cleaning.clean_trips(trips_df(spark, GOLDEN)))
    month1 = [(r.vendor_id, r.rank) for r in ranking.collect() if r.month == 1]
    # vendor 1: 13/3, NULL vendor: 4.0, vendor 2: 1.75/4, vendor 3: no distance -> NULL, last.
    assert month1 == [(1, 1), (None, 2), (2, 3), (3, 4)]


def test_ranking_ties_go_to_lower_vendor_null_first(spark):
    rows = [
        trip(7, 1, at(0), at(1), 1.0, 1, 2, 2, 5.0),
        trip(4, 1, at(0), at(1), 1.0, 1, 2, 2, 5.0),
        trip(None, 1, at(0), at(1), 2.0, 1, 2, 2, 10.0),
    ]
    ranking = earnings.monthly_earnings_ranking(trips_df(spark, rows))
    assert [(r.vendor_id, r.rank) for r in ranking.collect()] == [(None, 1), (4, 2), (7, 3)]


def test_card_fee_rounds_the_exact_amount_half_up(spark):
    fee = pricing.apply_card_fee(cleaning.clean_trips(trips_df(spark, GOLDEN)))
    amounts = sorted(r.total_amount for r in fee.collect() if r.vendor_id == 2)
    assert amounts == [1.72]


def test_card_surcharge_touches_only_card_trips(spark):
    raw = trips_df(spark, GOLDEN)
    before = sorted(raw.collect(), key=str)
    after = sorted(pricing.apply_card_surcharge(raw).collect(), key=str)
    for b, a in zip(before, after, strict=True):
        if b.payment_type == 1 and b.total_amount is not None:
            assert a.total_amount == pytest.approx(b.total_amount * 1.02)
        else:
            assert a.total_amount == b.total_amount


def test_above_average_is_strict(spark):
    # Two vendors with the same ratio: both equal the overall mean, so neither is above it.
    rows = [trip(1, 1, at(0), at(1), 1.0, 1, 2, 2, 3.0), trip(2, 1, at(0), at(1), 2.0, 1, 2, 2, 6.0)]
    assert benchmarks.vendors_above_avg(trips_df(spark, rows)).count() == 0


def test_cancelled_counts_only_above_average_non_null_vendors(spark):
    rows = [
        trip(1, 1, at(0), at(1), 1.0, 1, 2, 2, 9.0),
        trip(1, 1, at(0), at(0), 0.0, 3, 3, 2, 1.0),
        trip(1, 1, at(0), at(0), 0.0, 3, 3, 2, 1.0),
        trip(2, 1, at(0), at(1), 1.0, 1, 2, 2, 1.0),
        trip(2, 1, at(0), at(0), 0.0, 3, 3, 2, 1.0),
        trip(None, 1, at(0), at(1), 1.0, 1, 2, 2, 50.0),
        trip(None, 1, at(0), at(0), 0.0, 3, 3, 2, 1.0),
    ]
    out = benchmarks.cancelled_trips_above_avg(trips_df(spark, rows)).collect()
    # Mean of ratios 9, 1, 50 is 20: only the NULL vendor is above, and it never qualifies.
    assert out == []
    rows[5] = trip(None, 1, at(0), at(1), 1.0, 1, 2, 2, 2.0)
    out = benchmarks.cancelled_trips_above_avg(trips_df(spark, rows)).collect()
    assert [(r.vendor_id, r.month, r.cancelled_trips) for r in out] == [(1, 1, 2)]


def test_rate_benchmark_is_inclusive_and_null_amounts_count(spark):
    rows = [
        trip(1, 1, at(0), at(1), 1.0, 1, 2, 2, 2.0),
        trip(2, 1, at(0), at(1), 2.0, 1, 2, 2, 4.0),
        trip(2, 1, at(0), at(1), 2.0, 1, 2, 6, 4.0),  # voided
        trip(3, 1, at(0), at(1), 2.0, 1, 2, 2, None),  # NULL amount: counts, adds nothing
    ]
    t = trips_df(spark, rows)
    rate = as_dict(raw_reports.mean_trip_rate(t))
    assert rate[(3, 1)]["mean_trip_rate"] is None
    overall = raw_reports.overall_trip_rate(t).collect()[0][0]
    assert overall == pytest.approx(4.0 / 3.0)
    ratio = as_dict(raw_reports.void_ratio_above_avg(t))
    assert set(ratio) == {(1, 1), (2, 1)}
    assert ratio[(2, 1)]["void_ratio"] == 1.0
    assert ratio[(1, 1)]["void_ratio"] == 0.0


def test_top_vendors_has_at_most_n_per_month(spark):
    rows = [trip(v, 1 + v % 2, at(0), at(1), float(v), 1, 2, 2, 1.0) for v in range(1, 30)]
    top = raw_reports.top_vendors_by_distance(trips_df(spark, rows), n=3).collect()
    for m in (1, 2):
        ranks = sorted(r.rank for r in top if r.month == m)
        assert ranks == [1, 2, 3]


def test_repeated_records_collapse_with_copies(spark):
    out = quality.remove_repeated_trip_records(trips_df(spark, GOLDEN)).collect()
    assert sum(r.copies for r in out) == len(GOLDEN)
    assert max(r.copies for r in out) == 2


def test_rate_code_earnings_keeps_null_and_unknown_codes(spark):
    rows = [
        trip(1, 1, at(0), at(10), 2.0, 10, 20, 1, 10.0),
        trip(1, 1, at(0), at(10), 2.0, 10, 20, 1, 6.0),
        trip(1, 1, at(0), at(10), 1.0, 132, 20, 1, 70.0),
        trip(2, 1, at(0), at(10), 4.0, 10, 20, 2, 8.0),
        trip(2, 1, at(0), at(10), 4.0, 10, 20, 2, 9.0),
        trip(2, 1, at(0), at(0), 0.0, 10, 10, 2, 3.0),  # zero distance: left out
    ]
    codes = [1.0, 1.0, 2.0, None, 77.0, 5.0]
    with_codes = spark.createDataFrame(
        [r + (c,) for r, c in zip(rows, codes)], trips_df(spark, rows).schema.add("rate_code", "double")
    )
    lookup = spark.createDataFrame(
        [(1, "Standard rate"), (2, "Airport flat fare")], "ratecode_id long, description string"
    )
    report = zones.rate_code_earnings(cleaning.clean_trips(with_codes), lookup)
    out = as_dict(report, ("rate_code", "month"))
    assert out[(1.0, 1)]["trips"] == 2 and out[(1.0, 1)]["earnings_per_mile"] == pytest.approx(4.0)
    assert out[(2.0, 1)]["description"] == "Airport flat fare"
    assert out[(None, 1)]["description"] is None and out[(None, 1)]["trips"] == 1
    assert out[(77.0, 1)]["description"] is None and out[(77.0, 1)]["earnings"] == pytest.approx(9.0)
    assert (5.0, 1) not in out


@pytest.mark.parametrize("rate", [0.0, 0.005, 0.02, 0.035, 0.1, 0.12345678, 1.5])
def test_fee_cents_in_long_arithmetic_equal_the_decimal_rounding(spark, rate):
    from pyspark.sql import functions as F

    from meterwise.functions.columns import PRICE, amount_micros, cents_net_of_fee, fee_factor

    # Half cents both ways, tiny, NaN, NULL, and amounts whose product or millionths overflow a long.
    amounts = [12.345, -12.345, 0.005, -0.005, 2.675, 1.005, 1e-6, -3.3333335, 99999.995,
               1e11, -7.1e12, 5e13, -9.3e12, 0.0, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in amounts], "a double").withColumn("m", amount_micros("a"))
    decimal_cents = (F.round(F.col("a").try_cast(PRICE) * fee_factor(rate), 2) * 100).cast("long")
    rows = df.select("a", decimal_cents.alias("want"), cents_net_of_fee("m", "a", rate).alias("got")).collect()
    assert [(r.a, r.got) for r in rows] == [(r.a, r.want) for r in rows]


@pytest.mark.parametrize("rate", [0.0, 0.005, 0.02, 0.1, 0.12345678, 1.5])
def test_amount_net_of_fee_equals_the_decimal_rounding_as_a_double(spark, rate):
    from pyspark.sql import functions as F

    from meterwise.functions.columns import PRICE, amount_net_of_fee, fee_factor

    amounts = [12.345, -12.345, 0.005, -0.005, 2.675, 1.005, 1e-6, 0.1 + 0.2, 99999.995, 123456789.125,
               1e11, -7.1e12, 5e13, -9.3e12, 0.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    decimal_way = F.round(F.col("a").try_cast(PRICE) * fee_factor(rate), 2).cast("double")
    rows = df.select("a", decimal_way.alias("want"), amount_net_of_fee("a", rate).alias("got")).collect()
    assert [(r.a, r.got) for r in rows] == [(r.a, r.want) for r in rows]


def test_integer_fee_repricing_matches_decimal_on_many_amounts(spark):
    import random

    from pyspark.sql import functions as F

    from meterwise.functions.columns import PRICE, amount_micros, amount_net_of_fee, cents_net_of_fee, fee_factor

    # Seeded random amounts with 0 to 8 decimals over many magnitudes, both signs.
    rng = random.Random(7)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), rng.randint(0, 8)) for _ in range(5000)
    ]
    df = spark.createDataFrame([(a,) for a in amounts], "a double").withColumn("m", amount_micros("a"))
    for rate in (0.0, 0.005, 0.025, 0.07, 0.123):
        exact = F.round(F.col("a").try_cast(PRICE) * fee_factor(rate), 2)
        wrong = df.where(
            ~cents_net_of_fee("m", "a", rate).eqNullSafe((exact * 100).cast("long"))
            | ~amount_net_of_fee("a", rate).eqNullSafe(exact.cast("double"))
        )
        assert wrong.count() == 0, (rate, wrong.limit(5).collect())
