from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cartcast.functions.dates import day_offset, event_date, hours_between, midnight
from cartcast.functions.decay import decay_rate
from cartcast.functions.ratios import or_sentinel, rounded_ratio
from cartcast.functions.vectors import dot
from cartcast.settings import decay_tiers_for
from tests.support import hour, collect_sorted_rows


def values(spark, rows, schema, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_ratios_are_exact_quotients_rounded_half_up(spark):
    a = F.col("id") % 200
    b = (F.col("id") / 200).cast("long") + 1
    ratios_df = spark.range(40_000).select(a, b, rounded_ratio(a, b))
    for numerator, denominator, ratio in collect_sorted_rows(ratios_df):
        exact = Decimal(numerator) / Decimal(denominator)
        assert ratio == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_zero_denominator_returns_null_or_sentinel(spark):
    ratio = rounded_ratio(F.lit(3), F.col("id"))
    result_df = spark.range(1).select(or_sentinel(ratio, None), or_sentinel(ratio, -1))
    assert collect_sorted_rows(result_df) == [(None, -1.0)]


def test_decay_tier_end_dates_are_inclusive(spark):
    rows = [(hour(text),) for text in ("11-27 23", "11-28 00", "12-07 23", "12-08 00")]
    rates = values(spark, rows, "event_time timestamp_ntz", decay_rate(event_date()))
    assert rates == [0.9025, 0.95, 0.95, 1.0]


def test_decay_rate_accepts_unsorted_tiers(spark):
    tiers = ((date(2020, 1, 9), 0.5), (date(2020, 1, 2), 0))
    rows = [(date(2020, 1, day),) for day in (2, 3, 10)]
    assert values(spark, rows, "day date", decay_rate(F.col("day"), tiers)) == [
        0.0,
        0.5,
        1.0,
    ]


def test_decay_tiers_are_relative_to_target_day():
    tiers = decay_tiers_for(date(2020, 1, 23))
    assert tiers == ((date(2020, 1, 1), 0.9025), (date(2020, 1, 11), 0.95))


def test_day_offset_handles_month_and_year_boundaries(spark):
    rows = [(hour("11-15 23"),), (hour("11-18 00"),), (datetime(2015, 3, 1, 5),)]
    assert values(spark, rows, "event_time timestamp_ntz", day_offset()) == [-3, 0, 103]


def test_date_functions_ignore_session_timezone_dst(spark):
    intervals = [
        (hour("10-18 23"), hour("10-19 00")),
        (hour("10-18 12"), hour("10-19 12")),
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert values(spark, intervals, schema, hours_between("start", "end")) == [1, 24]
    assert values(spark, intervals[:1], schema, midnight(date(2014, 10, 19))) == [
        hour("10-19 00")
    ]


def test_dot_product_has_no_negative_zero(spark):
    rows = [([1.0, 2.0], [3.0, -4.0]), ([0.0, 0.0], [-1.0, -1.0])]
    scores = values(spark, rows, "a array<double>, b array<double>", dot("a", "b", 2))
    assert list(map(str, scores)) == ["-5.0", "0.0"]
