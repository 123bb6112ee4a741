"""Column helpers against brute-force Python computations on generated values."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from salesmart.functions.basket import basket_item_id
from salesmart.functions.money import mean_to_cents, money, ratio_to_cents, to_cents
from salesmart.session import recommended_settings

MILLIONTHS = st.integers(min_value=-(10**15), max_value=10**15)


def _cents(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(MILLIONTHS, MILLIONTHS), min_size=1, max_size=40))
def test_ratio_rounds_half_away_from_zero_exactly(spark, pairs):
    rows = [(Decimal(n).scaleb(-6), Decimal(d).scaleb(-6)) for n, d in pairs]
    schema = StructType([StructField("n", DecimalType(28, 6)), StructField("d", DecimalType(28, 6))])
    got = [r.q for r in spark.createDataFrame(rows, schema).select(ratio_to_cents(F.col("n"), F.col("d")).alias("q")).collect()]
    want = []
    for n, d in rows:
        if d == 0:
            want.append(None)
            continue
        exact = Fraction(n) / Fraction(d) * 100
        hundredths = math.floor(abs(exact) + Fraction(1, 2))
        want.append(float(Decimal(hundredths if exact >= 0 else -hundredths) / 100))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(10**11), max_value=10**11), min_size=1, max_size=30))
def test_mean_matches_exact_decimal_mean(spark, micros):
    values = [Decimal(m).scaleb(-6) for m in micros]
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("v", DecimalType(18, 6))]))
    got = df.agg(mean_to_cents(F.sum("v"), F.count("v")).alias("m")).first().m
    exact = sum(values) / len(values)
    sign = -1 if exact < 0 else 1
    want = sign * _cents(abs(sum(values)) / len(values))
    assert got == (0.0 if want == 0 else want)


def test_money_reads_doubles_exactly_and_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.345,), (0.1 + 0.2,), (500.004,), (None,)], "x double")
    got = [r.c for r in df.select(to_cents(money("x")).alias("c")).collect()]
    assert got == [1.01, -2.35, 0.3, 500.0, None]


INTEGER = re.compile(r"[+-]?[0-9]+")


def _parse(item):
    if item is None:
        return None
    trimmed = item.strip(" ")
    if not INTEGER.fullmatch(trimmed):
        return None
    value = int(trimmed)
    return value if -(2**63) <= value < 2**63 else None


ITEMS = st.one_of(
    st.none(),
    st.text(alphabet=" +-0123456789.xXaA\t", max_size=8),
    st.integers(min_value=-(10**20), max_value=10**20).map(str),
    st.integers(min_value=0, max_value=500).map(lambda i: f"  {i:06d} "),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(ITEMS, min_size=1, max_size=50))
def test_basket_items_parse_like_trimmed_integers(spark, items):
    df = spark.createDataFrame([(i,) for i in items], StructType([StructField("item", StringType())]))
    got = [r.p for r in df.select(basket_item_id(F.col("item")).alias("p")).collect()]
    assert got == [_parse(i) for i in items]


def test_basket_edge_cases(spark):
    # Made-up basket elements covering each rejected shape.
    items = [" 7 ", "007", "+7", "-0", "", "   ", "7.0", "0x1F", "N/A", "x", "12a", "9223372036854775808", None]
    df = spark.createDataFrame([(i,) for i in items], "item string")
    got = [r.p for r in df.select(basket_item_id(F.col("item")).alias("p")).collect()]
    assert got == [7, 7, 7, 0, None, None, None, None, None, None, None, None, None]


def test_recommended_settings_scale_shuffle_partitions_with_input():
    small = recommended_settings(input_bytes=1 << 30, cores=8)
    large = recommended_settings(input_bytes=100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in recommended_settings()
