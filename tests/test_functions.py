"""Column expressions on small hand-built rows, odd values included."""

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F

from coinpulse.functions import (
    liquidity_ratio,
    market_tier,
    money_is_unparsable,
    parse_amount_lenient,
    parse_amount_strict,
    price_change_pct,
    price_diff,
    rank_position,
    trend_category,
)

MONEY = [
    ("$1,234,567", Decimal(1234567)),
    ("$1,234.50", Decimal(1235)),
    ("0.49 ETH", Decimal(0)),
    ("2.5 ETH", Decimal(3)),
    ("-$12", Decimal(12)),
    ("$1.2B", Decimal(1)),
    ("1.5e3", Decimal(2)),
    ("<0.01 ETH", Decimal(0)),
    ("1,234.5000 ETH", Decimal(1235)),
    ("$0", Decimal(0)),
]
NOT_NUMBERS = ["N/A", "1.2.3", "", "ETH"]


def test_lenient_money(spark):
    rows = [(t,) for t, _ in MONEY] + [(t,) for t in NOT_NUMBERS] + [(None,)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_amount_lenient(F.col("t")).alias("a"))
    got = {r.t: r.a for r in df.collect()}
    for text, want in MONEY:
        assert got[text] == want, text
    for text in NOT_NUMBERS + [None]:
        assert got[text] is None, text
    assert dict(df.dtypes)["a"] == "decimal(38,0)"


def test_strict_money_parses_numbers_and_keeps_null(spark):
    rows = [(t,) for t, _ in MONEY] + [(None,)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_amount_strict(F.col("t")).alias("a"))
    got = {r.t: r.a for r in df.collect()}
    for text, want in MONEY:
        assert got[text] == want
    assert got[None] is None


@pytest.mark.parametrize("text", NOT_NUMBERS)
def test_strict_money_fails_on_junk(spark, text):
    df = spark.createDataFrame([("$5",), (text,)], "t string").select(parse_amount_strict(F.col("t")))
    with pytest.raises((NumberFormatException, ArithmeticException, SparkRuntimeException)):
        df.collect()


def test_unparsable_flag(spark):
    rows = [(t,) for t, _ in MONEY] + [(t,) for t in NOT_NUMBERS] + [(None,)]
    df = spark.createDataFrame(rows, "t string").select("t", money_is_unparsable(F.col("t")).alias("bad"))
    got = {r.t: r.bad for r in df.collect()}
    assert not any(got[t] for t, _ in MONEY)
    assert all(got[t] for t in NOT_NUMBERS)
    assert got[None] is False


def test_market_tier_bounds(spark):
    want = {1: "Top 10", 10: "Top 10", 11: "Top 50", 50: "Top 50", 51: "Top 100", 100: "Top 100",
            101: "Others", 0: "Others", -1: "Others"}
    df = spark.createDataFrame([(k,) for k in want], "r bigint").select("r", market_tier(F.col("r")).alias("t"))
    assert {r.r: r.t for r in df.collect()} == want


def test_trend_category_and_position(spark):
    df = spark.createDataFrame([(0,), (4,), (5,), (9,), (10,), (None,)], "score bigint").select(
        "score", rank_position(F.col("score")).alias("p")
    ).select("score", "p", trend_category(F.col("p")).alias("c"))
    got = {r.score: (r.p, r.c) for r in df.collect()}
    assert got[0] == (1, "Hot Movers")
    assert got[4] == (5, "Hot Movers")
    assert got[5] == (6, "Trending")
    assert got[9] == (10, "Trending")
    assert got[10] == (11, "Lower Trend")
    assert got[None] == (1, "Hot Movers")


def test_liquidity_ratio(spark):
    rows = [(1, Decimal(2000), Decimal(3000)), (2, Decimal(10), Decimal(0)), (3, None, Decimal(1235)),
            (4, Decimal(5), None), (5, None, None)]
    df = spark.createDataFrame(rows, "k int, v decimal(38,0), c decimal(38,0)").select(
        "k", liquidity_ratio(F.col("v"), F.col("c")).alias("r")
    )
    got = {r.k: r.r for r in df.collect()}
    assert got == {1: Decimal("0.666667"), 2: Decimal("0.000000"), 3: None, 4: Decimal("0.000000"),
                   5: Decimal("0.000000")}
    assert dict(df.dtypes)["r"] == "decimal(38,6)"


def test_price_changes(spark):
    rows = [(110.0, 100.0), (0.0, 50.0), (40.0, 0.0), (99.0, 110.0)]
    df = spark.createDataFrame(rows, "cur double, prev double").select(
        price_diff(F.col("cur"), F.col("prev")).alias("d"), price_change_pct(F.col("cur"), F.col("prev")).alias("p")
    )
    got = [(round(r.d, 9), round(r.p, 9)) for r in df.collect()]
    assert got == [(10.0, 10.0), (-50.0, -100.0), (0.0, 0.0), (-11.0, -10.0)]


def test_record_digest_counts_distinct_texts(spark):
    from coinpulse.functions import record_digest

    # Made-up records: near copies differ in one byte; nulls group together as in distinct.
    rows = [('{"a":1}', "m"), ('{"a":1}', "m"), ('{"a":1} ', "m"), ('{"a":1}', "n"),
            (None, "m"), (None, "m"), ("é", None), ("é", None)]
    df = spark.createDataFrame(rows, "data string, meta string")
    by_text = df.distinct().count()
    by_digest = df.select(record_digest("data", "meta").alias("r")).distinct().count()
    assert by_text == by_digest == 6
