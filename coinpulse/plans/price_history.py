"""Reports over whole price histories: a market index and the volatility of each coin.

Both take staged market rows and count each coin once per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.operators.sequence import previous_value
from coinpulse.plans.market_reports import ONE_ROW_PER_COIN_POLL_SQL, one_row_per_coin_poll


def daily_closes(stg: DataFrame) -> DataFrame:
    """Each coin's ``close`` (price and market cap) per date, with the one before.

    ``since`` is the date of the coin's close before, ``then``, and ``change`` the price change
    from it in percent. ``before`` is the date before on which any coin has a close.
    """
    priced = one_row_per_coin_poll(stg).where("current_price > 0 and market_cap > 0")
    last = F.max_by(F.struct("current_price", "market_cap"), "fetched_at").alias("close")
    closes = priced.groupBy("coin_id", F.to_date("fetched_at").alias("index_date")).agg(last)
    by_coin = Window.partitionBy("coin_id").orderBy("index_date")
    closes = closes.select("*", F.lag("index_date").over(by_coin).alias("since"), F.lag("close").over(by_coin).alias("then"))
    in_order = Window.orderBy("index_date")  # one row per date
    dates = closes.select("index_date").distinct().withColumn("before", F.lag("index_date").over(in_order))
    change = (F.col("close.current_price") - F.col("then.current_price")) / F.col("then.current_price") * 100
    return closes.withColumn("change", change).join(dates, "index_date")


def market_index_daily(stg: DataFrame) -> DataFrame:
    """A market-cap-weighted price index, chained from date to date.

    Only coins that close on both dates move it, so listings and delistings don't. It starts
    at 100, and stays where it is on a date that shares no coin with the one before.
    """
    member = F.col("since") == F.col("before")
    weight = F.when(member, F.col("then.market_cap"))
    daily = daily_closes(stg).groupBy("index_date").agg(
        F.count_if(member).alias("members"), (F.sum(F.col("change") * weight) / F.sum(weight)).alias("return_pct")
    )
    growth = F.product(F.coalesce(1 + F.col("return_pct") / 100, F.lit(1.0))).over(Window.orderBy("index_date"))
    return daily.select("index_date", "members", "return_pct", (100 * growth).alias("index_level"))


def coin_volatility_daily(stg: DataFrame) -> DataFrame:
    """Per coin and date: how many poll-to-poll returns it had, and their sample standard deviation in percent.

    A return belongs to the date of its later poll, however old the one before is.
    """
    priced = one_row_per_coin_poll(stg).where("current_price > 0").select("coin_id", "fetched_at", "current_price")
    changes = previous_value(priced, ["coin_id"], ["fetched_at", "current_price"], "current_price", "before").where("before is not null")
    change = (F.col("current_price") - F.col("before")) / F.col("before") * 100
    return changes.groupBy("coin_id", F.to_date("fetched_at").alias("poll_date")).agg(
        F.count("*").alias("returns"), F.stddev_samp(change).alias("volatility_pct")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of both reports.

MARKET_INDEX_DAILY_SQL = f"""
with closes as (
  select coin_id, cast(fetched_at as date) as d, arg_max(current_price, fetched_at) as price, arg_max(market_cap, fetched_at) as cap
  from ({ONE_ROW_PER_COIN_POLL_SQL}) where current_price > 0 and market_cap > 0 group by all
), dates as (
  select d, lag(d) over (order by d) as p from (select distinct d from closes)
), daily as (
  select dates.d, count(then_.coin_id) as members,
    sum((now_.price - then_.price) / then_.price * 100 * then_.cap) / sum(then_.cap) as return_pct
  from dates join closes now_ on now_.d = dates.d left join closes then_ on then_.d = dates.p and then_.coin_id = now_.coin_id
  group by dates.d
)
select d as index_date, members, return_pct,
  100 * exp(sum(ln(1 + coalesce(return_pct, 0) / 100)) over (order by d)) as index_level
from daily
"""

COIN_VOLATILITY_DAILY_SQL = f"""
select coin_id, cast(fetched_at as date) as poll_date, count(*) as returns, stddev_samp(change) as volatility_pct
from (
  select coin_id, fetched_at, (current_price / lag(current_price) over (partition by coin_id order by fetched_at) - 1) * 100 as change
  from ({ONE_ROW_PER_COIN_POLL_SQL}) where current_price > 0
) where change is not null group by all
"""
