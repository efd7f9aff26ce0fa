"""Reports over the whole price history, the archive included: risk, tiers and what the movers would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.functions.labels import market_tier
from coinpulse.operators.asof import asof_latest
from coinpulse.operators.ranking import top_k_per_group
from coinpulse.plans.market_reports import full_poll_times, one_row_per_coin_poll, one_row_per_coin_poll_with_rank
from coinpulse.plans.price_history import daily_closes, market_index_daily

def coin_risk_report(stg: DataFrame) -> DataFrame:
    """Per coin: its deepest fall from one daily close to a later one, and its beta to the market index.

    Beta is the covariance of the coin's returns with those of the index, over the variance of the
    index on the same dates. It is null with fewer than two returns or an index that didn't move.
    """
    closes, price = daily_closes(stg), F.col("close.current_price")
    # A coin has one close a date, so these windows stay small.
    earlier = Window.partitionBy("coin_id").orderBy("index_date").rowsBetween(Window.unboundedPreceding, -1)
    age = F.datediff(F.lit("9999-12-31").cast("date"), "index_date")  # the earliest date is the greatest
    peak = F.max(F.struct(price.alias("price"), age, "index_date")).over(earlier)
    falls = closes.withColumn("peak", peak).withColumn("fall", (F.col("peak.price") - price) / F.col("peak.price") * 100)
    deepest = F.max(F.when(F.col("fall") > 0, F.struct("fall", age, F.col("peak.index_date").alias("peak_date"), F.col("index_date").alias("trough_date"))))
    falls = falls.groupBy("coin_id").agg(F.count("*").alias("closes"), deepest.alias("worst"))

    moves = closes.where("since = before").select("coin_id", "index_date", "change")
    market = market_index_daily(stg).select("index_date", "return_pct")
    spread = F.var_samp("return_pct")
    betas = moves.join(market, "index_date").groupBy("coin_id").agg(
        F.when(spread > 0, F.covar_samp("change", "return_pct") / F.nullif(spread, F.lit(0.0))).alias("beta")
    )
    return falls.join(betas, "coin_id", "left").select(
        "coin_id", "closes", F.coalesce("worst.fall", F.lit(0.0)).alias("max_drawdown_pct"), "worst.peak_date", "worst.trough_date", "beta"
    )


def market_tier_migration(stg: DataFrame, envelopes: DataFrame) -> DataFrame:
    """How many coins went from which market-cap tier to which, for each date, unchanged tiers included.

    A coin's tier on a date is that of its last full poll; it is compared with the latest earlier date that has one.
    """
    ranked = one_row_per_coin_poll_with_rank(stg).where("market_cap_rank is not null")
    ranked = ranked.join(full_poll_times(envelopes), "fetched_at", "left_semi")
    daily = ranked.groupBy("coin_id", F.to_date("fetched_at").alias("poll_date")).agg(F.max_by("market_cap_rank", "fetched_at").alias("rank"))
    tiers = daily.select("coin_id", "poll_date", market_tier(F.col("rank")).alias("to_tier"))
    before = F.lag("to_tier").over(Window.partitionBy("coin_id").orderBy("poll_date"))
    moves = tiers.withColumn("from_tier", before).where("from_tier is not null")
    return moves.groupBy("poll_date", "from_tier", "to_tier").agg(F.count("*").alias("coins"))


def movers_backtest(stg: DataFrame, envelopes: DataFrame, k: int = 20) -> DataFrame:
    """What holding each day's top ``k`` movers until the next day returned, beside holding every polled coin.

    A day trades at its last full poll with prices. Coins are sold at their latest price
    known at the next day's trade, so a delisted coin keeps its last one.
    """
    priced = one_row_per_coin_poll(stg).where("current_price > 0").select("coin_id", "fetched_at", "current_price", "price_change_pct_24h")
    polls = priced.join(full_poll_times(envelopes), "fetched_at", "left_semi")
    trades = polls.groupBy(F.to_date("fetched_at").alias("trade_date")).agg(F.max("fetched_at").alias("bought_at"))
    in_order = Window.orderBy("trade_date")  # one row per date
    trades = trades.withColumn("sold_at", F.lead("bought_at").over(in_order)).where("sold_at is not null")

    bought = priced.join(trades, priced["fetched_at"] == trades["bought_at"]).select(
        "trade_date", "coin_id", F.col("sold_at").alias("fetched_at"),
        F.col("current_price").alias("paid"), F.coalesce("price_change_pct_24h", F.lit(0.0)).alias("rise"),
    )
    picks = top_k_per_group(bought.select("trade_date", "coin_id", "rise"), ["trade_date"], [F.desc("rise"), F.asc("coin_id")], k, "pick")
    prices = priced.select("coin_id", "fetched_at", "current_price")
    sold = asof_latest(bought, prices, "coin_id", "fetched_at", ["current_price"], [], "sale")
    sold = sold.join(picks.drop("rise"), ["trade_date", "coin_id"], "left")
    gain = (F.col("sale.current_price") - F.col("paid")) / F.col("paid") * 100
    daily = sold.groupBy("trade_date").agg(
        F.count("pick").alias("picks"),
        F.avg(F.when(F.col("pick").isNotNull(), gain)).alias("picks_return_pct"),
        F.avg(gain).alias("market_return_pct"),
    )

    def level(returns: str):
        return (100 * F.product(1 + F.col(returns) / 100).over(in_order)).alias(returns.replace("return_pct", "level"))

    return daily.select("*", level("picks_return_pct"), level("market_return_pct"))
