"""Reports over the markets feed: latest poll, rankings, bars, breadth and state.

Each function takes staged (``stg_coins_markets``) or enriched
(``int_coins_enriched``) market rows, as noted, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.functions.json_fields import parse_payload
from coinpulse.operators.asof import asof_latest
from coinpulse.operators.ranking import top_k, top_k_per_group
from coinpulse.operators.sequence import previous_value
from coinpulse.operators.snapshot import latest_snapshot
from coinpulse.plans.enriched import INT_COINS_ENRICHED_SQL, fill_market_defaults, with_previous_price
from coinpulse.plans.staging import STG_COINS_MARKETS_SQL, STG_COINS_TRENDING_SQL


def poll_order(change: str, descending: bool = True) -> list[Column]:
    """Rank order within a poll: by ``change``, then coin id (nulls last), price, provider time."""
    first = F.col(change).desc() if descending else F.col(change).asc()
    return [
        first,
        F.col("coin_id").asc_nulls_last(),
        F.col("current_price").asc_nulls_last(),
        F.col("last_updated").asc_nulls_last(),
    ]


def latest_poll_rows(stg: DataFrame) -> DataFrame:
    """Staged rows of the single latest poll of the whole table, repeats included."""
    cols = ["coin_id", "current_price", "price_change_pct_24h", "last_updated", "fetched_at"]
    return latest_snapshot(stg.select(*cols))


def top_k_movers(stg: DataFrame, k: int = 20) -> DataFrame:
    """The latest poll's first ``k`` coins by 24h change descending (null change read as 0)."""
    rows = latest_poll_rows(stg).withColumn(
        "price_change_pct_24h", F.coalesce(F.col("price_change_pct_24h"), F.lit(0.0))
    )
    ranked = top_k(rows, poll_order("price_change_pct_24h"), k, "mover_rank")
    return ranked.select("coin_id", "price_change_pct_24h", "current_price", "fetched_at", "mover_rank")


def top_losers_latest(stg: DataFrame, k: int = 20) -> DataFrame:
    """The latest poll's ``k`` lowest 24h changes (null change read as 0)."""
    rows = latest_poll_rows(stg).withColumn(
        "price_change_pct_24h", F.coalesce(F.col("price_change_pct_24h"), F.lit(0.0))
    )
    ranked = top_k(rows, poll_order("price_change_pct_24h", descending=False), k, "loser_rank")
    return ranked.select("coin_id", "price_change_pct_24h", "current_price", "fetched_at", "loser_rank")


def top_movers_by_poll_change(coins_enriched: DataFrame, k: int = 20) -> DataFrame:
    """The latest poll's ``k`` largest rises since each coin's previous poll."""
    latest = latest_snapshot(coins_enriched)
    ranked = top_k(latest, poll_order("price_change_pct_since_prev"), k, "change_rank")
    return ranked.select(
        "coin_id", "current_price", "prev_price", "price_change_pct_since_prev", "fetched_at", "change_rank"
    )


def top_movers_every_poll(coins_enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` greatest 24h gainers of every poll (watch-list polls included)."""
    timed = coins_enriched.where(F.col("fetched_at").isNotNull())
    # A coin listed twice in a poll ties on every rank column; its changes decide.
    order = poll_order("price_change_pct_24h") + [
        F.col("price_diff").asc_nulls_last(), F.col("price_change_pct_since_prev").asc_nulls_last()
    ]
    ranked = top_k_per_group(timed, ["fetched_at"], order, k, "mover_rank")
    return ranked.select(
        "fetched_at", "mover_rank", "coin_id", "current_price", "price_change_pct_24h",
        "price_diff", "price_change_pct_since_prev",
    )


def previous_price(stg: DataFrame) -> DataFrame:
    """Every staged row with its coin's preceding filled price, however old (0 on the first)."""
    prev = with_previous_price(fill_market_defaults(stg))
    return prev.select("coin_id", "fetched_at", "current_price", "prev_price")


def market_breadth_per_poll(stg: DataFrame) -> DataFrame:
    """Per poll: distinct coins, how many rose, fell or stayed flat, mean change, total cap."""
    change = F.when(F.col("coin_id").isNotNull(), F.col("price_change_pct_24h"))
    return (
        stg.where(F.col("fetched_at").isNotNull())
        .groupBy("fetched_at")
        .agg(
            F.count_distinct("coin_id").alias("coins"),
            F.count_if(change > 0).alias("gainers"),
            F.count_if(change < 0).alias("losers"),
            F.count_if(change == 0).alias("flat"),
            F.avg(change).alias("mean_change_pct"),
            F.sum("market_cap").alias("total_market_cap"),
        )
    )


def one_row_per_coin_poll(stg: DataFrame) -> DataFrame:
    """One row per (coin, poll): repeats and pagination overlaps resolved, copies counted.

    The kept row has the greatest provider time (nulls lowest), then a
    non-null price, then the greatest cap, volume, 24h change and price.  A partial
    aggregate, so repeated rows are combined before the shuffle.
    """
    kept = F.struct("last_updated", "current_price", "market_cap", "total_volume", "price_change_pct_24h")
    preference = F.struct(
        F.col("last_updated"),
        F.col("current_price").isNotNull(),
        F.col("market_cap"),
        F.col("total_volume"),
        F.col("price_change_pct_24h"),
        F.col("current_price"),
    )
    return (
        stg.where(F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull())
        .groupBy("coin_id", "fetched_at")
        .agg(F.max_by(kept, preference).alias("k"), F.count(F.lit(1)).alias("copies"))
        .select("coin_id", "fetched_at", "k.*", "copies")
    )


def hourly_price_bars(stg: DataFrame) -> DataFrame:
    """Open, high, low and close of each coin's polled price per UTC hour."""
    priced = stg.where(
        F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull() & F.col("current_price").isNotNull()
    )
    first = F.struct(
        F.col("fetched_at"), F.col("last_updated").isNull(), F.col("last_updated"), F.col("current_price")
    )
    last = F.struct(F.col("fetched_at"), F.col("last_updated"), F.col("current_price"))
    return (
        priced.withColumn("hour", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz"))
        .groupBy("coin_id", "hour")
        .agg(
            F.min_by("current_price", first).alias("open"),
            F.max("current_price").alias("high"),
            F.min("current_price").alias("low"),
            F.max_by("current_price", last).alias("close"),
            F.count_distinct("fetched_at").alias("polls"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def latest_full_poll_time(envelopes: DataFrame) -> Column:
    """Scalar subquery: the greatest poll time of a full (not watch-list) markets poll."""
    return envelopes.where(F.col("is_full_poll")).select(F.max("fetched_at")).scalar()


def coin_latest_state(coins_enriched: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Each coin's most recent enriched row, flagged stale when older than the latest full poll."""
    cols = ["fetched_at", "current_price", "prev_price", "market_cap", "market_cap_rank"]
    # Exact repeats tie on all of these; the greater previous price then decides.
    recency = F.struct("fetched_at", "last_updated", "current_price", "market_cap", "prev_price", "market_cap_rank")
    latest = (
        coins_enriched.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(F.max_by(F.struct(*cols), recency).alias("r"))
        .select("coin_id", "r.*")
    )
    return latest.withColumn("stale", F.col("fetched_at") < latest_full_poll_time(envelopes))


def daily_market_summary(coins_enriched: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per day: polls, coins seen, total cap at the day's last full poll and that poll's top gainer."""
    timed = coins_enriched.where(F.col("fetched_at").isNotNull()).withColumn(
        "poll_date", F.to_date("fetched_at")
    )
    daily = timed.groupBy("poll_date").agg(
        F.count_distinct("fetched_at").alias("polls"),
        F.count_distinct("coin_id").alias("coins"),
    )
    closing_polls = (
        envelopes.where(F.col("is_full_poll") & F.col("fetched_at").isNotNull())
        .groupBy(F.to_date("fetched_at").alias("poll_date"))
        .agg(F.max("fetched_at").alias("closing_at"))
    )
    gainer_rank = F.struct(
        -F.col("price_change_pct_24h"),
        F.col("coin_id").isNull(), F.col("coin_id"),
        F.col("current_price").isNull(), F.col("current_price"),
        F.col("last_updated").isNull(), F.col("last_updated"),
    )
    closing = (
        timed.join(closing_polls, ["poll_date"])
        .where(F.col("fetched_at") == F.col("closing_at"))
        .groupBy("poll_date")
        .agg(
            F.sum("market_cap").alias("closing_market_cap"),
            F.min_by("coin_id", gainer_rank).alias("top_gainer"),
        )
    )
    return daily.join(closing, ["poll_date"], "left").select(
        "poll_date", "polls", "coins", "closing_market_cap", "top_gainer"
    )


def full_poll_times(envelopes: DataFrame) -> DataFrame:
    """The times of full (not watch-list) markets polls."""
    return envelopes.where(F.col("is_full_poll") & F.col("fetched_at").isNotNull()).select("fetched_at").distinct()


def market_rank_changes(stg: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Every change of a coin's market-cap rank between consecutive full polls."""
    polls = (
        one_row_per_coin_poll_with_rank(stg)
        .join(full_poll_times(envelopes), ["fetched_at"], "left_semi")
        .where(F.col("market_cap_rank").isNotNull())
        .withColumn("__prev", F.struct(F.col("fetched_at").alias("at"), F.col("market_cap_rank").alias("rank")))
    )
    with_prev = previous_value(polls, ["coin_id"], ["fetched_at"], "__prev", "__before")
    return (
        with_prev.where(F.col("__before").isNotNull() & (F.col("__before.rank") != F.col("market_cap_rank")))
        .select(
            "coin_id", "fetched_at", "market_cap_rank",
            F.col("__before.at").alias("prev_fetched_at"),
            F.col("__before.rank").alias("prev_rank"),
            (F.col("__before.rank") - F.col("market_cap_rank")).alias("rank_delta"),
        )
    )


def one_row_per_coin_poll_with_rank(stg: DataFrame) -> DataFrame:
    """``one_row_per_coin_poll`` carrying the kept row's market-cap rank, the smallest of tied rows."""
    kept = F.struct("last_updated", "current_price", "market_cap", "total_volume",
                    "price_change_pct_24h", "market_cap_rank")
    preference = F.struct(
        F.col("last_updated"), F.col("current_price").isNotNull(), F.col("market_cap"),
        F.col("total_volume"), F.col("price_change_pct_24h"), -F.col("market_cap_rank"),
    )
    return (
        stg.where(F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull())
        .groupBy("coin_id", "fetched_at")
        .agg(F.max_by(kept, preference).alias("k"))
        .select("coin_id", "fetched_at", "k.*")
    )


def trending_vs_market_price(trending_stg: DataFrame, market_stg: DataFrame) -> DataFrame:
    """Each trending coin's price against its latest market price polled at or before it."""
    events = trending_stg.where(F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "coin_id", "fetched_at", "current_price_usd"
    )
    facts = market_stg.where(
        F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull() & F.col("current_price").isNotNull()
    ).select("coin_id", "fetched_at", "last_updated", "current_price")
    matched = asof_latest(
        events, facts, "coin_id", "fetched_at",
        fact_cols=["fetched_at", "current_price"], tie_break=["last_updated", "current_price"], out="m",
    )
    market_price = F.col("m.current_price")
    gap = F.when(market_price != 0, (F.col("current_price_usd") - market_price) / market_price * 100)
    return matched.select(
        "coin_id", "fetched_at", "current_price_usd",
        F.col("m.fetched_at").alias("market_fetched_at"),
        market_price.alias("market_price"),
        gap.alias("gap_pct"),
    )


def approx_change_quantiles_per_poll(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of 24h change per poll (a fixed-size sketch per poll)."""
    valued = stg.where(F.col("fetched_at").isNotNull() & F.col("price_change_pct_24h").isNotNull())
    q = F.percentile_approx("price_change_pct_24h", [0.5, 0.9], accuracy)
    return (
        valued.groupBy("fetched_at")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("fetched_at", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def watchlist_poll_gaps(raw: DataFrame) -> DataFrame:
    """Gaps in the polling of single coins: intervals in which at least one usual poll is missing.

    A coin's usual interval is the median time between its watch-list polls (the lower one of two).
    """
    meta = parse_payload(F.col("meta"))
    polls = raw.select(
        F.try_variant_get(meta, "$.ids", "string").alias("coin_id"), F.variant_get(meta, "$.fetched_at", "timestamp_ntz").alias("gap_end")
    ).where("coin_id is not null and gap_end is not null").distinct()
    between = previous_value(polls, ["coin_id"], ["gap_end"], "gap_end", "gap_start").where("gap_start is not null")
    between = between.withColumn("length", F.timestamp_diff("MICROSECOND", "gap_start", "gap_end"))
    # The median by counted lengths, since a coin may have most of the polls but has few different lengths.
    lengths = between.groupBy("coin_id", "length").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("coin_id").orderBy("length")
    lengths = lengths.select("coin_id", "length", F.sum("n").over(up_to).alias("seen"), F.sum("n").over(Window.partitionBy("coin_id")).alias("all"))
    usual = lengths.where("2 * seen >= all").groupBy("coin_id").agg(F.min("length").alias("usual"))
    missed = F.expr("(2 * length + usual) div (2 * usual) - 1")
    return between.join(usual, "coin_id").withColumn("missed_polls", missed).where("missed_polls >= 1").select(
        "coin_id", "gap_start", "gap_end", (F.col("length") / 1e6).alias("gap_seconds"), "missed_polls"
    )


def trending_price_impact(streaks: DataFrame, market_stg: DataFrame) -> DataFrame:
    """Each coin's market price a day before, at, and a day after the start of each of its trending ``streaks``.

    The price after is null if the market feed ends before that day does.
    """
    starts = streaks.select("coin_id", "started_at", "polls")
    offsets = F.explode(F.array(*[F.lit(day) for day in (-1, 0, 1)])).alias("day")
    events = starts.select("*", offsets).withColumn("fetched_at", F.col("started_at") + F.make_dt_interval("day"))
    timed = market_stg.where("coin_id is not null and fetched_at is not null and current_price is not null")
    prices = timed.select("coin_id", "fetched_at", "last_updated", "current_price")
    found = asof_latest(events, prices, "coin_id", "fetched_at", ["current_price"], ["last_updated", "current_price"], "m")
    over = (F.col("day") < 1) | (F.col("fetched_at") <= market_stg.select(F.max("fetched_at")).scalar())

    def on(day: int, name: str) -> Column:
        return F.max(F.when((F.col("day") == day) & over, F.col("m.current_price"))).alias(name)

    def change(start: str, end: str) -> Column:
        return (F.col(end) - F.col(start)) / F.nullif(F.col(start), F.lit(0.0)) * 100

    priced = found.groupBy(*starts.columns).agg(on(-1, "price_before"), on(0, "price_at_start"), on(1, "price_after"))
    return priced.select(
        "*", change("price_before", "price_at_start").alias("change_before_pct"), change("price_at_start", "price_after").alias("change_after_pct")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the market reports over views named as the landed tables.

_STG = f"({STG_COINS_MARKETS_SQL})"
_ENRICHED = f"({INT_COINS_ENRICHED_SQL})"
_ENVELOPES = r"""(
  select cast(regexp_replace(json_extract_string(meta, '$.fetched_at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as fetched_at,
    json_extract(meta, '$.ids') is null as is_full_poll
  from raw_coins_markets)"""

LATEST_POLL_ROWS_SQL = f"""
with s as (select * from {_STG})
select coin_id, current_price, price_change_pct_24h, last_updated, fetched_at
from s where fetched_at = (select max(fetched_at) from s)
"""

TOP_K_MOVERS_SQL = f"""
select * from (
  select coin_id, coalesce(price_change_pct_24h, 0.0) as price_change_pct_24h, current_price, fetched_at,
    row_number() over (order by coalesce(price_change_pct_24h, 0.0) desc, coin_id asc nulls last,
      current_price asc nulls last, last_updated asc nulls last) as mover_rank
  from ({LATEST_POLL_ROWS_SQL})
) where mover_rank <= 20
"""

TOP_LOSERS_LATEST_SQL = f"""
select * from (
  select coin_id, coalesce(price_change_pct_24h, 0.0) as price_change_pct_24h, current_price, fetched_at,
    row_number() over (order by coalesce(price_change_pct_24h, 0.0) asc, coin_id asc nulls last,
      current_price asc nulls last, last_updated asc nulls last) as loser_rank
  from ({LATEST_POLL_ROWS_SQL})
) where loser_rank <= 20
"""

TOP_MOVERS_BY_POLL_CHANGE_SQL = f"""
with c as (select * from {_ENRICHED})
select * from (
  select coin_id, current_price, prev_price, price_change_pct_since_prev, fetched_at,
    row_number() over (order by price_change_pct_since_prev desc, coin_id asc nulls last,
      current_price asc nulls last, last_updated asc nulls last) as change_rank
  from c where fetched_at = (select max(fetched_at) from c)
) where change_rank <= 20
"""

TOP_MOVERS_EVERY_POLL_SQL = f"""
select * from (
  select fetched_at,
    row_number() over (partition by fetched_at order by price_change_pct_24h desc, coin_id asc nulls last,
      current_price asc nulls last, last_updated asc nulls last, price_diff, price_change_pct_since_prev) as mover_rank,
    coin_id, current_price, price_change_pct_24h, price_diff, price_change_pct_since_prev
  from {_ENRICHED} where fetched_at is not null
) where mover_rank <= 20
"""

PREVIOUS_PRICE_SQL = f"select coin_id, fetched_at, current_price, prev_price from {_ENRICHED}"

MARKET_BREADTH_PER_POLL_SQL = f"""
select fetched_at,
  count(distinct coin_id) as coins,
  count(*) filter (where coin_id is not null and price_change_pct_24h > 0) as gainers,
  count(*) filter (where coin_id is not null and price_change_pct_24h < 0) as losers,
  count(*) filter (where coin_id is not null and price_change_pct_24h = 0) as flat,
  avg(price_change_pct_24h) filter (where coin_id is not null) as mean_change_pct,
  sum(market_cap) as total_market_cap
from {_STG} where fetched_at is not null group by fetched_at
"""

ONE_ROW_PER_COIN_POLL_SQL = f"""
select coin_id, fetched_at, last_updated, current_price, market_cap, total_volume, price_change_pct_24h, copies
from (
  select *, count(*) over (partition by coin_id, fetched_at) as copies,
    row_number() over (partition by coin_id, fetched_at order by last_updated desc nulls last,
      (current_price is not null) desc, market_cap desc nulls last, total_volume desc nulls last,
      price_change_pct_24h desc nulls last, current_price desc nulls last) as pick
  from {_STG} where coin_id is not null and fetched_at is not null
) where pick = 1
"""

MARKET_RANK_CHANGES_SQL = f"""
with kept as (
  select coin_id, fetched_at, market_cap_rank from (
    select *, row_number() over (partition by coin_id, fetched_at order by last_updated desc nulls last,
      (current_price is not null) desc, market_cap desc nulls last, total_volume desc nulls last,
      price_change_pct_24h desc nulls last, market_cap_rank nulls last) as pick
    from {_STG} where coin_id is not null and fetched_at is not null
  ) where pick = 1
),
full_polls as (select distinct fetched_at from {_ENVELOPES} where is_full_poll and fetched_at is not null),
ranked as (
  select k.coin_id, k.fetched_at, k.market_cap_rank,
    lag(k.fetched_at) over w as prev_fetched_at, lag(k.market_cap_rank) over w as prev_rank
  from kept k semi join full_polls f on k.fetched_at = f.fetched_at
  where k.market_cap_rank is not null
  window w as (partition by k.coin_id order by k.fetched_at)
)
select coin_id, fetched_at, market_cap_rank, prev_fetched_at, prev_rank, prev_rank - market_cap_rank as rank_delta
from ranked where prev_rank is not null and prev_rank <> market_cap_rank
"""

HOURLY_PRICE_BARS_SQL = f"""
select coin_id, date_trunc('hour', fetched_at) as hour,
  arg_min(current_price, (fetched_at, last_updated is null, last_updated, current_price)) as open,
  max(current_price) as high, min(current_price) as low,
  arg_max(current_price, (fetched_at, last_updated is not null, last_updated, current_price)) as close,
  count(distinct fetched_at) as polls, count(*) as row_count
from {_STG}
where coin_id is not null and fetched_at is not null and current_price is not null
group by 1, 2
"""

COIN_LATEST_STATE_SQL = f"""
select coin_id, fetched_at, current_price, prev_price, market_cap, market_cap_rank,
  fetched_at < (select max(fetched_at) from {_ENVELOPES} where is_full_poll) as stale
from (
  select *, row_number() over (partition by coin_id order by fetched_at desc nulls last,
    last_updated desc nulls last, current_price desc, market_cap desc, prev_price desc,
    market_cap_rank desc) as pick
  from {_ENRICHED} where coin_id is not null
) where pick = 1
"""

DAILY_MARKET_SUMMARY_SQL = f"""
with c as (select * from {_ENRICHED} where fetched_at is not null),
closing as (
  select cast(fetched_at as date) as poll_date, max(fetched_at) as closing_at
  from {_ENVELOPES} where is_full_poll and fetched_at is not null group by 1
),
at_close as (
  select cast(c.fetched_at as date) as poll_date, sum(c.market_cap) as closing_market_cap,
    arg_min(c.coin_id, (-c.price_change_pct_24h, c.coin_id is null, c.coin_id, c.current_price,
      c.last_updated is null, c.last_updated)) as top_gainer
  from c join closing on c.fetched_at = closing.closing_at group by 1
),
daily as (
  select cast(fetched_at as date) as poll_date, count(distinct fetched_at) as polls,
    count(distinct coin_id) as coins
  from c group by 1
)
select d.poll_date, d.polls, d.coins, a.closing_market_cap, a.top_gainer
from daily d left join at_close a using (poll_date)
"""

APPROX_CHANGE_QUANTILES_PER_POLL_EXACT_SQL = f"""
select fetched_at, count(price_change_pct_24h) as n,
  quantile_disc(price_change_pct_24h, 0.5) as p50, quantile_disc(price_change_pct_24h, 0.9) as p90
from {_STG} where fetched_at is not null and price_change_pct_24h is not null group by 1
"""

TRENDING_VS_MARKET_PRICE_SQL = f"""
with t as (
  select row_number() over () as rid, coin_id, fetched_at, current_price_usd from ({STG_COINS_TRENDING_SQL})
  where coin_id is not null and fetched_at is not null
),
m as (
  select coin_id, fetched_at, last_updated, current_price from {_STG}
  where coin_id is not null and fetched_at is not null and current_price is not null
),
ranked as (
  select t.coin_id, t.fetched_at, t.current_price_usd, m.fetched_at as market_fetched_at,
    m.current_price as market_price,
    row_number() over (partition by t.rid
      order by m.fetched_at desc, m.last_updated desc nulls last, m.current_price desc) as pick
  from t left join m on m.coin_id = t.coin_id and m.fetched_at <= t.fetched_at
)
select coin_id, fetched_at, current_price_usd, market_fetched_at, market_price,
  case when market_price is null or market_price = 0 or current_price_usd is null then null
       else (current_price_usd - market_price) / market_price * 100 end as gap_pct
from ranked where pick = 1
"""
