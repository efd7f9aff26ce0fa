"""How many different coins, NFT collections and categories trended over the last days.

Distinct counts of single days can't be added up, and counting anew would reread
every old poll. So each list and date keeps a small sketch of the ids listed,
and sketches of any dates merge into one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.plans.staging import TRENDING_LISTS, parse_envelope, stg_trending_list
from coinpulse.session import checkpoint_root, configure
from coinpulse.sources.store import TableStore

SUMMARIES = "trending_reach_daily"
KEY = ["list_name", "poll_date"]
#: 2**14 registers, 16 KB: a standard error of 0.8%, so 5% is six of them.
SKETCH_BITS = 14
#: The id column of each trending list's staging table.
IDS = {"stg_coins_trending": "coin_id", "stg_trending_nfts": "nft_id", "stg_trending_categories": "category_id"}


def daily_sketches(raw: DataFrame) -> DataFrame:
    """One sketch of the ids per list and poll date of landed trending polls, empty if nothing was listed.

    ``fetched_at`` is the date's latest poll. Null ids and polls without a time don't count.
    """
    polls = parse_envelope(raw).where("fetched_at is not null")
    names = F.explode(F.array(*[F.lit(name) for name, _ in TRENDING_LISTS.values()]))
    listed = polls.select("fetched_at", names.alias("list_name"), F.lit(None).cast("long").alias("id"))
    for table, column in IDS.items():
        # Hashed, because the sketch leaves out empty text.
        ids = stg_trending_list(polls, table).where(F.col(column).isNotNull())
        listed = listed.union(ids.select("fetched_at", F.lit(TRENDING_LISTS[table][0]), F.xxhash64(column)))
    return listed.groupBy("list_name", F.to_date("fetched_at").alias("poll_date")).agg(
        F.max("fetched_at").alias("fetched_at"), F.hll_sketch_agg("id", SKETCH_BITS).alias("ids")
    )


def add_polls(store: TableStore, raw: DataFrame) -> None:
    """Add landed trending polls to the stored summaries; only those of their poll dates are read and rewritten.

    Polls that are added again change nothing.
    """
    configure(store.spark)
    checkpoint_root(store.spark)
    new = daily_sketches(raw).checkpoint()
    if store.exists(SUMMARIES):
        dates = [r[0] for r in new.select("poll_date").distinct().collect()]
        new = store.read_dates(SUMMARIES, dates).unionByName(new).groupBy(*KEY).agg(
            F.max("fetched_at").alias("fetched_at"), F.hll_union_agg("ids").alias("ids")
        )
    store.overwrite_dates(SUMMARIES, new.coalesce(1))  # three small rows a date


def trending_reach(store: TableStore) -> DataFrame:
    """Estimated distinct ids per list over the 7 and the 28 calendar dates that end with each poll date."""
    daily = store.read(SUMMARIES).select(*KEY, "ids")
    spread = daily.select("list_name", "ids", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("age"), "poll_date")
    spread = spread.withColumn("poll_date", F.date_add("poll_date", F.col("age"))).join(daily.select(*KEY), KEY, "left_semi")

    def reach(sketches):
        return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")

    return spread.groupBy(*KEY).agg(
        reach(F.when(F.col("age") < 7, F.col("ids"))).alias("reach_7d"), reach(F.col("ids")).alias("reach_28d")
    )
