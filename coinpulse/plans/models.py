"""Models over the market history: return-shape clusters and a next-poll direction classifier.

Both build their features with DataFrame operations and train with Spark ML,
so feature building and fitting run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.operators.sequence import previous_value
from coinpulse.plans.market_reports import one_row_per_coin_poll


def daily_returns(stg: DataFrame) -> DataFrame:
    """``(coin_id, day, daily_return)``: close-to-close return of each coin's last priced poll per day."""
    priced = one_row_per_coin_poll(stg).where(F.col("current_price") > 0)
    closes = priced.groupBy("coin_id", F.to_date("fetched_at").alias("day")).agg(
        F.max_by("current_price", "fetched_at").alias("close")
    )
    with_prev = previous_value(closes, ["coin_id"], ["day", "close"], "close", "prev_close", segment=F.lit(0))
    return with_prev.where(F.col("prev_close").isNotNull()).select(
        "coin_id", "day", (F.col("close") / F.col("prev_close") - 1).alias("daily_return")
    )


def coin_return_clusters(stg: DataFrame, k: int = 4, min_days: int = 5, seed: int = 7) -> DataFrame:
    """Coins clustered by the shape of their daily return series (k-means on z-scored series).

    Each coin's returns are standardised by its own mean and deviation, so
    clusters group coins that move together regardless of how volatile they
    are.  Days a coin has no return count as 0 (no move).  Coins with fewer
    than ``min_days`` returns get a null cluster.
    """
    returns = daily_returns(stg)
    every = returns.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("daily_return").alias("mean_daily_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    )
    stats = every.where(F.col("days") >= min_days)
    span = returns.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first_day, last_day = span.first()
    n_days = (last_day - first_day).days + 1 if first_day is not None else 0
    z = returns.join(stats, "coin_id").select(
        "coin_id",
        F.datediff("day", F.lit(first_day)).alias("i"),
        F.when(F.col("volatility") > 0, (F.col("daily_return") - F.col("mean_daily_return")) / F.col("volatility"))
        .otherwise(F.lit(0.0)).alias("z"),
    )
    series = z.groupBy("coin_id").agg(F.map_from_entries(F.collect_list(F.struct("i", "z"))).alias("m"))
    dense = series.select(
        "coin_id",
        array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(max(n_days - 1, 0))),
                                    lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))).alias("features"),
    )
    n_coins = stats.count()
    if not n_coins:
        return every.select("coin_id", F.lit(None).cast("bigint").alias("cluster"), "days", "mean_daily_return", "volatility")
    clusters = min(k, n_coins)
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(dense)
    labelled = model.transform(dense).select("coin_id", F.col("cluster").cast("bigint").alias("cluster"))
    return every.join(labelled, "coin_id", "left").select("coin_id", "cluster", "days", "mean_daily_return", "volatility")


DIRECTION_FEATURES = ["change_since_prev_pct", "price_change_pct_24h", "log_market_cap", "log_volume", "market_cap_rank"]


def direction_examples(stg: DataFrame) -> DataFrame:
    """One example per coin and poll: recent features and whether the next poll's price is higher (null if there is none yet)."""
    polls = one_row_per_coin_poll(stg).where(F.col("current_price") > 0)
    ranked = polls.join(
        stg.select("coin_id", "fetched_at", "market_cap_rank").where(F.col("market_cap_rank").isNotNull())
        .groupBy("coin_id", "fetched_at").agg(F.min("market_cap_rank").alias("market_cap_rank")),
        ["coin_id", "fetched_at"], "left",
    )
    with_prev = previous_value(ranked, ["coin_id"], ["fetched_at"], "current_price", "prev_price")
    backwards = with_prev.withColumn("__back", -F.unix_micros(F.col("fetched_at").cast("timestamp")))
    with_next = previous_value(
        backwards, ["coin_id"], ["__back"], "current_price", "next_price",
        segment=-F.datediff(F.to_date("fetched_at"), F.lit("1970-01-01")),
    )
    return with_next.where(F.col("prev_price").isNotNull()).select(
        "coin_id", "fetched_at",
        ((F.col("current_price") / F.col("prev_price") - 1) * 100).alias("change_since_prev_pct"),
        F.coalesce("price_change_pct_24h", F.lit(0.0)).alias("price_change_pct_24h"),
        F.log1p(F.coalesce("market_cap", F.lit(0.0))).alias("log_market_cap"),
        F.log1p(F.coalesce("total_volume", F.lit(0.0))).alias("log_volume"),
        F.coalesce(F.col("market_cap_rank").cast("double"), F.lit(0.0)).alias("market_cap_rank"),
        (F.col("next_price") > F.col("current_price")).cast("double").alias("label"),
    )


def price_direction_model(stg: DataFrame, train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Trains a logistic regression on the earlier polls and scores the later (held-out) ones.

    The split is by time: examples before the ``train_share`` quantile of poll
    time train the model, the rest are scored, and so is every coin's newest
    poll, whose next price isn't known yet.  Returns the scored rows with the
    true label (null for the newest), the predicted probability of a rise and
    the prediction.
    """
    examples = direction_examples(stg)
    cut = examples.select(F.percentile_approx(F.unix_micros(F.col("fetched_at").cast("timestamp")), train_share, 10000)).first()[0]
    stamp = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    train = examples.where((stamp <= cut) & F.col("label").isNotNull())
    test = examples.where((stamp > cut) | F.col("label").isNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    p_rise = fitted_probability(DIRECTION_FEATURES, model.stages[1].std.toArray(), model.stages[2])
    scored = test.select("coin_id", "fetched_at", F.col("label").cast("int").alias("rose"), p_rise.alias("p_rise"))
    return scored.withColumn("predicted_rise", (F.col("p_rise") > 0.5).cast("int"))


def fitted_probability(features: list[str], std, classifier) -> Column:
    """The fitted classifier's probability of a true label, as a column expression over the raw features.

    Scoring with the fitted weights keeps the held-out pass inside generated
    code and avoids shipping the model object (and its training summary, which
    holds the session) to the executors.  A feature the scaler saw as constant
    scales to 0, as ``StandardScaler`` does.
    """
    weights = classifier.coefficients.toArray()
    margin = F.lit(float(classifier.intercept))
    for name, w, s in zip(features, weights, std):
        if s > 0:
            margin = margin + F.lit(float(w / s)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
