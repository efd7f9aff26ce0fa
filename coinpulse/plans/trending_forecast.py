"""Which coins will trend on the next day, from how often and how lately they have trended."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.plans.models import fitted_probability

FEATURES = ["today", "last_week", "share"]


def trending_days(trending_stg: DataFrame, envelopes: DataFrame, market_stg: DataFrame) -> DataFrame:
    """One row per coin of the markets feed and trending poll date from its first market poll on.

    ``today`` is 1 if the coin trended on that date, ``last_week`` its share of the last seven poll dates,
    ``share`` that of all so far. ``trended`` tells about the next poll date. ``to_come`` counts the poll dates after this one.
    """
    dates = envelopes.where("fetched_at is not null").select(F.to_date("fetched_at").alias("poll_date")).distinct()
    dates = dates.withColumn("to_come", F.row_number().over(Window.orderBy(F.desc("poll_date"))) - 1)  # one row per date
    listed = trending_stg.select("coin_id", F.to_date("fetched_at").alias("poll_date")).distinct().withColumn("listed", F.lit(1.0))
    timed = market_stg.where("coin_id is not null and fetched_at is not null")
    coins = timed.groupBy("coin_id").agg(F.min(F.to_date("fetched_at")).alias("first_date"))
    calendar = dates.agg(F.collect_list("poll_date")).scalar()  # every coin takes part on every date
    days = coins.select("*", F.explode(calendar).alias("poll_date")).join(dates, "poll_date").join(listed, ["coin_id", "poll_date"], "left")
    days = days.withColumn("today", F.coalesce("listed", F.lit(0.0)))
    by_date = Window.partitionBy("coin_id").orderBy("poll_date")
    return days.select(
        "coin_id", "poll_date", "first_date", "to_come", "today",
        F.avg("today").over(by_date.rowsBetween(-6, 0)).alias("last_week"),
        F.avg("today").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("share"),
        (F.lead("today").over(by_date) == 1).alias("trended"),
    ).where("poll_date >= first_date").drop("first_date")


def trending_forecast(days: DataFrame) -> tuple[DataFrame, float | None]:
    """Each coin's chance to trend on the next poll date, for the last quarter of the dates and the newest one.

    The model is trained on the dates before, so that it has seen no outcome that it
    forecasts. Also returns the area under the ROC curve on those dates; None if they hold one outcome only.
    """
    days = days.checkpoint()
    count = (days.agg(F.max("to_come")).first()[0] or 0) + 1
    unseen = F.col("to_come") <= count // 4
    train = days.where(~unseen)
    chance = F.col("share")
    if train.limit(1).count():
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(train.withColumn("label", F.col("trended").cast("double")))
        scaler = StandardScaler(inputCol="raw", outputCol="features").fit(vectors)
        classifier = LogisticRegression(maxIter=50, regParam=0.001).fit(scaler.transform(vectors))
        chance = fitted_probability(FEATURES, scaler.std.toArray(), classifier)
    scored = days.where(unseen).select("coin_id", "poll_date", chance.alias("probability"), "trended")
    known = scored.where("trended is not null").withColumn("label", F.col("trended").cast("double"))
    area = None
    if known.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(known)
    return scored, area
