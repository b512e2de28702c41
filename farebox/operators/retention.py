"""How likely each card is to travel again soon, and groups of cards that travel alike.

The chance of a card is the share that returned among cards with the same recent
use, counted over an earlier span of the same length.  That needs two grouped
counts and no iterative fit, and what comes out is a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import active_flag, ntz

#: Cards that weigh as much as the returns seen in a profile: few cards of a kind say little.
PRIOR = 20.0
DEFAULT_CUTOFF = dt.datetime(2024, 3, 18)


def _profiles(cards: DataFrame, trips: DataFrame, recharges: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Per card: its recent use before ``at`` as small whole numbers, and whether it boarded in the ``days`` after."""
    end = ntz(at + dt.timedelta(days=days))
    age = lambda time: F.floor(F.timestamp_diff("HOUR", F.col(time), ntz(at)) / 24)
    past = F.col("boarding_time") < ntz(at)
    travel = (trips.filter(F.col("boarding_time") < end).groupBy("card_id")
              .agg(F.min(F.when(past, age("boarding_time"))).alias("_rested"), F.count_if(past).alias("_trips"),
                   F.count_if(past & (age("boarding_time") < 28)).alias("_recent"), F.count_if(~past).alias("_later")))
    money = (recharges.filter(F.col("recharge_timestamp") < ntz(at)).groupBy("card_id")
             .agg(F.min(age("recharge_timestamp")).alias("_charged")))
    log = lambda count: F.floor(F.log2(1 + F.coalesce(count, F.lit(0)))).cast("int")
    # A card that never did something gets a level of its own.
    since = lambda age: F.coalesce(F.floor(F.log2(1 + F.col(age))).cast("int"), F.lit(-1))
    return (cards.select("card_id").join(travel, "card_id", "left").join(money, "card_id", "left")
            .select("card_id", since("_rested").alias("rested"), log(F.col("_recent")).alias("recent"), log(F.col("_trips")).alias("trips"),
                    (since("_charged") > 4).cast("int").alias("charged"), (F.coalesce("_later", F.lit(0)) > 0).alias("returned")))


def card_return_scores(cards: DataFrame, trips: DataFrame, recharges: DataFrame,
                       cutoff: dt.datetime = DEFAULT_CUTOFF, days: int = 14) -> DataFrame:
    """The probability that each card boards within ``days`` after ``cutoff``, from what happened before, and whether it did.

    Cards are first rated by their number of trips.  That rate counts like
    :data:`PRIOR` more cards when they are then rated by their whole profile, so
    rare profiles fall back on it.  Without any history every score is 0.5.
    """
    known = _profiles(cards, trips, recharges, cutoff - dt.timedelta(days=days), days)
    now = _profiles(cards, trips, recharges, cutoff, days)
    whole, broad = ["rested", "recent", "trips", "charged"], ["trips"]
    hits = F.count_if("returned").alias("hits")
    counts = known.groupBy(*whole).agg(hits, F.count(F.lit(1)).alias("n"))
    rough = known.groupBy(*broad).agg(((F.count_if("returned") + 1) / (F.count(F.lit(1)) + 2)).alias("rate"))
    rate = F.coalesce("rate", F.lit(0.5))
    score = (F.coalesce("hits", F.lit(0)) + PRIOR * rate) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return now.join(counts, whole, "left").join(rough, broad, "left").select("card_id", score.alias("score"), "returned")


def rider_profiles(trips: DataFrame, recharges: DataFrame) -> DataFrame:
    """Per card that travelled: trips, recharges, and the shares of trips at weekends, at peak hours and by transfer."""
    hour = F.hour("boarding_time")
    share = lambda test: F.avg(test.cast("double"))
    peak = hour.between(6, 8) | hour.between(16, 18)
    charged = recharges.groupBy("card_id").agg(F.count(F.lit(1)).alias("recharges"))
    return (trips.groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("trips"), share(F.dayofweek("boarding_time").isin(1, 7)).alias("weekend_share"),
                 share(peak).alias("peak_share"), share(active_flag("is_transfer")).alias("transfer_share"))
            .join(charged, "card_id", "left")
            .select("card_id", "trips", F.coalesce("recharges", F.lit(0)).cast("bigint").alias("recharges"),
                    "weekend_share", "peak_share", "transfer_share"))


def _scaled(profiles: DataFrame) -> list[Column]:
    """The features of ``profiles`` with mean 0 and deviation 1; a constant feature is 0."""
    features = {"trips": F.log1p("trips"), "recharges": F.log1p("recharges"),
                **{c: F.col(c) for c in ("weekend_share", "peak_share", "transfer_share")}}
    stats = profiles.agg(*[f(x).alias(f"{name}_{c}") for c, x in features.items() for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    return [(x - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] else F.lit(0.0) for c, x in features.items()]


def rider_segments(profiles: DataFrame, segments: int = 6, starts: int = 5) -> DataFrame:
    """``profiles`` (of :func:`rider_profiles`) with ``segment``: the nearest of k-means centres, the best of several starts.

    Equal profiles are in one segment.  Without profiles there are no rows.
    ``profiles`` is read many times, so it should be a written table.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("_at", array_to_vector(F.array(*_scaled(profiles))))
    distinct = points.groupBy("_at").agg(F.count(F.lit(1)).cast("double").alias("_n")).persist()
    fits = [KMeans(k=segments, seed=seed, maxIter=40, featuresCol="_at", predictionCol="segment", weightCol="_n").fit(distinct)
            for seed in range(starts)]
    distinct.unpersist()
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).drop("_at")
