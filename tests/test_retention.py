"""Return scores against what cards did later, and rider segments against plain k-means."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from farebox.operators import retention
from farebox.plans import reports
from farebox.sources.tables import Tables


def test_return_scores_rank_cards_and_are_probabilities(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, base)
    got = reports.card_return_scores(spark, base).toPandas()
    assert len(got) == got.card_id.nunique() == t.cards.count() and got.score.between(0, 1).all()
    ranks, back = got.score.rank(), got.returned
    pairs = back.sum() * (~back).sum()
    assert (ranks[back].sum() - back.sum() * (back.sum() + 1) / 2) / pairs >= 0.7
    assert abs(got.score.mean() - back.mean()) <= 0.05
    early = F.lit(retention.DEFAULT_CUTOFF).cast("timestamp_ntz")
    blind = retention.card_return_scores(t.cards, t.trips.filter(F.col("boarding_time") < early), t.recharges.filter(F.col("recharge_timestamp") < early))
    both = blind.toPandas().merge(got, on="card_id")
    assert np.allclose(both.score_x, both.score_y) and not both.returned_x.any()
    none = retention.card_return_scores(t.cards.limit(0), t.trips, t.recharges)
    assert none.collect() == []


def _spread(points: np.ndarray, segment: np.ndarray) -> float:
    return sum(((points[segment == s] - points[segment == s].mean(0)) ** 2).sum() for s in np.unique(segment))


def test_segments_are_as_tight_as_plain_k_means(spark, sf001):
    got = reports.rider_segments(spark, sf001).toPandas()
    assert len(got) == Tables(spark, sf001).trips.select("card_id").distinct().count() and set(got.segment) <= set(range(6))
    features = ["trips", "recharges", "weekend_share", "peak_share", "transfer_share"]
    assert (got.groupby(features).segment.nunique() == 1).all()
    points = got[features].to_numpy(float)
    points[:, :2] = np.log1p(points[:, :2])
    points = (points - points.mean(0)) / points.std(0)
    best = np.inf
    for seed in range(10):
        centres = points[np.random.default_rng(seed).choice(len(points), 6, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == s].mean(0) if (near == s).any() else centres[s] for s in range(6)])
        best = min(best, _spread(points, near))
    assert _spread(points, got.segment.to_numpy()) <= 1.1 * best
    assert retention.rider_segments(retention.rider_profiles(Tables(spark, sf001).trips.limit(0), Tables(spark, sf001).recharges)).collect() == []
