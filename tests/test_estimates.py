"""Jobs without an exact answer: held-out accuracy, fixed points and stated error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from dabbalake import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def orders(spark, root):
    return jobs.processed(spark, root, "orders").toPandas()


def test_delivery_time_model_beats_city_means_on_held_out_orders(spark, root, orders):
    scored = jobs.delivery_time_model(spark, root).toPandas().merge(orders, on="order_id")
    train, held = scored[~scored.is_holdout], scored[scored.is_holdout]
    assert len(held) > 0 and held.order_id.str.endswith("0").all()
    baseline = held.city.map(train.groupby("city").delivery_mins.mean()).fillna(train.delivery_mins.mean())
    model_mae = (held.predicted_mins - held.delivery_mins).abs().mean()
    assert model_mae <= 0.8 * (baseline - held.delivery_mins).abs().mean()


def test_cancel_risk_model_ranks_held_out_orders(spark, root, orders):
    scored = jobs.cancel_risk_model(spark, root).toPandas().merge(orders, on="order_id")
    held = scored[scored.is_holdout]
    y = (held.status == "cancelled").to_numpy()
    ranks = pd.Series(held.cancel_probability.to_numpy()).rank().to_numpy()
    auc = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))
    assert auc >= 0.58
    assert scored.cancel_probability.between(0, 1).all()


def test_segments_are_a_kmeans_fixed_point(spark, root):
    seg = jobs.customer_segments(spark, root).toPandas()
    assert seg.customer_id.is_unique and sorted(seg.segment.unique()) == [0, 1, 2, 3]
    x = seg[["recency_days", "frequency", "monetary"]].astype(float)
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    means = np.stack([z[seg.segment.to_numpy() == s].mean(0) for s in range(4)])
    dist = np.sqrt(((z[:, None, :] - means[None, :, :]) ** 2).sum(-1))
    own = dist[np.arange(len(seg)), seg.segment.to_numpy()]
    assert (own <= dist.min(1) + 1e-6).all()


def test_approximate_percentiles_stay_within_rank_bounds(spark, root, orders):
    got = jobs.approx_delivery_time_percentiles(spark, root).toPandas()
    kept = orders[(orders.status == "delivered") & orders.delivery_mins.notna()]
    for row in got.itertuples():
        vals = np.sort((kept[kept.city == row.city] if row.city is not None else kept[kept.city.isna()]).delivery_mins)
        n = len(vals)
        assert row.delivered_orders == n
        for q, v in ((0.5, row.p50_mins), (0.9, row.p90_mins), (0.99, row.p99_mins)):
            below, upto = int((vals < v).sum()), int((vals <= v).sum())
            assert vals[0] <= v <= vals[-1]
            assert below <= math.ceil(q * n + 0.01 * n) and upto >= math.floor(q * n - 0.01 * n)


def test_sample_is_repeatable_and_within_bounds(spark, root, orders):
    a = jobs.stratified_order_sample(spark, root).toPandas()
    b = jobs.stratified_order_sample(spark, root).toPandas()
    assert sorted(a.order_id) == sorted(b.order_id) and a.order_id.is_unique
    for city, n in orders.city.fillna("\0").value_counts().items():
        k = int((a.city.fillna("\0") == city).sum())
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2
