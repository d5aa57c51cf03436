"""Rider busy minutes per hour, checked against a brute-force computation on the feed."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from dabbalake import jobs


def _brute_force(events: pd.DataFrame) -> dict:
    ev = events.sort_values(["landed_at", "file_name"]).drop_duplicates("event_id")
    ev = ev.assign(t=pd.to_datetime(ev["timestamp"] + "Z", utc=True, format="ISO8601"))
    out: dict = {}
    for _, g in ev.groupby("order_id"):
        picks = g[g.status == "out_for_delivery"].t
        drops = g[g.status == "delivered"].sort_values(["t", "rider_id"])
        if picks.empty or drops.empty:
            continue
        start, end, rider = picks.min(), drops.t.iloc[0], drops.rider_id.iloc[0]
        if end <= start or not rider:
            continue
        hour = start.floor("h")
        while hour < end:
            nxt = hour + pd.Timedelta(hours=1)
            minutes = (min(end, nxt) - max(start, hour)).total_seconds() / 60
            if minutes > 0:
                key = (rider, hour.tz_convert(None).to_pydatetime())
                m, n = out.get(key, (0.0, 0))
                out[key] = (m + minutes, n + 1)
            hour = nxt
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rider_utilisation_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    got = {(r.rider_id, r.hour_start): (r.busy_minutes, r.trips) for r in jobs.rider_utilisation(spark, root).collect()}
    want = _brute_force(pd.read_parquet(os.path.join(root, "order_events.parquet")))
    assert set(got) == set(want)
    for k, (m, n) in want.items():
        assert got[k][1] == n and math.isclose(got[k][0], m, rel_tol=1e-9, abs_tol=1e-9)
    assert all(isinstance(k[1], dt.datetime) for k in got)
