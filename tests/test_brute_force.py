"""Cleaning re-done row by row in plain Python and compared with the Spark jobs."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from dabbalake import jobs
from dabbalake.functions.text import MISSING_TOKENS, WHITE_SPACE

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _missing(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v in MISSING_TOKENS else v


def _number(v):
    if v is None:
        return None
    s = v.strip(WHITE_SPACE)
    return float(s) if NUMBER.fullmatch(s) else None


def _whole(v):
    n = _number(v)
    return int(n) if n is not None and math.isfinite(n) and n == math.floor(n) else None


def _clean_orders(raw: pd.DataFrame) -> dict:
    rows = raw.sort_values(["batch", "file_name", "line_no"], kind="mergesort")
    out = {}
    for rec in rows.to_dict("records"):
        r = {k: (_missing(v) if k not in ("line_no",) else v) for k, v in rec.items()}
        if r["order_id"] is None or r["total_amount"] is None or r["order_id"] in out:
            continue
        amount = _number(r["total_amount"])
        out[r["order_id"]] = (
            r["customer_id"], r["restaurant_id"], r["rider_id"], r["item_name"],
            _whole(r["quantity"]), _whole(r["item_price"]), 0.0 if amount is None else amount,
            r["payment_method"], None if r["city"] is None else r["city"].upper().strip(WHITE_SPACE),
            r["status"], r["placed_at"], _number(r["delivery_mins"]), _number(r["customer_rating"]),
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_orders_matches_row_by_row_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    want = _clean_orders(pd.read_parquet(os.path.join(root, "order_rows.parquet")))
    got = {r[0]: tuple(r[1:]) for r in jobs.processed(spark, root, "orders").collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for a, b in zip(g, w):
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)), (k, g, w)


def _first_rows(raw: pd.DataFrame, key: str) -> list[dict]:
    rows = raw.sort_values(["batch", "file_name", "line_no"], kind="mergesort")
    seen, out = set(), []
    for rec in rows.to_dict("records"):
        r = {k: (_missing(v) if k != "line_no" else v) for k, v in rec.items()}
        if r[key] in seen:
            continue
        seen.add(r[key])
        out.append(r)
    return out


def _flag(v):
    return {"true": True, "false": False}.get(v.lower()) if v is not None else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restaurants_and_payments_match_row_by_row_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    want_r = {}
    for r in _first_rows(pd.read_parquet(os.path.join(root, "restaurant_rows.parquet")), "restaurant_id"):
        rating = _number(r["rating"])
        if rating is not None and 1.0 <= rating <= 5.0:
            want_r[r["restaurant_id"]] = (r["name"], r["city"], r["cuisine"], rating, _whole(r["avg_prep_mins"]),
                                          _flag(r["is_active"]), r["joined_date"])
    got_r = {r[0]: tuple(r[1:]) for r in jobs.processed(spark, root, "restaurants").collect()}
    assert got_r == want_r
    want_p = {
        r["payment_id"]: (r["order_id"], r["customer_id"], _whole(r["amount"]), r["method"], r["status"],
                          r["gateway"], r["time"], r["city"])
        for r in _first_rows(pd.read_parquet(os.path.join(root, "payment_rows.parquet")), "payment_id")
    }
    got_p = {r[0]: tuple(r[1:]) for r in jobs.processed(spark, root, "payments").collect()}
    assert got_p == want_p


def _orders_frame(spark, root):
    return pd.DataFrame([r.asDict() for r in jobs.processed(spark, root, "orders").collect()])


WALL = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")


def _valid_day(text):
    if text is None or not WALL.fullmatch(text):
        return None
    try:
        return pd.Timestamp(text).strftime("%Y-%m-%d") if pd.Timestamp(text).strftime("%Y-%m-%dT%H:%M:%S") == text else None
    except ValueError:
        return None


def _half_even(x, places):
    import numpy as np

    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(np.rint(x * 10**places) / 10**places)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_revenue_and_top10_restaurants_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    orders = _orders_frame(spark, root)
    d = orders[orders.status == "delivered"].copy()
    d["order_date"] = d.placed_at.map(_valid_day)
    d = d[d.city.notna() & d.order_date.notna()]
    want = {}
    for (city, day), g in d.groupby(["city", "order_date"]):
        mins = g.delivery_mins.dropna()
        want[(city, day)] = (
            _half_even(g.total_amount.sum(), 2), len(g), _half_even(g.total_amount.mean(), 2),
            _half_even(mins.mean(), 1) if len(mins) else None, g.customer_id.dropna().nunique(),
        )
    got = {(r.city, r.order_date): tuple(r[2:]) for r in jobs.daily_revenue(spark, root).collect()}
    assert got == want

    rest = {r.restaurant_id: (r.name, r.city, r.cuisine) for r in jobs.processed(spark, root, "restaurants").collect()}
    rated = orders[(orders.status == "delivered") & orders.customer_rating.notna() & orders.restaurant_id.isin(rest)]
    groups = {}
    for rec in rated.to_dict("records"):
        g = groups.setdefault(rest[rec["restaurant_id"]], [])
        g.append(rec)
    rows = []
    for key, recs in groups.items():
        mins = [r["delivery_mins"] for r in recs if r["delivery_mins"] is not None and not math.isnan(r["delivery_mins"])]
        avg_r = sum(r["customer_rating"] for r in recs) / len(recs)
        rows.append((*key, len(recs), float(sum(r["total_amount"] for r in recs)),
                     float(math.floor(avg_r * 100 + 0.5)) / 100,
                     float(math.floor(sum(mins) / len(mins) * 10 + 0.5)) / 10 if mins else None))
    rows.sort(key=lambda r: (-r[3], *[(v is None, v or "") for v in r[:3]]))
    got = [tuple(r) for r in jobs.top10_restaurants(spark, root).collect()]
    assert got == rows[:10]


def _event_step(status):
    return {"placed": 0, "confirmed": 1, "preparing": 2, "out_for_delivery": 3, "delivered": 4}.get(status, -1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_order_state_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    ev = pd.read_parquet(os.path.join(root, "order_events.parquet")).drop_duplicates("event_id")
    ev["t"] = pd.to_datetime(ev["timestamp"] + "Z", utc=True, format="ISO8601")
    ev["k"] = ev.status.map(_event_step)
    want = {}
    for oid, g in ev.groupby("order_id"):
        top = g.sort_values(["t", "k", "event_id"]).iloc[-1]
        want[oid] = (top.event_id, top.status, len(g))
    got = {r.order_id: (r.event_id, r.status, r.events_seen) for r in jobs.latest_order_state(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_and_reconciliation_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    raw = pd.read_parquet(os.path.join(root, "order_rows.parquet")).sort_values(
        ["batch", "file_name", "line_no"], kind="mergesort"
    )
    want_q, seen = {}, set()
    for r in raw.to_dict("records"):
        oid, amt = _missing(r["order_id"]), _missing(r["total_amount"])
        key = (r["batch"], r["file_name"], r["line_no"])
        if oid is None:
            reason = "missing_order_id"
        elif amt is None:
            reason = "missing_amount"
        elif oid in seen:
            reason = "duplicate"
        else:
            seen.add(oid)
            reason = "junk_amount" if _number(amt) is None else None
        if reason:
            want_q[key] = (r["order_id"], r["total_amount"], reason)
    got_q = {(r.batch, r.file_name, r.line_no): (r.order_id, r.total_amount, r.reason)
             for r in jobs.quarantine_bad_orders(spark, root).collect()}
    assert got_q == want_q

    orders = {r.order_id: (r.total_amount, r.status) for r in jobs.processed(spark, root, "orders").collect()}
    pays = {}
    for r in jobs.processed(spark, root, "payments").collect():
        if r.order_id is not None:
            pays.setdefault(r.order_id, []).append(r)
    want_r = {}
    for oid in set(orders) | set(pays):
        amount, status = orders.get(oid, (None, None))
        ps = pays.get(oid, [])
        ok = [p for p in ps if p.status == "success"]
        paid = sum(p.amount for p in ok if p.amount is not None)
        if oid not in orders:
            issue = "no_order"
        elif status == "cancelled":
            issue = "cancelled"
        elif not ok:
            issue = "no_payment"
        elif float(paid) != amount:
            issue = "amount_mismatch"
        else:
            issue = "ok"
        want_r[oid] = (amount, status, len(ps), len(ok), sum(p.status == "refunded" for p in ps), paid, issue)
    got_r = {r.order_id: tuple(r[1:]) for r in jobs.payment_reconciliation(spark, root).collect()}
    assert got_r == want_r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_cohorts_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    orders = _orders_frame(spark, root)
    kept = orders[(orders.status == "delivered") & orders.customer_id.notna()].copy()
    kept["day"] = kept.placed_at.map(_valid_day)
    kept = kept[kept.day.notna()]
    kept["month"] = kept.day.str[:7]
    first_month = kept.groupby("customer_id").month.min()
    cohort_size = first_month.value_counts()
    want = {}
    for (cust, month) in set(zip(kept.customer_id, kept.month)):
        c = first_month[cust]
        since = (int(month[:4]) - int(c[:4])) * 12 + int(month[5:]) - int(c[5:])
        want[(c, since)] = want.get((c, since), 0) + 1
    got = {(r.cohort_month.strftime("%Y-%m"), r.months_since): (r.active_customers, r.cohort_size, r.retention_pct)
           for r in jobs.customer_cohort_retention(spark, root).collect()}
    assert got == {k: (v, int(cohort_size[k[0]]), v * 100.0 / int(cohort_size[k[0]])) for k, v in want.items()}

    first_day = kept.groupby("customer_id").day.min()
    want_days = {}
    for day, g in kept.groupby("day"):
        active = set(g.customer_id)
        new = sum(1 for c in active if first_day[c] == day)
        want_days[day] = (len(g), len(active), new, len(active) - new)
    got_days = {r.order_date.strftime("%Y-%m-%d"): tuple(r[1:]) for r in jobs.new_vs_returning_customers(spark, root).collect()}
    assert got_days == want_days


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_funnel_and_step_durations_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    ev = pd.read_parquet(os.path.join(root, "order_events.parquet")).drop_duplicates("event_id")
    ev["t"] = pd.to_datetime(ev["timestamp"] + "Z", utc=True, format="ISO8601")
    steps = ["placed", "confirmed", "preparing", "out_for_delivery", "delivered"]
    reached = [ev[ev.status == s].order_id.nunique() for s in steps]
    got = {r.status: (r.step, r.orders_reached, r.pct_of_placed, r.pct_of_previous) for r in jobs.event_funnel(spark, root).collect()}
    for i, s in enumerate(steps):
        step, n, placed_pct, prev_pct = got[s]
        assert (step, n) == (i, reached[i])
        assert math.isclose(placed_pct, n * 100.0 / reached[0])
        assert prev_pct is None if i == 0 else math.isclose(prev_pct, n * 100.0 / reached[i - 1])

    want = {}
    for oid, g in ev.groupby("order_id"):
        placed = g[g.status == "placed"].sort_values(["t", "city"])
        if placed.empty:
            continue
        t0 = placed.t.iloc[0]
        secs = []
        for s in steps[1:]:
            ts = g[g.status == s].t
            secs.append(None if ts.empty else (ts.min() - t0).total_seconds())
        want[oid] = (placed.city.iloc[0], *secs)
    got = {r.order_id: tuple(r[1:]) for r in jobs.lifecycle_step_durations(spark, root).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0]
        for a, b in zip(g[1:], w[1:]):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rankings_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    orders = _orders_frame(spark, root)
    delivered = orders[orders.status == "delivered"]
    rest = {r.restaurant_id: r.city for r in jobs.processed(spark, root, "restaurants").collect()}
    per = {}
    for rec in delivered[delivered.restaurant_id.isin(rest)].to_dict("records"):
        n, gmv = per.get(rec["restaurant_id"], (0, 0.0))
        per[rec["restaurant_id"]] = (n + 1, gmv + rec["total_amount"])
    city_of = {rid: (None if rest[rid] is None else rest[rid].upper().strip(WHITE_SPACE)) for rid in per}
    want = {}
    for rid, (n, gmv) in per.items():
        larger = sum(1 for o, (_, g) in per.items() if city_of[o] == city_of[rid] and g > gmv)
        want[rid] = (city_of[rid], n, gmv, 1 + larger)
    got = {r.restaurant_id: (r.city, r.orders, r.gmv, r.city_rank) for r in jobs.restaurant_rank_in_city(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][0] == w[0] and got[k][1] == w[1] and math.isclose(got[k][2], w[2]) and got[k][3] == w[3]

    items = {}
    for rec in delivered.to_dict("records"):
        key = (rec["city"], rec["item_name"])
        n, rev = items.get(key, (0, 0.0))
        items[key] = (n + 1, rev + rec["total_amount"])
    want_top = {}
    for city in {c for c, _ in items}:
        ranked = sorted(((i, v) for (c, i), v in items.items() if c == city),
                        key=lambda x: (-x[1][0], x[0] is None, x[0] or ""))
        for pos, (item, (n, rev)) in enumerate(ranked[:3], start=1):
            want_top[(city, pos)] = (item, n, rev)
    got_top = {(r.city, r.item_rank): (r.item_name, r.times_ordered, r.revenue) for r in jobs.top_items_per_city(spark, root).collect()}
    assert got_top.keys() == want_top.keys()
    for k, w in want_top.items():
        assert got_top[k][:2] == w[:2] and math.isclose(got_top[k][2], w[2])


def _half_up(x, places):
    return float(math.floor(x * 10**places + 0.5)) / 10**places if x >= 0 else -float(math.floor(-x * 10**places + 0.5)) / 10**places


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rider_reports_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    orders = _orders_frame(spark, root)
    riders = {r.rider_id: (r.name, r.city, r.vehicle_type) for r in jobs.processed(spark, root, "riders").collect()}
    d = orders[(orders.status == "delivered") & orders.rider_id.notna()]
    want = {}
    for rid, g in d.groupby("rider_id"):
        mins, rating = g.delivery_mins.dropna(), g.customer_rating.dropna()
        want[rid] = (len(g), _half_even(mins.mean(), 1) if len(mins) else None,
                     _half_even(rating.mean(), 2) if len(rating) else None, g.city.dropna().nunique(),
                     *riders.get(rid, (None, None, None)))
    got = {r.rider_id: tuple(r[1:]) for r in jobs.rider_performance(spark, root).collect()}
    assert got == want

    rated = d[d.customer_rating.notna() & d.rider_id.isin(riders)]
    rows = []
    for rid, g in rated.groupby("rider_id"):
        if len(g) < 3:
            continue
        mins = g.delivery_mins.dropna()
        rows.append((rid, *riders[rid], len(g), _half_up(mins.mean(), 1) if len(mins) else None,
                     _half_up(g.customer_rating.mean(), 2)))
    rows.sort(key=lambda r: (-r[4], r[0]))
    assert [tuple(r) for r in jobs.top10_riders(spark, root).collect()] == rows[:10]
