"""Scorecards, week-over-week changes and alerts, against plain Python over the same tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from marketlens import jobs

AS_OF = dt.date(2026, 2, 11)
FIRST = AS_OF - dt.timedelta(days=56)


def rounded(value, places):
    return None if value is None else Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def monday(day):
    return day - dt.timedelta(days=day.weekday())


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def records(data_dir, name, *columns):
    frame = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"), columns=list(columns)).astype(object)
    return frame.where(frame.notna(), None).itertuples(index=False)


class Plain:
    """Store weeks and operations rows, worked out one by one."""

    def __init__(self, data_dir):
        self.partner = {s.store_id: s.partner_id for s in records(data_dir, "stores", "store_id", "partner_id")}
        newest = {}
        for o in records(data_dir, "order_facts", "order_id", "updated_ts", "store_id", "order_date", "state", "gmv", "cooking_minutes", "is_bad"):
            if o.order_id not in newest or o.updated_ts > newest[o.order_id].updated_ts:
                newest[o.order_id] = o
        self.weeks = defaultdict(list)
        for o in newest.values():
            if o.state == "delivered" and FIRST <= o.order_date <= AS_OF:
                self.weeks[o.store_id, monday(o.order_date)].append(o)
        self.days = defaultdict(dict)
        for d in records(data_dir, "store_days", "store_id", "snapshot_date", "availability_7d", "acceptance_7d", "rating_7d", "rating_14d", "rating_30d"):
            if FIRST <= d.snapshot_date <= AS_OF:
                rating = next((r for r in (d.rating_7d, d.rating_14d, d.rating_30d) if r is not None), None)
                rates = [None if v is None else rounded(100 * v, 1) for v in (d.availability_7d, d.acceptance_7d)]
                self.days[d.store_id][d.snapshot_date] = (*rates, rounded(rating, 2))

    def previous(self, partner, week):
        return max((w for s, w in self.weeks if self.partner.get(s) == partner and w < week), default=None)

    def orders_change(self, store, week):
        before = len(self.weeks.get((store, self.previous(self.partner[store], week)), []))
        return (len(self.weeks[store, week]) - before) * 100 / before if before else None


@pytest.fixture(scope="module")
def plain(sf001):
    return Plain(sf001)


def bad(orders):
    return sum(o.is_bad is True for o in orders)


def test_store_scorecard(spark, sf001, plain):
    want, per_partner = {}, defaultdict(list)
    for (store, week), orders in plain.weeks.items():
        if store in plain.partner:
            per_partner[plain.partner[store], week].append((-len(orders), store, orders))
    for (partner, week), stores in per_partner.items():
        everything = [o for *_, orders in stores for o in orders]
        share = rounded(Decimal(100 * bad(everything)) / len(everything), 1)
        want[partner, week, None] = (None, len(everything), None, None, None, bad(everything), share, None, None, None)
        for rank, (_, store, orders) in enumerate(sorted(stores, key=lambda s: s[:2]), 1):
            days = plain.days[store]
            operations = days.get(week) or (days[max(days)] if days else (None, None, None))
            want[partner, week, store] = (
                rank, len(orders), plain.orders_change(store, week), rounded(mean([o.gmv for o in orders]), 0), rounded(mean([o.cooking_minutes for o in orders]), 1),
                bad(orders), rounded(Decimal(100 * bad(orders)) / len(orders), 1), *operations)
    found = {(r.partner_id, r.week_start, r.store_id): tuple(r)[3:] for r in jobs.store_scorecard(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert {k: (found[k], want[k]) for k in want if found[k] != pytest.approx(want[k])} == {}


def test_period_change(spark, sf001, plain):
    def measures(store, week):
        orders = plain.weeks.get((store, week))
        if not orders:
            return dict.fromkeys(("orders", "avg_check", "avg_cooking", "bad_orders"))
        return {"orders": len(orders), "avg_check": rounded(mean([o.gmv for o in orders]), 0), "avg_cooking": rounded(mean([o.cooking_minutes for o in orders]), 1), "bad_orders": bad(orders)}

    want = {}
    for store, week in plain.weeks:
        if store in plain.partner:
            now, before = measures(store, week), measures(store, plain.previous(plain.partner[store], week))
            for metric, value in now.items():
                change = None if value is None or not before[metric] else float(value - before[metric]) * 100 / abs(float(before[metric]))
                better = change and (change < 0) == (metric in ("avg_cooking", "bad_orders"))
                want[store, week, metric] = (change, "neutral" if not change else "good" if better else "bad")
    found = {(r.store_id, r.week_start, r.metric): (r.change_pct, r.verdict) for r in jobs.period_change(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert {k: (found[k], want[k]) for k in want if found[k] != pytest.approx(want[k])} == {}


def test_kpi_alerts(spark, sf001, plain):
    latest = defaultdict(list)
    for store, days in plain.days.items():
        latest[plain.partner.get(store)].append(days[max(days)][0] or Decimal(0))
    sizes = defaultdict(lambda: [0, 0])
    for (store, week), orders in plain.weeks.items():
        if store in plain.partner:
            total = sizes[plain.partner[store], week]
            total[0] += len(orders)
            total[1] += bad(orders)
    want = {}
    for (partner, week), (orders, wrong) in sizes.items():
        before = sizes.get((partner, plain.previous(partner, week)), [0])[0]
        change = (orders - before) * 100 / before if before else None
        online = rounded(mean(latest[partner]), 1)
        want[partner, week] = (change, bool(change and change < -10), bool(change and change > 10), online is not None and online < 80,
                               online is not None and online >= 95, rounded(Decimal(100 * wrong) / orders, 1) > 15)
    found = {(r.partner_id, r.week_start): tuple(r)[2:] for r in jobs.kpi_alerts(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert {k: (found[k], want[k]) for k in want if found[k] != pytest.approx(want[k])} == {}
