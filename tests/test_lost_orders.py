"""Orders lost while offline, against a plain walk through each store's hours."""

import datetime as dt
import glob
import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from marketlens import jobs
from marketlens.operators.operations import distinct_status_events, outage_lost_orders
from marketlens.session import shared_root
from tests.rows import table

END = dt.datetime(2026, 2, 9)
HOUR = dt.timedelta(hours=1)


def expected(data_dir):
    log = pd.read_parquet(os.path.join(data_dir, "availability_log.parquet")).astype(object).where(lambda d: d.notna(), None)
    facts = pd.read_parquet(os.path.join(data_dir, "order_facts.parquet")).sort_values("updated_ts").drop_duplicates("order_id", keep="last")
    placed = defaultdict(list)
    for store, state, at, price in facts[["store_id", "state", "created_ts", "price_after_discount"]].itertuples(index=False):
        if state == "delivered":
            placed[store].append((at.to_pydatetime(), float(price)))
    for store, own in log.groupby("store_id"):
        once = {}
        for e in own.itertuples():
            key = (e.created_ts, e.status, e.change_reason, e.offline_reason)
            once[key] = min(once.get(key, e.log_id), e.log_id)
        events = sorted((key[0].to_pydatetime(), log_id, key[1] == "active") for key, log_id in once.items() if key[0] < END)
        if not events:
            continue
        time, orders, money, offline = (defaultdict(float) for _ in range(4))
        weekly = defaultdict(int)
        for (start, _, online), (end, *_) in zip(events, [*events[1:], (END,)]):
            for at, price in placed[store]:
                if start <= at < end:
                    weekly[at.date() - dt.timedelta(days=at.weekday())] += 1
                    if online:
                        orders[at.weekday(), at.hour] += 1
                        money[at.weekday(), at.hour] += price
            at = start
            while at < end:
                until = min(end, at.replace(minute=0, second=0, microsecond=0) + HOUR)
                if online:
                    time[at.weekday(), at.hour] += (until - at).total_seconds()
                else:
                    offline[at.date() - dt.timedelta(days=at.weekday()), at.weekday(), at.hour] += (until - at).total_seconds()
                at = until
        week = events[0][0].date() - dt.timedelta(days=events[0][0].weekday())
        while week < END.date():
            gone = {slot: seconds for (w, *slot), seconds in offline.items() if w == week for slot in [tuple(slot)]}
            lost = [sum(s * sold[slot] / time[slot] for slot, s in gone.items() if time[slot]) for sold in (orders, money)]
            yield (store, week), (weekly[week], sum(gone.values()) / 60, *lost)
            week += dt.timedelta(days=7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_walk(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {(r.store_id, r.week_start): tuple(r[2:]) for r in jobs.outage_lost_orders(spark, data_dir).collect()}
    want = dict(expected(data_dir))
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, rel=1e-9, abs=1e-6), key
    assert sum(row[2] for row in want.values()) > 0


def test_a_long_outage_takes_a_row_for_each_week(spark):
    """A store that goes offline for a year, after an hour with two orders."""
    start = dt.datetime(2025, 2, 3, 10)
    log = [{"log_id": k, "store_id": 1, "created_ts": start + k * HOUR, "created_date": start.date(), "received_ts": start, "status": status} for k, status in enumerate(["active", "closed"])]
    placed = [{"order_id": k, "store_id": 1, "state": "delivered", "created_ts": start + HOUR * k / 2, "price_after_discount": Decimal(5)} for k in range(3)]
    found = outage_lost_orders(distinct_status_events(table(spark, "availability_log", log)), table(spark, "order_facts", placed))
    rows = [tuple(r) for r in found.orderBy("week_start").collect()]
    assert [r[2] for r in rows] == [3] + [0] * 52
    assert rows[0][3:] == (pytest.approx(7 * 24 * 60 - 11 * 60), 0, 0)
    assert all(r[3:] == pytest.approx((7 * 24 * 60, 2, 10)) for r in rows[1:])
    pieces = max(glob.glob(f"{shared_root(spark).removeprefix('file:')}/marketlens/outage_weeks-*"), key=os.path.getmtime)
    assert spark.read.parquet(pieces).count() == 53
