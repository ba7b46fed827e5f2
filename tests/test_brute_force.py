"""Queries without reference SQL, checked against straightforward Python versions on the odd
tables (nulls, repeated rows and keys) and on rows built here."""

import datetime as dt
import os
from collections import defaultdict

from marketlens.operators import operations
from marketlens.sources.tables import Tables
from tests.conftest import data_root
from tests.rows import table


def _outages_by_hand(rows):
    events = {}
    for r in rows:
        key = (r.store_id, r.created_ts, r.status, r.change_reason, r.offline_reason)
        events[key] = min(events.get(key, r.log_id), r.log_id)
    per_store = defaultdict(list)
    for (store, ts, status, _, reason), log_id in events.items():
        per_store[store].append((ts, log_id, status == "active", reason))
    out = set()
    for store, evs in per_store.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        run = None
        for ts, _, online, reason in evs:
            if not online and run is None:
                run = [ts, reason, 1]
            elif not online:
                run[2] += 1
            elif run is not None:
                out.add((store, run[0], ts, int((ts - run[0]).total_seconds() // 60), run[1], run[2]))
                run = None
        if run is not None:
            out.add((store, run[0], None, None, run[1], run[2]))
    return out


def _outage_rows(df):
    return {(r.store_id, r.start_ts, r.end_ts, r.minutes, r.first_reason, r.events) for r in df.collect()}


def test_outages_match_hand_computation_on_odd_tables(spark):
    log = Tables(spark, os.path.join(data_root(), "odd")).availability_log
    got = _outage_rows(operations.store_outages(operations.distinct_status_events(log)))
    assert got == _outages_by_hand(log.collect())


def test_outages_late_resent_and_cross_day(spark):
    t = dt.datetime
    rows = [  # made-up status changes: a resent copy, NULL reasons, an outage spanning days
        {"log_id": 1, "store_id": 1, "created_ts": t(2026, 1, 1, 10), "status": "paused", "offline_reason": None},
        {"log_id": 9, "store_id": 1, "created_ts": t(2026, 1, 1, 10), "status": "paused", "offline_reason": None},
        {"log_id": 2, "store_id": 1, "created_ts": t(2026, 1, 1, 11), "status": "Active", "offline_reason": "x"},
        {"log_id": 3, "store_id": 1, "created_ts": t(2026, 1, 3, 9, 30), "status": "active"},
        {"log_id": 4, "store_id": 1, "created_ts": t(2026, 1, 4, 8), "status": "closed", "offline_reason": "y"},
        {"log_id": 5, "store_id": 2, "created_ts": t(2026, 1, 2, 8), "status": "active"},
    ]
    for r in rows:
        r["created_date"] = r["created_ts"].date()
        r["received_ts"] = r["created_ts"] + dt.timedelta(days=3)
    log = table(spark, "availability_log", rows)
    got = _outage_rows(operations.store_outages(operations.distinct_status_events(log)))
    assert got == {
        (1, t(2026, 1, 1, 10), t(2026, 1, 3, 9, 30), 2850, None, 2),
        (1, t(2026, 1, 4, 8), None, None, "y", 1),
    }


def test_outage_minutes_split_at_week_ends(spark):
    t = dt.datetime
    outages = spark.createDataFrame(
        [(1, t(2026, 2, 1, 23, 0), t(2026, 2, 2, 1, 0)),   # Sunday night into Monday
         (1, t(2026, 2, 3, 10, 0), t(2026, 2, 3, 10, 30)),
         (2, t(2026, 2, 11, 12, 0), None)],                # still open at as_of
        "store_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    got = {(r.store_id, r.week_start): (r.outages, r.offline_minutes)
           for r in operations.outage_minutes_weekly(outages).collect()}
    assert got == {
        (1, dt.date(2026, 1, 26)): (1, 60.0),
        (1, dt.date(2026, 2, 2)): (2, 90.0),
        (2, dt.date(2026, 2, 9)): (1, 720.0),
    }


def test_outage_minutes_total_equals_outage_lengths(spark, sf001):
    log = Tables(spark, sf001).availability_log
    outages = operations.store_outages(operations.distinct_status_events(log))
    weekly = operations.outage_minutes_weekly(outages)
    closed = outages.where("end_ts IS NOT NULL").selectExpr(
        "sum(unix_micros(cast(end_ts AS timestamp)) - unix_micros(cast(start_ts AS timestamp))) / 60000000.0 AS m"
    ).first().m
    open_part = outages.where("end_ts IS NULL").selectExpr(
        "sum(unix_micros(TIMESTAMP'2026-02-12 00:00:00') - unix_micros(cast(start_ts AS timestamp))) / 60000000.0 AS m"
    ).first().m or 0
    total = weekly.selectExpr("sum(offline_minutes) AS m").first().m
    assert abs(float(total) - float(closed + open_part)) < 0.1 * weekly.count() + 1e-6
