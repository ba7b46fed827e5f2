"""Extracts, published runs and ingest laws."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq

from marketlens import jobs
from marketlens.sources.tables import Tables
from tests.rows import table


def _versions(spark):
    d = dt.date(2026, 1, 5)
    ts = dt.datetime(2026, 1, 5, 12)
    # Made-up order versions, including invalid ones that must be quarantined.
    return table(spark, "order_facts", [
        {"order_id": 1, "store_id": 1, "order_date": d, "state": "in_progress", "updated_ts": ts},
        {"order_id": 1, "store_id": 1, "order_date": d, "state": "delivered", "updated_ts": ts + dt.timedelta(days=2)},
        {"order_id": 1, "store_id": 1, "order_date": d, "state": "delivered", "updated_ts": ts + dt.timedelta(days=2)},
        {"order_id": 2, "store_id": 1, "order_date": d, "state": "Delivered", "updated_ts": ts},
        {"order_id": 3, "store_id": 1, "order_date": d, "state": "delivered", "updated_ts": ts, "gmv": Decimal(-1)},
        {"order_id": 4, "store_id": None, "order_date": d, "state": "delivered", "updated_ts": ts},
        {"order_id": 5, "store_id": 2, "order_date": d, "state": "failed", "updated_ts": ts},
    ])


def _order(order_id, day, state, hour):
    at = dt.datetime(2026, 1, day, hour)
    return {"order_id": order_id, "store_id": 1, "order_date": at.date(), "state": state, "updated_ts": at}


def test_search_and_status_ingest(spark, sf001):
    t = Tables(spark, sf001)
    s = jobs.search_log_ingest(spark, sf001)
    assert s.count() == s.select("search_id").distinct().count()
    assert s.where("query_norm <> trim(query_norm) OR query_norm LIKE '%  %' OR query_norm = ''").count() == 0
    a = jobs.availability_log_ingest(spark, sf001)
    keys = ["store_id", "created_ts", "status", "change_reason", "offline_reason"]
    assert a.count() == t.availability_log.select(*keys).distinct().count()
    assert a.where("delay_seconds < 0").count() == 0
