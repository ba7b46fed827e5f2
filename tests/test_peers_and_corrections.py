"""Hand-worked cases of peer standings, corrected reports and customers' shares."""

import datetime as dt
from decimal import Decimal
from marketlens.operators.network import store_peer_standing
from marketlens.operators.orders import report_corrections
from tests.rows import table

DAY = dt.date(2026, 1, 6)  # a Tuesday


def orders(spark, rows):
    at = dt.datetime.combine(DAY, dt.time(12))
    return table(spark, "order_facts", [{"order_id": k, "order_date": DAY, "created_ts": at, "updated_ts": at, "state": "delivered", **row} for k, row in enumerate(rows)])


def test_corrections_after_the_report(spark):
    monday, price = dt.datetime(2026, 1, 12), {"price_after_discount": Decimal(100), "commission": Decimal(10)}
    sent = {"order_id": 1, "store_id": 1, **price}
    rows = [
        sent, {**sent, "updated_ts": monday, "refunded": Decimal(30)},  # refunded at the very moment of the report
        {**sent, "order_id": 2}, {**sent, "order_id": 2, "updated_ts": monday - dt.timedelta(seconds=1), "state": "cancelled"},  # known in time
        {**sent, "order_id": 3, "store_id": 2, "state": "failed"}, {**sent, "order_id": 3, "store_id": 2, "updated_ts": monday},
        {**sent, "order_id": 4, "store_id": 3}, {**sent, "order_id": 5, "store_id": 4}, {**sent, "order_id": 5, "store_id": 4, "updated_ts": monday, "state": "failed"},
    ]
    found = {r.store_id: tuple(r)[2:] for r in report_corrections(orders(spark, rows)).collect()}
    assert found == {1: (1, 1, 0, 0, 0, 30, 88, 58), 2: (0, 1, 1, 0, 0, 0, 0, 88), 4: (1, 0, 0, 1, 0, 0, 88, 0)}


def test_peers_of_a_city(spark):
    rows = [{"store_id": 1, "gmv": Decimal(10)}, {"store_id": 1, "gmv": Decimal(20), "is_bad": True}, {"store_id": 2, "gmv": Decimal(15)},
            {"store_id": 2, "state": "failed"}, {"store_id": 2, "state": "in_progress"}, {"store_id": 3, "state": "cancelled"}, {"store_id": 9, "gmv": Decimal(99)}]
    stores = table(spark, "stores", [{"store_id": s, "city_id": 5} for s in (1, 2, 3)])
    found = {(r.metric, r.store_id): (r.value, r.city_median, r.peers, r.rank) for r in store_peer_standing(orders(spark, rows), stores).collect()}
    assert found == {
        ("orders", 1): (2, 1, 3, 1), ("orders", 2): (1, 1, 3, 2), ("orders", 3): (0, 1, 3, 3),
        ("avg_check", 1): (15, 15, 2, 1), ("avg_check", 2): (15, 15, 2, 1),
        ("bad_rate", 1): (50, 25, 2, 2), ("bad_rate", 2): (0, 25, 2, 1),
        ("lost_rate", 1): (0, 50, 3, 1), ("lost_rate", 2): (50, 50, 3, 2), ("lost_rate", 3): (100, 50, 3, 3)}
