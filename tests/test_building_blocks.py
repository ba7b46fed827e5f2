"""Calendar labels, conforming, code decoding, store selection and interval overlap."""

import datetime as dt

from marketlens.functions.calendar import week_monday_from_label, with_calendar
from marketlens.operators.advertising import filter_overlapping
from marketlens.operators.network import select_stores
from marketlens.operators.orders import scope_orders
from marketlens.sources.conform import conform_table
from tests.rows import table


def test_week_labels_round_trip(spark):
    df = spark.createDataFrame([("2026-W1",), ("2026-W6",), ("2025-W53",), ("2026-W53",), ("2026-W06",), ("x",), (None,)],
                               "w string")
    got = [r.m for r in df.select(week_monday_from_label("w").alias("m")).collect()]
    assert got == [dt.date(2025, 12, 29), dt.date(2026, 2, 2), None, dt.date(2026, 12, 28), None, None, None]
    dates = spark.createDataFrame([(dt.date(2027, 1, 1),), (dt.date(2025, 12, 29),)], "d date")
    rows = with_calendar(dates, "d").collect()
    assert (rows[0].week_label, rows[0].week_start, rows[0].week_end) == ("2026-W53", dt.date(2026, 12, 28), dt.date(2027, 1, 3))
    assert rows[1].week_label == "2026-W1"
    back = with_calendar(spark.createDataFrame([("2026-W17",)], "w string"), "w").first()
    assert back.week_start == dt.date(2026, 4, 20) and back.report_month == dt.date(2026, 4, 1)


def test_refused_values_are_listed(spark):
    raw = spark.createDataFrame([("1", "x", None), ("2", "nan", "0.5"), ("three", "4", "5,0")], "id string, n string, v string")
    rows = conform_table(raw, "id bigint, n int, v decimal(10,2), name string", refused="refused").collect()
    assert [[tuple(v) for v in r.refused] for r in rows] == [[("n", "x")], [], [("id", "three"), ("v", "5,0")]]
    assert "refused" in conform_table(raw.select("id"), "id string", refused="refused").columns


def test_conform_table(spark):
    # Made-up raw rows with missing markers and malformed numbers.
    raw = spark.createDataFrame([("7", "None", "1.5", "nan"), ("x", " ", "2", "a")], "id string, name string, v string, d string")
    out = conform_table(raw, "id bigint, name string, v decimal(10,2), d double, extra int", {"extra": 0, "v": 0})
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][0] == 7 and rows[0][1] is None and float(rows[0][2]) == 1.5 and rows[0][3] is None and rows[0][4] == 0
    assert rows[1][0] is None and rows[1][1] is None and float(rows[1][2]) == 2.0 and rows[1][3] is None


def test_select_stores_and_roster(spark):
    d = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "store_id bigint, city string")
    assert {r.store_id for r in select_stores(d, cities=["A"]).collect()} == {1, 3}
    assert {r.store_id for r in select_stores(d, cities=["A"], store_ids=[2]).collect()} == {2}
    assert select_stores(d).count() == 3
    orders = table(spark, "order_facts", [
        {"order_id": i, "store_id": s, "order_date": dt.date(2026, 2, 1), "state": "delivered"} for i, s in [(1, 1), (2, 2)]
    ])
    roster = spark.createDataFrame([(2,), (2,)], "store_id bigint")
    assert [r.order_id for r in scope_orders(orders, roster=roster).collect()] == [2]


def test_filter_overlapping(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.date(2026, 1, 7)), (2, dt.date(2026, 2, 1), None), (3, None, dt.date(2025, 1, 1))],
        "id bigint, s date, e date",
    )
    got = {r.id for r in filter_overlapping(df, "s", "e", dt.date(2026, 1, 5), dt.date(2026, 1, 20)).collect()}
    assert got == {1}
    assert {r.id for r in filter_overlapping(df, "s", "e", None, None).collect()} == {1, 2, 3}


def test_distinct_facets_and_date_bounds(spark):
    from marketlens.operators.advertising import date_bounds, distinct_facets

    df = spark.createDataFrame(
        [("A", "z1", "m", dt.date(2026, 1, 3)), ("A", "z2", "", dt.date(2026, 1, 1)), ("B", "z1", None, None)],
        "city string, zone string, manager string, d date",
    )
    got = {tuple(r) for r in distinct_facets(df, [("city", "city"), ("manager", "manager")], {"zone": ("zone", "city")}).collect()}
    assert got == {("city", None, "A"), ("city", None, "B"), ("manager", None, "m"),
                   ("zone", "A", "z1"), ("zone", "A", "z2"), ("zone", "B", "z1")}
    b = date_bounds(df, "d").first()
    assert (b["first"], b["last"]) == (dt.date(2026, 1, 1), dt.date(2026, 1, 3))
