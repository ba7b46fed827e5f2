"""Prices in campaigns' pricing texts, in a form that campaigns could have but rarely do."""

import json
from decimal import Decimal

import pytest

from marketlens.operators.advertising import ad_campaign_catalog, ad_prices
from tests.rows import table

CASES = [
    ("49.5 ron", Decimal("49.5"), "RON"), ("  7грн", Decimal(7), "ГРН"), ("49.5 ron\n", None, None), ("49.5 ron ", None, None),
    ("99999999999999999 ron", None, "RON"), ("1.23456 ron", Decimal("1.2346"), "RON"), ("150", None, None), ("5. ron", None, None), ("", None, None),
]


@pytest.mark.parametrize("text, price, currency", CASES)
def test_price(spark, text, price, currency):
    campaigns = table(spark, "ad_campaigns", [{"campaign_id": 1, "store_id": 1, "pricing": json.dumps({"price": text})}])
    assert tuple(ad_prices(campaigns).first()) == (1, price, currency)


def test_catalog_reads_campaigns_once(spark):
    campaigns = table(spark, "ad_campaigns", [{"campaign_id": 1, "store_id": 1, "pricing": '{"price": "2 ron"}'}, {"campaign_id": 2, "store_id": 1, "pricing": "{"}])
    found = ad_campaign_catalog(campaigns, table(spark, "stores", [{"store_id": 1, "country": "RO"}]))
    assert {(r.campaign_id, r.price, r.placement) for r in found.collect()} == {(1, Decimal(2), "unknown"), (2, None, "unknown")}
