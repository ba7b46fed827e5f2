"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables.

The comparison runs on the 0.01 scale; a query whose answer is empty there (few stores sign up
for listings at that size) is compared on the 0.1 scale instead, so no comparison is vacuous.
"""

import os

import pytest

from marketlens import jobs
from marketlens.operators.sql import available, reference_sql
from tests import helpers
from tests.conftest import data_root

# Queries whose reference SQL divides in floating point before a half-even rounding; a tie in the
# last digit may round differently there, so one unit of the last place is tolerated.
TOLERANCE = {"monthly_store_kpis": 0.1, "network_customers": 0.01, "ops_trend": 0.1}


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name):
    sql = reference_sql(name)
    for scale in ("sf0.01", "sf0.1"):
        data_dir = os.path.join(data_root(), scale)
        con = helpers.duck(data_dir)
        df = getattr(jobs, name)(spark, data_dir)
        if helpers.duck_rows(con, sql, df.columns):
            break
    else:
        pytest.fail("reference SQL returns no rows at any scale")
    only_spark, only_duck = helpers.compare(df, con, sql, TOLERANCE.get(name, 0.0))
    assert not only_spark and not only_duck, (only_spark[:5], only_duck[:5])
