"""Brand search demand maintained from the search log read as a stream.

The stream's state remembers the ids of all searches, so a copy is dropped however late it comes. Each batch matches its
searches to brands (a static table) and adds its counts per brand, quarter and user; the counts are additive, so the
quarterly table is their sum at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, ntz
from marketlens.operators.search import demand_counts, demand_from_counts, key_lengths, match_brands
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.appended import Appended, file_stream, run_to_end

COUNT_SCHEMA = "brand string, quarter_start date, user_id bigint, searches bigint"


def run_search_demand_stream(
    spark: SparkSession, source_dir: str, brands: DataFrame, work_dir: str, as_of: dt.date = DEFAULT_AS_OF, files_per_batch: int | None = 1
) -> DataFrame:
    """Process the search files in ``source_dir`` as a stream and return quarterly brand demand."""
    searches = file_stream(spark, source_dir, SCHEMAS["search_log"], files_per_batch).where(F.col("search_ts") < ntz(as_of + dt.timedelta(days=1)))
    counts = Appended(spark, f"{work_dir}/counts", COUNT_SCHEMA)
    lengths = key_lengths(brands)

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts.add(demand_counts(match_brands(batch, brands, lengths=lengths)).select("brand", "quarter_start", "user_id", "searches"), batch_id)

    run_to_end(searches.dropDuplicates(["search_id"]), apply, work_dir)
    return demand_from_counts(counts.read().distinct(), brands, as_of)
