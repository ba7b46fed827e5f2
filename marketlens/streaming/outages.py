"""Store outages maintained from the status log read as a stream.

Rows arrive in receive order, days after their event time, and some are resent. The stream's state holds each store's events of
the last weeks, and the outage that was open before them. New events are put in their place among these, and all
outages since then are given out anew; they replace the store's earlier ones of that time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.functions.calendar import micros_between
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.appended import Appended, file_stream, run_to_end

#: ``since``: from when on a batch replaces a store's outages. A row without a start only tells that there are none.
FOUND_SCHEMA = "store_id bigint, since bigint, start bigint, end bigint, first_reason string, events bigint"
EVENT_COLUMNS = ["created", "log_id", "received", "status", "change_reason", "offline_reason"]
ALWAYS = -(1 << 62)


def outages_of(events: list[list], open_before: list | None) -> tuple[list[list], list | None]:
    """The outages (start, end, first reason, number of events) that end within ``events``, and the one still open."""
    done, current = [], open_before
    for created, _, _, status, _, reason in events:
        if status != "active":
            current = [created, None, reason, 1] if current is None else [*current[:3], current[3] + 1]
        elif current:
            done.append([current[0], created, *current[2:]])
            current = None
    return done, current


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, lateness: int) -> Iterator[pd.DataFrame]:
    held, before, since = json.loads(state.get[0]) if state.exists else ([], None, ALWAYS)
    known = {(e[0], *e[3:]): e for e in held}
    for batch in batches:
        for event in batch[EVENT_COLUMNS].astype(object).where(batch[EVENT_COLUMNS].notna(), None).values.tolist():
            same = known.setdefault((event[0], *event[3:]), event)
            same[1:3] = min(same[1], event[1]), max(same[2], event[2])
    events = sorted(known.values(), key=lambda e: e[:2])
    done, current = outages_of(events, before)
    found = [o for o in [*done, current] if o] or [[None, None, None, None]]
    yield pd.DataFrame([[key[0], since, *o] for o in found], columns=["store_id", "since", "start", "end", "first_reason", "events"]).astype(
        {"start": "Int64", "end": "Int64", "events": "Int64"})

    oldest = max(e[2] for e in events) - lateness
    past = [e for e in events if e[0] < oldest]
    if past:
        before = outages_of(past, before)[1]
        since = before[0] if before else past[-1][0] + 1
    state.update((json.dumps([events[len(past):], before, since]),))


def run_store_outages_stream(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = 1, lateness: dt.timedelta = dt.timedelta(days=31)
) -> DataFrame:
    """Process the status-log files in ``source_dir`` as a stream and return the outage table.

    An event may be received up to ``lateness`` after it happened, and files come in receive order.
    """
    log = file_stream(spark, source_dir, SCHEMAS["availability_log"], files_per_batch)
    micros = {name: F.unix_micros(F.col(f"{name}_ts").cast("timestamp")) for name in ("created", "received")}
    update = partial(_update, lateness=int(lateness.total_seconds() * 1_000_000))
    found = log.withColumns(micros).select("store_id", *EVENT_COLUMNS).groupBy("store_id").applyInPandasWithState(
        lambda key, batches, state: update(key, batches, state), FOUND_SCHEMA, "held string", "append", GroupStateTimeout.NoTimeout)
    outages = Appended(spark, f"{work_dir}/outages", FOUND_SCHEMA)
    run_to_end(found, outages.add, work_dir)

    later = Window.partitionBy("store_id").orderBy("batch_id").rangeBetween(1, Window.unboundedFollowing)
    rows = outages.read().distinct().withColumn("replaced_since", F.min("since").over(later))
    valid = rows.where("start IS NOT NULL AND (replaced_since IS NULL OR start < replaced_since)")
    start, end = (F.timestamp_micros(c).cast("timestamp_ntz") for c in ("start", "end"))
    return valid.select("store_id", start.alias("start_ts"), end.alias("end_ts"), "first_reason", "events").select(
        "store_id", "start_ts", "end_ts", F.floor(micros_between("start_ts", "end_ts") / 60_000_000).cast("bigint").alias("minutes"), "first_reason", "events")
