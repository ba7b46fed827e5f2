"""Builders of small tables with the declared schemas, for worked cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``name``'s schema; columns missing from a row dict are NULL."""
    cols = [c.split(" ")[0] for c in _top_level(SCHEMAS[name])]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def _top_level(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    parts.append(cur.strip())
    return parts
