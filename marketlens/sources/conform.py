"""Conforming raw tables to declared types and NULL conventions, as one projection.

Text that stands for nothing (``None``, ``nan``, empty after trimming) becomes NULL; values are
cast with ``try_cast`` so a malformed value becomes NULL instead of failing the job; NaN in
floating columns becomes NULL; and chosen columns get a default in place of NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

MISSING_TEXT = ["None", "nan", "NaN", "null"]


def conform_table(df: DataFrame, schema: StructType | str, defaults: dict | None = None, refused: str | None = None) -> DataFrame:
    """Return ``df`` with exactly the schema's columns and types, missing markers as NULL and the
    given defaults filled in. Columns absent from ``df`` come back as NULL (or their default).

    ``refused`` names a further column that lists each value that did not fit its type, as (``column``, ``value``).
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    defaults = defaults or {}
    cols, misfits = [], []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if isinstance(df.schema[field.name].dataType, StringType):
                c = F.when(~(F.trim(c).isin(MISSING_TEXT) | (F.trim(c) == "")), c)
            if isinstance(field.dataType, StringType):
                c = c.cast("string")
            else:
                raw, c = c, c.try_cast(field.dataType)
                misfits.append(F.when(raw.isNotNull() & c.isNull(), F.struct(F.lit(field.name).alias("column"), raw.cast("string").alias("value"))))
            if isinstance(field.dataType, (DoubleType, FloatType)):
                c = F.nanvl(c, F.lit(None).cast(field.dataType.simpleString()))
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    if refused:
        none = F.array().cast("array<struct<column: string, value: string>>")
        cols.append(F.coalesce(F.array_compact(F.array(*misfits)) if misfits else none, none).alias(refused))
    return df.select(*cols)
