"""Small tables that the tests of the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """A table like ``documents`` with ids from 0; ``columns`` overrides its other columns."""
    rows = []
    for k, text in enumerate(texts):
        row = {"doc_id": k, "text": text, "lang": None, "source": "s", "n_chars": None if text is None else len(text)}
        rows.append(tuple({**row, **{name: values[k] for name, values in columns.items()}}.values()))
    return spark.createDataFrame(rows, DOCUMENTS)
