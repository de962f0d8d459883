"""Small document tables for the corpus operators, with odd rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """A ``documents`` table; ids count up from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids, texts)], SCHEMA)


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
