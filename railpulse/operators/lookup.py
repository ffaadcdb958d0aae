"""Lookup joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(df: DataFrame, dim: DataFrame, key: Column, dim_key: str, how: str = "left") -> DataFrame:
    """Join ``df`` to ``dim`` on ``key == dim[dim_key]``.

    Spark broadcasts ``dim`` when its size in bytes allows, and shuffles both
    sides otherwise.
    """
    with_key = df.withColumn("_key", key)
    return with_key.join(dim, with_key["_key"] == dim[dim_key], how)
