"""Joins on keys. Spark broadcasts a side only when it measures it under its own size threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame


def keys_present(big: DataFrame, probe: DataFrame, key: list[str]) -> DataFrame:
    """The distinct ``key`` values of ``probe`` that also occur in ``big``."""
    return probe.select(*key).distinct().join(big.select(*key), key, "left_semi")
