"""Aggregation patterns of the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the group maximum; ties are all kept.

    The maximum is a partial (map-side) aggregate joined back on the keys and
    the value, so a very large group never has to meet in one task.
    """
    top = df.groupBy(*keys).agg(F.max(col).alias(col))
    return df.join(top, [*keys, col])
