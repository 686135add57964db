"""Top-1 per key.

``row_number() == 1`` over a partitioned window is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut to one
row per map task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    ``order`` must end in a total tie-break for a deterministic answer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
