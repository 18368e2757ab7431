"""Version resolution: keep the newest delivered version of each key.

Transactions are re-delivered (identical copies) and corrected (same key,
later ``ingested_at``).  The current state is the latest version per key.

Plan shape: one hash exchange on the key, a sort inside each partition and a
``row_number() = 1`` filter.  Spark turns the filter into a per-partition
group limit before the exchange, so at most one row per key and map task is
shuffled.  Keys are transaction ids, which are near-unique, so the exchange
is evenly spread whatever the customer skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (put newest first).

    Ties under ``order`` are broken arbitrarily, so callers pass an order that
    is total up to identical rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
