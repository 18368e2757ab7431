"""Calibration of predicted probabilities against what really happened.

The calibrated probability is the isotonic regression of the outcomes: of all
functions that never fall as the predicted probability rises, the one with the
smallest squared error.  It is found by pooling neighbours whose outcome rate
falls until none does.  Pooling gives the same result in any order, so ranges
of probabilities are pooled side by side first, and then their blocks.

Rates of successive blocks rise strictly, and n rows have few different rates
to offer: a range of n rows leaves some n^(2/3) blocks at most.  That is why
the second step can see all blocks of a group at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.evaluation import with_score_band
from txrisk.operators.materialize import materialize
from txrisk.session import ship_package


def rising_blocks(hits: Sequence[int], rows: Sequence[int]) -> np.ndarray:
    """Number of the block that each element is pooled into, so that hits per row rise from block to block."""
    blocks: list[tuple[int, int, int]] = []
    for hit, n in zip(map(int, hits), map(int, rows)):
        size = 1
        while blocks and blocks[-1][0] * n >= hit * blocks[-1][1]:
            more_hits, more_rows, more = blocks.pop()
            hit, n, size = hit + more_hits, n + more_rows, size + more
        blocks.append((hit, n, size))
    return np.repeat(np.arange(len(blocks)), [size for *_, size in blocks])


def calibration_curve(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Observed and calibrated rate of actual 1 for every distinct probability of a group.

    ``customers`` counts the rows with that probability.  Rows without a
    probability are left out; any actual value but 1 counts as 0.
    """
    ship_package(preds.sparkSession)
    by_score = with_score_band(preds.filter(F.col("probability").isNotNull()).groupBy(*group, "probability").agg(
        F.count("*").alias("customers"), F.count_if(F.col("actual") == 1).alias("_hits")), group)

    def pool_range(scores: pd.DataFrame) -> pd.DataFrame:
        scores = scores.sort_values("probability")
        return scores.assign(_block=rising_blocks(scores["_hits"], scores["customers"]))

    def pool_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["_band", "_block"])
        whole = blocks.groupby(rising_blocks(blocks["_hits"], blocks["_rows"]))[["_hits", "_rows"]].transform("sum")
        return blocks.drop(columns=["_hits", "_rows"]).assign(calibrated=whole["_hits"] / whole["_rows"])

    keys = [*group, "_band", "_block"]
    pooled = materialize(by_score.groupBy(*group, "_band").applyInPandas(
        pool_range, by_score.withColumn("_block", F.lit(0).cast("long")).schema))
    blocks = pooled.groupBy(*keys).agg(F.sum("_hits").alias("_hits"), F.sum("customers").alias("_rows"))
    rates = blocks.groupBy(*group).applyInPandas(
        pool_blocks, blocks.drop("_hits", "_rows").withColumn("calibrated", F.lit(0.0)).schema)
    return pooled.join(rates, keys).select(
        *group, "probability", "customers", (F.col("_hits") / F.col("customers")).alias("observed_rate"), "calibrated")
