"""Cutting lineage at reuse points.

A DataFrame that feeds several later steps (a scalar subquery and the main
query, an iterative fit, several metrics) would otherwise be recomputed from
the raw scan each time.  ``materialize`` writes it once as a reliable
checkpoint under ``spark.checkpoint.dir`` (a shared folder, so it survives
the loss of any executor) and returns a DataFrame reading it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint of ``df`` in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A narrow written table, marked for broadcast when it has at most ``most_rows`` rows.

    A hot join key then costs no shuffle; a larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def sized_for_fitting(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Write ``df`` once with a partition count that follows its size.

    Iterative fits (boosting, L-BFGS, k-means) run one Spark job per step,
    and every job pays a task per partition: a small table is best kept in
    few partitions, a large one spread over the whole cluster.
    """
    return materialize(df.repartition(-(-df.count() // rows_per_partition) or 1))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path`` and return it as written.

    Each run has a folder of its own, which ``current_run`` finds by a small
    pointer written last.  So earlier results stay readable, and a failed write
    leaves the last good table in place.
    """
    spark = df.sparkSession
    run = f"{path}/run-{uuid.uuid4().hex}"
    df.write.parquet(run)
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("overwrite").text(f"{path}/current")
    return spark.read.parquet(run)


def current_run(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``publish`` wrote last at ``path``."""
    return spark.read.parquet(spark.read.text(f"{path}/current").first()[0])
