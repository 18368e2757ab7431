"""Readers for the text tables that the corpus jobs work on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import checkpoint_root
from txrisk.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, **known: str) -> DataFrame:
    """``df`` with other column names, so that steps may add columns of any name.

    ``known`` gives the new names of columns that the steps use; the others are
    numbered.  Order and contents stay.
    """
    names = {old: new for new, old in known.items()}
    return df.toDF(*[names.get(c, f"column_{i}") for i, c in enumerate(df.columns)])


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared working folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/txrisk/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once under the shared working folder and read back.

    Unlike a checkpoint, a Parquet table tells the planner its size, so that a
    join broadcasts it only when it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A narrow written table, marked for broadcast if it has at most ``most_rows`` rows.

    A larger one is joined by a shuffle as usual.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
