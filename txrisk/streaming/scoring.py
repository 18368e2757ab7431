"""Exactly-once scoring of requests as they arrive.

The stream keeps the earliest received row of every request id in its
checkpointed state.  All rows of a micro-batch carry the batch's own time, also when
it is replayed, so an id belongs to the batch in which its first and last such
time agree.  Retries and re-deliveries in later batches, also after a restart, thus
change nothing, and within a batch the earliest row counts, valid or not.  Each
micro-batch scores its valid requests with the saved binary model and quarantines
the rest; every output goes to the batch's own folder and is overwritten when a
batch is replayed, so nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.sources import requests as req
from txrisk.sources.tables import read_stream

QUARANTINED = ["request_id", "received_at", "customer_id", "body", "reason"]


def settled_requests(spark: SparkSession, source_path: str, work_dir: str, each: Callable[[DataFrame, int], None],
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hand the requests first received in each micro-batch to ``each``, parsed and one row per id.

    Reads the files available now, in the order of their arrival.
    """
    stream = read_stream(spark, source_path, "score_requests", max_files_per_trigger)
    row = F.struct("received_at", "customer_id", "body")
    first = stream.withColumn("batch_time", F.current_timestamp()).groupBy("request_id").agg(
        F.min_by(row, F.col("received_at")).alias("first"),
        F.min("batch_time").alias("seen_first"), F.max("batch_time").alias("seen_last"))

    def settle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("seen_first = seen_last").select("request_id", "first.*")
        parsed = req.parse_bodies(new).persist()
        each(parsed, batch_id)
        parsed.unpersist()

    return (first.writeStream.outputMode("update").foreachBatch(settle)
            .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())


def _write_quarantine(parsed: DataFrame, work_dir: str, batch_id: int) -> None:
    parsed.where("reason IS NOT NULL").select(*QUARANTINED).write.mode("overwrite").parquet(
        f"{work_dir}/quarantine/micro_batch={batch_id}")


def start_scoring(spark: SparkSession, source_path: str, work_dir: str, model: PipelineModel, score_fn,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score each request once and quarantine the invalid ones."""
    def each(parsed: DataFrame, batch_id: int) -> None:
        score_fn(model, req.valid_requests(parsed), ["request_id", "customer_id"]) \
            .write.mode("overwrite").parquet(f"{work_dir}/scores/micro_batch={batch_id}")
        _write_quarantine(parsed, work_dir, batch_id)

    return settled_requests(spark, source_path, work_dir, each, max_files_per_trigger)


def start_validation(spark: SparkSession, source_path: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Quarantine invalid requests as they arrive; needs no model."""
    return settled_requests(spark, source_path, work_dir, lambda parsed, batch_id: _write_quarantine(
        parsed, work_dir, batch_id), max_files_per_trigger)


def read_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """All scores written by the scoring stream."""
    return spark.read.parquet(f"{work_dir}/scores").drop("micro_batch")


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """All requests that a stream quarantined, with the reason."""
    return spark.read.parquet(f"{work_dir}/quarantine").drop("micro_batch")
