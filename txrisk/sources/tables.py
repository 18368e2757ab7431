"""Readers for the raw wallet tables.

Each table lives as Parquet at ``<data_dir>/<name>.parquet``.  Readers give
the declared schema explicitly (streaming needs it, and batch reads then fail
fast on drift instead of silently re-typing a column).  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("value", T.LongType()),
    T.StructField("transaction_start_time", T.StringType()),
    T.StructField("pricing_strategy", T.IntegerType()),
    T.StructField("fraud_result", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The sixteen delivered fields, i.e. the transaction columns without ingested_at.
TRANSACTION_FIELDS = [f.name for f in TRANSACTIONS_SCHEMA.fields if f.name != "ingested_at"]

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

HOLDOUT_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("task", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])

VARIABLE_DEFINITIONS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("definition", T.StringType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "holdout_predictions": HOLDOUT_PREDICTIONS_SCHEMA,
    "variable_definitions": VARIABLE_DEFINITIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files holding one raw table's rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction records as delivered."""
    return read_table(spark, data_dir, "transactions")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export lines, one row per text line."""
    return read_table(spark, data_dir, "landing_lines")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests as received."""
    return read_table(spark, data_dir, "score_requests")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored test-set predictions of trained models."""
    return read_table(spark, data_dir, "holdout_predictions")


def variable_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dictionary of the transaction table."""
    return read_table(spark, data_dir, "variable_definitions")
