"""Jobs on raw scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import features
from txrisk.operators.drift import population_stability
from txrisk.operators.materialize import materialize, publish
from txrisk.plans.customers import clean_transactions
from txrisk.session import work_path
from txrisk.sources import requests as req, tables


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-received row of each request with its parsed numbers and reject reason."""
    return req.parse_bodies(req.first_received(tables.score_requests(spark, data_dir)))


def valid_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests (first-received row per request_id) with the nine numbers (lazy)."""
    return req.valid_requests(parsed_requests(spark, data_dir))


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the requests: invalid ones go to the quarantine table with a
    reason, valid ones to the parsed-request table, which is returned."""
    parsed = materialize(parsed_requests(spark, data_dir))
    publish(req.invalid_requests(parsed), work_path(spark, data_dir, "tables", "request_quarantine"))
    return publish(req.valid_requests(parsed), work_path(spark, data_dir, "tables", "score_requests_parsed"))


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose first-received body does not conform, with the reason."""
    return req.invalid_requests(parsed_requests(spark, data_dir))


def score_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the numbers of valid scoring requests have moved away from the customers' own, per feature."""
    clean = materialize(clean_transactions(spark, data_dir).select("customer_id", "amount", "event_time"))
    customers = features.customer_rfm(clean).join(features.customer_modal_time(clean), "customer_id")
    found = population_stability(customers, valid_score_requests(spark, data_dir), req.FEATURE_NAMES)
    return found.withColumnsRenamed({"column_name": "feature", "current_mean": "request_mean"})


PARSE_SCORE_REQUESTS_SQL = """
WITH first AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
parsed AS (SELECT * FROM first WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id, received_at, customer_id, CAST(json_extract(body, '$.Recency') AS DOUBLE) AS recency, CAST(json_extract(body, '$.Frequency') AS DOUBLE) AS frequency, CAST(json_extract(body, '$.Monetary') AS DOUBLE) AS monetary, CAST(json_extract(body, '$.AvgTransactionAmount') AS DOUBLE) AS avg_transaction_amount, CAST(json_extract(body, '$.StdTransactionAmount') AS DOUBLE) AS std_transaction_amount, CAST(json_extract(body, '$.MostCommonHour') AS DOUBLE) AS most_common_hour, CAST(json_extract(body, '$.MostCommonDay') AS DOUBLE) AS most_common_day, CAST(json_extract(body, '$.MostCommonMonth') AS DOUBLE) AS most_common_month, CAST(json_extract(body, '$.MostCommonYear') AS DOUBLE) AS most_common_year
FROM parsed WHERE json_type(body, '$.Recency') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.Recency') AS DOUBLE)) AND json_type(body, '$.Frequency') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.Frequency') AS DOUBLE)) AND json_type(body, '$.Monetary') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.Monetary') AS DOUBLE)) AND json_type(body, '$.AvgTransactionAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.AvgTransactionAmount') AS DOUBLE)) AND json_type(body, '$.StdTransactionAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.StdTransactionAmount') AS DOUBLE)) AND json_type(body, '$.MostCommonHour') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.MostCommonHour') AS DOUBLE)) AND json_type(body, '$.MostCommonDay') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.MostCommonDay') AS DOUBLE)) AND json_type(body, '$.MostCommonMonth') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.MostCommonMonth') AS DOUBLE)) AND json_type(body, '$.MostCommonYear') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract(body, '$.MostCommonYear') AS DOUBLE))
"""
