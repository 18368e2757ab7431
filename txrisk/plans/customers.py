"""Jobs on the current transaction state and the customer tables built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import features, transactions as tx_ops
from txrisk.operators.materialize import materialize, publish
from txrisk.plans.sql_fragments import CLEAN_CTE
from txrisk.session import ensure_utc, work_path
from txrisk.sources import tables
from txrisk.sources.csv_io import read_csv, write_csv


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every transaction: its latest delivered version, with
    the event time parsed (NULL when the text is not a valid UTC time)."""
    ensure_utc(spark)
    return tx_ops.clean_transactions(tables.transactions(spark, data_dir))


def clean_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean transaction table to the shared folder and returns it."""
    return publish(clean_transactions(spark, data_dir), work_path(spark, data_dir, "tables", "clean_transactions"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and amount mean/deviation per customer."""
    return features.customer_rfm(clean_transactions(spark, data_dir))


def customer_modal_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common hour, day of month, month and year of each customer's distinct times."""
    return features.customer_modal_time(clean_transactions(spark, data_dir))


def customer_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first transaction in arrival order, kept whole."""
    return features.customer_first_row(clean_transactions(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer behaviour table for risk levels (spend, counts, night share, logs, fraud)."""
    return features.behaviour_features(clean_transactions(spark, data_dir))


def behaviour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the customer behaviour table to the shared folder and returns it."""
    return publish(behaviour_features(spark, data_dir), work_path(spark, data_dir, "tables", "behaviour_features"))


def csv_export_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour table written as headed CSV (overwriting the folder) and read back."""
    table = materialize(behaviour_features(spark, data_dir))
    path = work_path(spark, data_dir, "exports", "behaviour_features_csv")
    write_csv(table, path)
    return read_csv(spark, path, table.schema)


CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

CUSTOMER_RFM_SQL = "WITH " + CLEAN_CTE + """,
per AS (
  SELECT customer_id, max(event_time) AS last_time, count(event_time) AS frequency,
         sum(amount) AS s, avg(amount) AS a, stddev_samp(amount) AS sd
  FROM clean GROUP BY customer_id
),
snap AS (SELECT max(event_time) + INTERVAL 1 DAY AS snapshot FROM clean)
SELECT customer_id,
  CAST(floor(epoch_us(snapshot - last_time) / 86400000000.0) AS BIGINT) AS recency,
  CAST(frequency AS BIGINT) AS frequency,
  coalesce(s, 0) AS monetary, coalesce(a, 0) AS avg_transaction_amount,
  coalesce(sd, 0) AS std_transaction_amount
FROM per, snap WHERE customer_id IS NOT NULL
"""

CUSTOMER_MODAL_TIME_SQL = "WITH " + CLEAN_CTE + """,
times AS (SELECT DISTINCT customer_id, event_time FROM clean WHERE customer_id IS NOT NULL),
parts AS (
  SELECT customer_id, 'h' AS part, hour(event_time) AS v FROM times WHERE event_time IS NOT NULL
  UNION ALL SELECT customer_id, 'd', day(event_time) FROM times WHERE event_time IS NOT NULL
  UNION ALL SELECT customer_id, 'm', month(event_time) FROM times WHERE event_time IS NOT NULL
  UNION ALL SELECT customer_id, 'y', year(event_time) FROM times WHERE event_time IS NOT NULL
),
counted AS (
  SELECT customer_id, part, v, row_number() OVER (
    PARTITION BY customer_id, part ORDER BY count(*) DESC, v) AS rn
  FROM parts GROUP BY customer_id, part, v
),
best AS (SELECT * FROM counted WHERE rn = 1)
SELECT c.customer_id,
  CAST(coalesce(max(v) FILTER (WHERE part = 'h'), 0) AS INT) AS most_common_hour,
  CAST(coalesce(max(v) FILTER (WHERE part = 'd'), 0) AS INT) AS most_common_day,
  CAST(coalesce(max(v) FILTER (WHERE part = 'm'), 0) AS INT) AS most_common_month,
  CAST(coalesce(max(v) FILTER (WHERE part = 'y'), 0) AS INT) AS most_common_year
FROM (SELECT DISTINCT customer_id FROM times) c LEFT JOIN best b USING (customer_id)
GROUP BY c.customer_id
"""

CUSTOMER_FIRST_ROW_SQL = "WITH " + CLEAN_CTE + """
SELECT customer_id, * EXCLUDE (customer_id, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at, transaction_id) AS _rn
  FROM clean WHERE customer_id IS NOT NULL
) WHERE _rn = 1
"""

BEHAVIOUR_FEATURES_SQL = "WITH " + CLEAN_CTE + """,
per AS (
  SELECT customer_id, max(event_time) AS last_time, count(*) AS frequency,
    coalesce(sum(amount), 0) AS monetary, avg(amount) AS avg_transaction_amount,
    count(*) FILTER (WHERE product_category = 'financial_services') AS freq_financial_services,
    count(*) FILTER (WHERE product_category = 'airtime') AS freq_airtime,
    count(*) FILTER (WHERE hour(event_time) BETWEEN 0 AND 6) AS night,
    max(fraud_result) AS fraud
  FROM clean GROUP BY customer_id
),
snap AS (SELECT max(event_time) + INTERVAL 1 DAY AS snapshot FROM clean),
base AS (SELECT * FROM per WHERE customer_id IS NOT NULL),
mins AS (SELECT min(monetary) AS mm, min(avg_transaction_amount) AS ma FROM base)
SELECT customer_id,
  CAST(floor(epoch_us(snapshot - last_time) / 86400000000.0) AS BIGINT) AS recency,
  CAST(frequency AS BIGINT) AS frequency, monetary, avg_transaction_amount,
  CAST(freq_financial_services AS BIGINT) AS freq_financial_services,
  CAST(freq_airtime AS BIGINT) AS freq_airtime,
  night / frequency AS night_ratio,
  ln(monetary - mm + 2) AS log_monetary,
  ln(avg_transaction_amount - ma + 2) AS log_avg_transaction_amount,
  CAST(coalesce(fraud, 0) AS INT) AS fraud_result
FROM base, snap, mins
"""
