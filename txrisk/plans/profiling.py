"""Profiling jobs on the raw transaction table, as stored (repeats included).

They re-aim the exploratory charts of a risk analysis as tables: shape and
fill, distinct values, summaries and quartiles, value counts, calendar
counts, histograms, kernel densities, correlations, box plots and IQR
outliers, plus the cleaning steps those suggest (capping, mode filling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import profile, transactions as tx_ops
from txrisk.operators.quantiles import long_values
from txrisk.plans.customers import clean_transactions
from txrisk.plans.sql_fragments import CLEAN_CTE, STORED_CTE
from txrisk.session import ensure_utc
from txrisk.sources import tables

AMOUNT_COLUMNS = ["amount", "value"]
CATEGORICAL_COLUMNS = ["product_category", "channel_id", "provider_id", "pricing_strategy", "fraud_result"]
IMPUTED_COLUMNS = ["product_category", "channel_id", "country_code"]
SEGMENT_COLUMNS = ["product_category", "channel_id", "provider_id", "pricing_strategy"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.transactions(spark, data_dir)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, position and non-null count of every column, with the row count."""
    return profile.schema_profile(_raw(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every column."""
    return profile.distinct_counts(_raw(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values of every column."""
    return profile.approx_distinct_counts(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column (NaN counts in double columns)."""
    return profile.null_counts(_raw(spark, data_dir))


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of amount and value."""
    return profile.describe(_raw(spark, data_dir), AMOUNT_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of amount and value (rank error below 0.1 % of n)."""
    values = long_values(_raw(spark, data_dir), AMOUNT_COLUMNS)
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    q = values.groupBy("column_name").agg(F.percentile_approx("x", probs, 10000).alias("_q"))
    return q.select("column_name", F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_q").alias("value"))).alias("_z")) \
        .select("column_name", F.col("_z.quantile").alias("quantile"), F.col("_z.value").alias("value"))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each categorical value and of the fraud flag."""
    return profile.value_counts(_raw(spark, data_dir), CATEGORICAL_COLUMNS)


def temporal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour, weekday and month of the parsed event time."""
    return profile.calendar_counts(tx_ops.with_event_time(_raw(spark, data_dir)))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bin counts of amount and value."""
    return profile.histogram(_raw(spark, data_dir), AMOUNT_COLUMNS, bins=50)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of amount and value at 200 points."""
    return profile.kernel_density(_raw(spark, data_dir), AMOUNT_COLUMNS, points=200, hist_bins=50)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among amount, value, event hour, weekday and month."""
    raw = tx_ops.with_event_time(_raw(spark, data_dir))
    t = F.col("event_time")
    vars_ = raw.select(F.col("amount"), F.col("value").cast("double").alias("value"),
                       F.hour(t).alias("hour"), F.weekday(t).alias("weekday"), F.month(t).alias("month"))
    return profile.correlation_matrix(vars_, ["amount", "value", "hour", "weekday", "month"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of amount and value."""
    return profile.box_stats(_raw(spark, data_dir), AMOUNT_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose amount or value lies strictly outside the IQR fences."""
    return profile.iqr_outliers(_raw(spark, data_dir), AMOUNT_COLUMNS, ["transaction_id", "ingested_at"])


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with amount and value clipped to their IQR fences."""
    return profile.iqr_cap(_raw(spark, data_dir), AMOUNT_COLUMNS)


def categorical_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with missing category, channel and country filled by the mode."""
    return profile.mode_impute(_raw(spark, data_dir), IMPUTED_COLUMNS)


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type, position, fill and distinct count beside its definition."""
    raw = _raw(spark, data_dir)
    shape = profile.schema_profile(raw).drop("row_count")
    distinct = profile.distinct_counts(raw)
    defs = tables.variable_definitions(spark, data_dir)
    return shape.join(distinct, "column_name").join(defs, "column_name", "left").select(
        "column_name", "data_type", F.col("position").cast("int").alias("position"), "non_null",
        "distinct_values", "definition")


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per segment value of the current transactions."""
    return profile.segment_rates(clean_transactions(spark, data_dir), SEGMENT_COLUMNS, "fraud_result")


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions stored more than once, how often and whether they changed."""
    return tx_ops.duplicate_report(_raw(spark, data_dir))


def transactions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored rows in arrival order."""
    return tx_ops.arrival_preview(_raw(spark, data_dir), 5)


_COLS = ["transaction_id", "batch_id", "account_id", "subscription_id", "customer_id", "currency_code",
         "country_code", "provider_id", "product_id", "product_category", "channel_id", "amount", "value",
         "transaction_start_time", "pricing_strategy", "fraud_result", "ingested_at"]
_TYPES = ["bigint", "bigint", "bigint", "bigint", "bigint", "string", "int", "string", "string", "string",
          "string", "double", "bigint", "string", "int", "int", "timestamp"]

SCHEMA_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i + 1} AS position, "
    f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM transactions"
    for i, (c, t) in enumerate(zip(_COLS, _TYPES))) + ")"

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM transactions"
    for c in _COLS)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "amount" else "") + ") AS BIGINT) AS nulls FROM transactions"
    for c in _COLS)

DESCRIBE_AMOUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
      min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
      quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (SELECT CAST({c} AS DOUBLE) AS x FROM transactions WHERE {c} IS NOT NULL)""" for c in AMOUNT_COLUMNS)

CATEGORY_VALUE_COUNTS_SQL = """
WITH s AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM transactions WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_COLUMNS) + """),
c AS (SELECT column_name, value, count(*) AS count FROM s GROUP BY ALL)
SELECT column_name, value, CAST(count AS BIGINT) AS count,
  count / sum(count) OVER (PARTITION BY column_name) AS share,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS INT) AS rank
FROM c
"""

TEMPORAL_DISTRIBUTION_SQL = "WITH " + STORED_CTE + """,
p AS (
  SELECT 'hour' AS part, hour(event_time) AS bucket FROM stored WHERE event_time IS NOT NULL
  UNION ALL SELECT 'weekday', isodow(event_time) - 1 FROM stored WHERE event_time IS NOT NULL
  UNION ALL SELECT 'month', month(event_time) FROM stored WHERE event_time IS NOT NULL)
SELECT part, CAST(bucket AS INT) AS bucket, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = "WITH " + STORED_CTE + """,
v AS (SELECT amount, CAST(value AS DOUBLE) AS value, hour(event_time) AS hour,
        isodow(event_time) - 1 AS weekday, month(event_time) AS month FROM stored),
names AS (SELECT unnest(['amount', 'value', 'hour', 'weekday', 'month']) AS n),
pairs AS (SELECT a.n AS x, b.n AS y FROM names a, names b),
stacked AS (
  SELECT x, y,
    CASE x WHEN 'amount' THEN amount WHEN 'value' THEN value WHEN 'hour' THEN hour
           WHEN 'weekday' THEN weekday ELSE month END AS xv,
    CASE y WHEN 'amount' THEN amount WHEN 'value' THEN value WHEN 'hour' THEN hour
           WHEN 'weekday' THEN weekday ELSE month END AS yv
  FROM pairs, v)
SELECT x, y, CASE WHEN regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
  THEN regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END AS corr
FROM stacked GROUP BY x, y
"""

_FENCES_CTE = """
vals AS (
  SELECT 'amount' AS column_name, amount AS x FROM transactions WHERE amount IS NOT NULL
  UNION ALL SELECT 'value', CAST(value AS DOUBLE) FROM transactions WHERE value IS NOT NULL),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM vals GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

BOX_STATS_SQL = "WITH " + _FENCES_CTE + """
SELECT f.column_name, q1, q3, iqr, lower_fence, upper_fence,
  min(x) FILTER (WHERE x >= lower_fence) AS whisker_low,
  max(x) FILTER (WHERE x <= upper_fence) AS whisker_high,
  CAST(count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS BIGINT) AS outliers
FROM f JOIN vals USING (column_name) GROUP BY ALL
"""

IQR_OUTLIERS_SQL = "WITH " + _FENCES_CTE + """,
stacked AS (
  SELECT transaction_id, ingested_at, 'amount' AS column_name, amount AS outlier_value FROM transactions
  UNION ALL SELECT transaction_id, ingested_at, 'value', CAST(value AS DOUBLE) FROM transactions)
SELECT transaction_id, ingested_at, column_name, outlier_value, lower_fence, upper_fence
FROM stacked JOIN f USING (column_name)
WHERE outlier_value < lower_fence OR outlier_value > upper_fence
"""

IQR_CAP_SQL = "WITH " + _FENCES_CTE + """
SELECT t.* REPLACE (
  CASE WHEN amount < a.lower_fence THEN a.lower_fence WHEN amount > a.upper_fence THEN a.upper_fence
       ELSE amount END AS amount,
  CASE WHEN CAST(value AS DOUBLE) < v.lower_fence THEN v.lower_fence
       WHEN CAST(value AS DOUBLE) > v.upper_fence THEN v.upper_fence ELSE CAST(value AS DOUBLE) END AS value)
FROM transactions t, (SELECT * FROM f WHERE column_name = 'amount') a, (SELECT * FROM f WHERE column_name = 'value') v
"""

CATEGORICAL_IMPUTE_SQL = """
WITH m AS (
  SELECT
    (SELECT product_category FROM transactions WHERE product_category IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, product_category COLLATE "C" LIMIT 1) AS pc,
    (SELECT channel_id FROM transactions WHERE channel_id IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, channel_id COLLATE "C" LIMIT 1) AS ch,
    (SELECT country_code FROM transactions WHERE country_code IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, country_code LIMIT 1) AS cc)
SELECT t.* REPLACE (coalesce(product_category, m.pc) AS product_category,
  coalesce(channel_id, m.ch) AS channel_id, coalesce(country_code, m.cc) AS country_code)
FROM transactions t, m
"""

COLUMN_DICTIONARY_SQL = """
WITH p AS (""" + SCHEMA_PROFILE_SQL + """), d AS (""" + DISTINCT_COUNTS_SQL + """)
SELECT p.column_name, p.data_type, CAST(p.position AS INT) AS position, p.non_null, d.distinct_values,
  v.definition
FROM p JOIN d USING (column_name) LEFT JOIN variable_definitions v USING (column_name)
"""

FRAUD_RATE_BY_SEGMENT_SQL = "WITH " + CLEAN_CTE + """,
s AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, fraud_result FROM clean"
    for c in SEGMENT_COLUMNS) + """)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(*) FILTER (WHERE fraud_result = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE fraud_result = 1) / count(*) AS fraud_rate
FROM s GROUP BY ALL
"""

DUPLICATE_TRANSACTIONS_REPORT_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS stored_rows,
  CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  count(DISTINCT (batch_id, account_id, subscription_id, customer_id, currency_code, country_code,
    provider_id, product_id, product_category, channel_id, amount, value, transaction_start_time,
    pricing_strategy, fraud_result)) > 1 AS changed
FROM transactions GROUP BY transaction_id HAVING count(*) > 1
"""

TRANSACTIONS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, transaction_id) AS INT) AS place, *
FROM transactions ORDER BY ingested_at, transaction_id LIMIT 5
"""

AMOUNT_HISTOGRAM_SQL = """
WITH v AS (
  SELECT 'amount' AS column_name, amount AS x FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'value', CAST(value AS DOUBLE) FROM transactions WHERE value IS NOT NULL),
s AS (
  SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY ALL),
w AS (SELECT column_name, lo, (hi - lo) / 50 AS w FROM s),
b AS (
  SELECT v.column_name, 1 + len(list_filter(range(1, 50), lambda i: w.lo + i * w.w <= v.x)) AS bin
  FROM v JOIN w USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, w, unnest(range(1, 51)) AS bin FROM w)
SELECT g.column_name, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (column_name, bin)
"""
