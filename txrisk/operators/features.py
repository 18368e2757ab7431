"""Customer-level features from clean transactions.

Every function here groups transactions by a customer key; the names of the
key, amount and time columns are arguments.  Grouping uses
hash aggregation with a partial (map-side) step, so a customer holding a
large share of all rows is folded to one row per map task before the
exchange and never lands whole in one task.  Whole-table scalars (the
snapshot time, minima over customers) are computed from the per-customer
result, written once to the checkpoint folder, as scalar subqueries: never
by re-scanning transactions or by collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.timeparse import whole_days_between
from txrisk.operators.materialize import materialize

RFM_COLUMNS = ["recency", "frequency", "monetary", "avg_transaction_amount", "std_transaction_amount"]
MODAL_COLUMNS = ["most_common_hour", "most_common_day", "most_common_month", "most_common_year"]
# The nine behaviour numbers a scoring request carries, in request order.
SCORING_FEATURES = RFM_COLUMNS + MODAL_COLUMNS


def finite_or_null(col: Column | str) -> Column:
    """NaN counts as missing in amounts (like NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def shifted_log(x: Column, minimum: Column) -> Column:
    """``ln(x - minimum + 2)``: a log that is defined for negative amounts."""
    return F.log1p(x - minimum + F.lit(1.0))


def customer_rfm(clean: DataFrame, key: str = "customer_id", amount: str = "amount",
                 time: str = "event_time") -> DataFrame:
    """Recency, frequency, monetary value and amount mean and spread per customer.

    * snapshot: latest event_time over all clean rows (null customers
      included) plus one day;
    * recency: whole elapsed days from the customer's latest event_time to
      the snapshot (>= 1), NULL without any event_time;
    * frequency: rows with a non-null event_time;
    * monetary / mean / sample deviation of non-null amounts, 0 when undefined.
    """
    value = finite_or_null(amount)
    per_customer = clean.groupBy(key).agg(
        F.max(time).alias("_last_time"),
        F.count(time).alias("frequency"),
        F.sum(value).alias("_sum"),
        F.avg(value).alias("_avg"),
        F.stddev_samp(value).alias("_std"),
    )
    # Written once; the snapshot is a scalar subquery over these customer rows
    # (the NULL-key group keeps rows without a customer in the snapshot).
    per_customer = materialize(per_customer)
    snapshot = per_customer.select(
        (F.max("_last_time") + F.expr("INTERVAL 1 DAY")).alias("snapshot")).scalar()
    return per_customer.filter(F.col(key).isNotNull()).select(
        key,
        whole_days_between(F.col("_last_time"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_transaction_amount"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_transaction_amount"),
    )


def customer_modal_time(clean: DataFrame, key: str = "customer_id", time: str = "event_time") -> DataFrame:
    """Most common hour, day of month, month and year of each customer's
    distinct event times; ties go to the smallest value; 0 when none.

    The distinct step shuffles on (customer, time), so a busy customer is
    spread over many tasks; ``mode`` then aggregates partially per task.
    """
    # NULL event times stay in the distinct set so every customer keeps a
    # group; ``mode`` ignores them, and a customer with none gets 0.
    times = (
        clean.select(key, time)
        .filter(F.col(key).isNotNull())
        .distinct()
    )
    modes = times.groupBy(key).agg(
        F.mode(F.hour(time), deterministic=True).alias("most_common_hour"),
        F.mode(F.dayofmonth(time), deterministic=True).alias("most_common_day"),
        F.mode(F.month(time), deterministic=True).alias("most_common_month"),
        F.mode(F.year(time), deterministic=True).alias("most_common_year"),
    )
    return modes.select(
        key, *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in MODAL_COLUMNS]
    )


def customer_first_row(clean: DataFrame, order: Sequence[str] = ("ingested_at", "transaction_id"),
                       key: str = "customer_id") -> DataFrame:
    """Each customer's first row under ``order``, kept whole (nulls stay null).

    ``min_by`` over a struct of the row keeps the row intact; it aggregates
    partially per task, so a busy customer costs one row per task.
    """
    cols = [c for c in clean.columns if c != key]
    first = (
        clean.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    )
    return first.select(key, *[F.col("_row")[c].alias(c) for c in cols])


def behaviour_features(clean: DataFrame, categories: Sequence[tuple[str, str]] = (
        ("financial_services", "freq_financial_services"), ("airtime", "freq_airtime")),
                       key: str = "customer_id", amount: str = "amount", time: str = "event_time") -> DataFrame:
    """Customer behaviour table: one fused aggregate per customer.

    recency as in ``customer_rfm``; frequency counts every row; counts per
    chosen category (exact text); night ratio (hours 0-6 inclusive, UTC);
    log spend shifted by the minimum over customers; any-fraud flag.
    """
    value = finite_or_null(amount)
    hour = F.hour(time)
    per_customer = clean.groupBy(key).agg(
        F.max(time).alias("_last_time"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(value).alias("_sum"),
        F.avg(value).alias("avg_transaction_amount"),
        *[F.count_if(F.col("product_category") == F.lit(v)).alias(name) for v, name in categories],
        F.count_if(hour.between(0, 6)).alias("_night"),
        F.max(F.col("fraud_result")).alias("_fraud"),
    )
    per_customer = materialize(per_customer)
    snapshot = per_customer.select(
        (F.max("_last_time") + F.expr("INTERVAL 1 DAY")).alias("snapshot")).scalar()
    base = per_customer.filter(F.col(key).isNotNull()).select(
        key,
        whole_days_between(F.col("_last_time"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("monetary"),
        "avg_transaction_amount",
        *[F.col(name).cast("bigint").alias(name) for _, name in categories],
        F.try_divide(F.col("_night").cast("double"), F.col("frequency")).alias("night_ratio"),
        F.coalesce(F.col("_fraud"), F.lit(0)).cast("int").alias("fraud_result"),
    )
    # Both minima in one scalar subquery over the customer rows.
    minima = base.select(F.struct(
        F.min("monetary").alias("monetary"),
        F.min("avg_transaction_amount").alias("avg"))).scalar()
    out = base.withColumn("log_monetary", shifted_log(F.col("monetary"), minima["monetary"]))
    out = out.withColumn("log_avg_transaction_amount",
                         shifted_log(F.col("avg_transaction_amount"), minima["avg"]))
    cat_names = [name for _, name in categories]
    return out.select(
        key, "recency", "frequency", "monetary", "avg_transaction_amount", *cat_names,
        F.coalesce(F.col("night_ratio"), F.lit(0.0)).alias("night_ratio"),
        "log_monetary", "log_avg_transaction_amount", "fraud_result",
    )
