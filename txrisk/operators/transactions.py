"""Transaction-level operators: current state, previews and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.timeparse import parse_event_time
from txrisk.operators.versions import latest_per_key


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Latest delivered version per ``transaction_id`` plus the parsed ``event_time``.

    Rows equal in (transaction_id, ingested_at) are identical copies, so the
    newest ``ingested_at`` identifies the current version.  Nothing else is
    cleaned: category text, amounts and nulls stay as delivered.
    """
    current = latest_per_key(raw, ["transaction_id"], [F.col("ingested_at").desc()])
    return current.withColumn("event_time", parse_event_time("transaction_start_time"))


def with_event_time(raw: DataFrame) -> DataFrame:
    """All stored rows (repeats included) with ``event_time`` parsed."""
    return raw.withColumn("event_time", parse_event_time("transaction_start_time"))


def arrival_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows in arrival order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k: every task keeps its own n
    smallest rows and only those reach the final merge.
    """
    first = raw.orderBy(F.col("ingested_at").asc(), F.col("transaction_id").asc()).limit(n)
    # The n rows are already in one place; number them in that order.
    order = Window.orderBy(F.col("ingested_at").asc(), F.col("transaction_id").asc())
    first = first.withColumn("place", F.row_number().over(order).cast("int"))
    return first.select("place", *[c for c in raw.columns])


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, how often and whether they changed.

    ``changed`` is true when two stored rows differ in any column other than
    ``ingested_at`` (nulls equal to each other).  Rows are reduced to the hash
    of their content first, so the aggregate carries fixed-width values only.
    """
    content_cols = [c for c in raw.columns if c not in ("ingested_at",)]
    # Hashes skip NULL inputs, so the null pattern is hashed alongside the
    # values: null equals null, and (NULL, v) differs from (v, NULL).  Two
    # independent hash functions make a false "unchanged" negligible.
    parts = [F.col(c) for c in content_cols] + [F.isnull(c) for c in content_cols]
    h1 = F.xxhash64(*parts)
    h2 = F.hash(*parts)
    return (
        raw.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_distinct("ingested_at").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            ((F.min(h1) != F.max(h1)) | (F.min(h2) != F.max(h2))).alias("changed"),
        )
        .filter(F.col("stored_rows") > 1)
    )
