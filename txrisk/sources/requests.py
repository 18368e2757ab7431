"""JSON scoring requests: validation against the nine-number request schema.

A body is valid when it is a JSON object holding all nine keys (matched
case-sensitively), each a finite JSON number.  ``from_json`` with an explicit
schema of nine doubles does the parsing on the JVM: a missing key, a JSON
string, ``null`` or a body that is not a JSON object parse to NULL, and a
bare ``NaN`` or an out-of-range number parse to a non-finite double, which
the check then rejects.  Other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators.versions import latest_per_key

# Request keys in request order, and the feature column each one feeds.
REQUEST_KEYS = ["Recency", "Frequency", "Monetary", "AvgTransactionAmount", "StdTransactionAmount",
                "MostCommonHour", "MostCommonDay", "MostCommonMonth", "MostCommonYear"]
FEATURE_NAMES = ["recency", "frequency", "monetary", "avg_transaction_amount", "std_transaction_amount",
                 "most_common_hour", "most_common_day", "most_common_month", "most_common_year"]

BODY_SCHEMA = T.StructType([T.StructField(k, T.DoubleType()) for k in REQUEST_KEYS])


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def first_received(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received row (retries and
    re-deliveries dropped)."""
    return latest_per_key(requests, ["request_id"], [F.col("received_at").asc()])


def _is_one_object(body: Column) -> Column:
    """Whether a text is exactly one JSON object.

    The parser stops after the first value, so the body is read as the only element
    of a list and as a member with another one after it.  Text behind the object
    spoils at least one of the two.
    """
    options = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<any: string>>", options)
    member = F.from_json(F.concat(F.lit('{"body": '), body, F.lit(', "end": 1}')), "end int", options)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (member["end"] == 1), F.lit(False))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Adds the nine features (as doubles) and ``reason``: NULL when valid,
    else 'null_body', 'malformed_json' or 'invalid_field:<Key>' (first bad key)."""
    parsed = requests.withColumn("_j", F.from_json("body", BODY_SCHEMA, {"allowSingleQuotes": "false"}))
    first_bad = F.lit(None).cast("string")
    for k in reversed(REQUEST_KEYS):
        first_bad = F.when(~_finite(F.col("_j")[k]), F.lit(f"invalid_field:{k}")).otherwise(first_bad)
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(~_is_one_object(F.col("body")), "malformed_json")
        .otherwise(first_bad)
    )
    out = parsed.withColumn("reason", reason)
    for k, name in zip(REQUEST_KEYS, FEATURE_NAMES):
        out = out.withColumn(name, F.col("_j")[k])
    return out.drop("_j")


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Conforming requests with their nine numbers."""
    return parsed.filter(F.col("reason").isNull()).select(
        "request_id", "received_at", "customer_id", *FEATURE_NAMES)


def invalid_requests(parsed: DataFrame) -> DataFrame:
    """Non-conforming requests with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "customer_id", "reason")
