"""Headed CSV sink and source.

Files carry a header line of column names and no index column; a NULL is an
empty field and text that needs it is double-quoted with "" for a quote.
Reading uses an explicit schema, so values come back with their types and
doubles round-trip at full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[T ].+)?$"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files, replacing whatever the folder held."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    null_tokens: tuple[str, ...] = ("", "NA"), multi_line: bool = False) -> DataFrame:
    """Read headed CSV files, understanding doubled quotes and missing-value tokens.

    With a schema the columns are typed directly.  Without one, every column
    is read as text, the ``null_tokens`` become NULL, and each column takes
    the first type (bigint, double, timestamp, else string) that all its remaining
    values have: one aggregation over the data decides, rather than
    sampling or a single-token ``nullValue``.  A column without values is text.
    ``multi_line`` allows line breaks in quoted fields.
    """
    if schema is not None:
        return read_csv(spark, path, schema)
    raw = spark.read.options(header="true", quote='"', escape='"', inferSchema="false", multiLine=multi_line).csv(path)
    col = lambda name: F.col(f"`{name}`")
    cleaned = raw.select(*[F.when(col(c).isin(*null_tokens), F.lit(None)).otherwise(col(c)).alias(c)
                           for c in raw.columns])
    kinds = {"bigint": WHOLE_NUMBER, "double": NUMBER, "timestamp": TIMESTAMP}
    unlike = lambda c, kind, form: F.count_if(col(c).isNotNull() & (~col(c).rlike(form) | col(c).try_cast(kind).isNull()))
    checks = cleaned.agg(*[F.struct(F.count(col(c)), *[unlike(c, *k) for k in kinds.items()]) for c in cleaned.columns]).first()
    typed = []
    for c, (values, *wrong) in zip(cleaned.columns, checks):
        kind = next((k for k, n in zip(kinds, wrong) if n == 0), "string") if values else "string"
        typed.append(col(c).cast(kind).alias(c))
    return cleaned.select(*typed)
