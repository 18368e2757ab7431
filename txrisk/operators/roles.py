"""Column roles read from a schema.

Categorical columns are the text columns other than the key and the date
column; numeric columns are the integer and floating ones other than the
key.  Jobs take roles from the schema instead of hard-coding names, so a
table with more or fewer attributes needs no code change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def categorical_columns(schema: T.StructType, key: str, date_col: str, exclude: Sequence[str] = ()) -> list[str]:
    """Text columns other than the key, the date column and ``exclude``, in schema order."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in (key, date_col, *exclude)]


def numeric_columns(schema: T.StructType, key: str, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns other than the key and ``exclude``, in schema order."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in (key, *exclude)]
