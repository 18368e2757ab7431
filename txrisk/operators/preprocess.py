"""Fitted column transforms: exact median imputation, string codes and
population standardization.

Each fit is one aggregation; only the fitted numbers (one per column) come
back to the driver.  The estimators are ``pyspark.ml`` stages, so they chain
in a ``Pipeline`` with MLlib stages and are saved and reloaded with the
model (the fitted numbers are stored as parameters).  ``transform`` is a
plain projection: no shuffle, no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.materialize import broadcast_if_small, materialize
from txrisk.operators.quantiles import exact_quantiles, long_values


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column's non-null values (NULL if none)."""
    q = exact_quantiles(long_values(df, columns), [0.5]).collect()
    found = {r["column_name"]: r["value"] for r in q}
    return {c: found.get(c) for c in columns}


def population_moments(df: DataFrame, columns: Sequence[str]) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of each column."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(columns))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(columns))]
    return means, stds


class _Fitted(Params):
    values = Param(Params._dummy(), "values", "fitted number per input column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scale per input column", TypeConverters.toListFloat)


class MedianImputerModel(Model, HasInputCols, HasOutputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL (and NaN) with the fitted median of each column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, out, med in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.values)):
            x = F.col(c).cast("double")
            cols[out] = F.when(x.isNull() | F.isnan(x), F.lit(med)).otherwise(x)
        return df.withColumns(cols)


class MedianImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the exact (interpolated) median of each column on the given rows.

    A column without any value has no median and raises an error, unless there
    are no rows at all; the medians of no rows are 0.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        medians = exact_medians(df, self.getInputCols())
        missing = [c for c, v in medians.items() if v is None]
        if missing and not df.isEmpty():
            raise ValueError(f"cannot impute columns without any value: {missing}")
        return MedianImputerModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
                                  values=[medians[c] or 0.0 for c in self.getInputCols()])


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population sd, and 0 where the fitted sd is 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, out, m, s in zip(self.getInputCols(), self.getOutputCols(),
                                self.getOrDefault(self.values), self.getOrDefault(self.scales)):
            x = F.col(c).cast("double")
            cols[out] = F.lit(0.0) if s == 0 else (x - F.lit(m)) / F.lit(s)
        return df.withColumns(cols)


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population standard deviation of each column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        means, stds = population_moments(df, self.getInputCols())
        return PopulationScalerModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
                                     values=means, scales=stds)


def string_codes(df: DataFrame, key: str, columns: Sequence[str], missing_text: str = "nan") -> DataFrame:
    """Replaces each string column by the 0-based rank of its text among the
    distinct texts of that column (code-point order); NULL becomes
    ``missing_text`` before coding.  Returns ``key`` and ``<column>_code``.

    The code table is built from distinct values per column (a grouped,
    partially aggregated job) and joined back on (column, text), by broadcast
    while it is small, since one text may belong to most rows.
    """
    texts = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.coalesce(F.col(c).cast("string"), F.lit(missing_text)).alias("_txt"))
        for c in columns])).alias("_v")).select(key, "_v.*")
    distinct = texts.select("_col", "_txt").distinct()
    codes = distinct.withColumn("_code", F.row_number().over(Window.partitionBy("_col").orderBy("_txt")) - 1)
    coded = texts.join(broadcast_if_small(materialize(codes)), ["_col", "_txt"])
    return coded.groupBy(key).pivot("_col", list(columns)).agg(F.first("_code")) \
        .select(key, *[F.col(c).cast("double").alias(f"{c}_code") for c in columns])


class _Codes(Params):
    vocabularies = Param(Params._dummy(), "vocabularies", "sorted distinct texts per input column",
                         TypeConverters.identity)
    missingText = Param(Params._dummy(), "missingText", "text standing for NULL", TypeConverters.toString)


class StringCoderModel(Model, HasInputCols, HasOutputCols, _Codes, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each text by its code (0-based rank in the fitted vocabulary);
    a text the fit never saw raises an error instead of getting a code."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, vocabularies=None, missingText="nan"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        missing = self.getOrDefault(self.missingText)
        for c, out, vocab in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.vocabularies)):
            lookup = F.create_map(*[x for i, t in enumerate(vocab) for x in (F.lit(t), F.lit(float(i)))])
            text = F.coalesce(F.col(c).cast("string"), F.lit(missing))
            code = F.try_element_at(lookup, text)
            cols[out] = F.when(code.isNull(), F.raise_error(F.concat(
                F.lit(f"unseen value in {c}: "), text))).otherwise(code).cast("double")
        return df.withColumns(cols)


    def unseen_values(self, df: DataFrame, key: str) -> DataFrame:
        """``key``, ``column_name`` and ``text`` of every text that the fit never saw."""
        missing = self.getOrDefault(self.missingText)
        texts = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("text"),
            F.array(*[F.lit(t) for t in known]).cast("array<string>").alias("known"))
            for c, known in zip(self.getInputCols(), self.getOrDefault(self.vocabularies))])
        unseen = F.filter(texts, lambda t: ~F.array_contains(t["known"], t["text"]))
        return df.select(key, F.explode(unseen).alias("_t")).select(key, "_t.column_name", "_t.text")


class StringCoder(Estimator, HasInputCols, HasOutputCols, _Codes, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the sorted (code-point order) distinct texts of each column, NULL
    read as ``missingText``.  Vocabularies are one aggregation of distinct
    values, so they suit categorical columns, not identifiers."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, missingText="nan"):
        super().__init__()
        self._setDefault(missingText="nan")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StringCoderModel:
        missing = self.getOrDefault(self.missingText)
        row = df.agg(*[F.array_sort(F.collect_set(F.coalesce(F.col(c).cast("string"), F.lit(missing)))).alias(c)
                       for c in self.getInputCols()]).first()
        return StringCoderModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
                                vocabularies=[list(row[c]) for c in self.getInputCols()], missingText=missing)
