"""Preparing new customers with what was fitted on the existing ones.

Category codes, medians and scales are fitted once, saved together as one
``pyspark.ml`` pipeline and loaded again to transform customers that come later.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize, publish
from txrisk.operators.preprocess import MedianImputer, PopulationScaler, StringCoder
from txrisk.plans import landing
from txrisk.plans.customers import clean_transactions
from txrisk.plans.labels import CODE_COLUMNS, CODED_COLUMNS, MATRIX_COLUMNS, uncoded_customers
from txrisk.session import work_path


def fit_preparation(customers: DataFrame) -> PipelineModel:
    """Codes, medians and scales of customers with nine numbers and their categories as text.

    A column that never varies keeps its unit, so that other values stay visible.
    """
    fitted = Pipeline(stages=[
        StringCoder(inputCols=CODED_COLUMNS, outputCols=CODE_COLUMNS),
        MedianImputer(inputCols=MATRIX_COLUMNS, outputCols=MATRIX_COLUMNS),
        PopulationScaler(inputCols=MATRIX_COLUMNS, outputCols=MATRIX_COLUMNS)]).fit(customers)
    scaler = fitted.stages[-1]
    scaler.set(scaler.scales, [s or 1.0 for s in scaler.getOrDefault(scaler.scales)])
    return fitted


def prepare(model: PipelineModel, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers in the fitted scales, and what is wrong with those left out.

    A customer with a category text that the fit never saw is left out; the second
    table names customer_id, column_name and text.
    """
    unseen = materialize(model.stages[0].unseen_values(customers, "customer_id"))
    known = customers.join(unseen.select("customer_id").distinct(), "customer_id", "left_anti")
    return model.transform(known).select("customer_id", *MATRIX_COLUMNS), unseen


def transform_landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers of newly landed exports, ready for a model fitted on the existing transactions.

    Customers with unknown categories go to a quarantine table.
    """
    path = work_path(spark, data_dir, "models", f"customer_preparation-{uuid.uuid4().hex}")
    fit_preparation(materialize(uncoded_customers(clean_transactions(spark, data_dir)))).write().save(path)
    landed = landing.upsert_landing_transactions(spark, data_dir).where("source = 'landing'").withColumn(
        "ingested_at", F.col("version_at"))
    prepared, unseen = prepare(PipelineModel.load(path), materialize(uncoded_customers(landed)))
    publish(unseen, work_path(spark, data_dir, "tables", "landed_customer_quarantine"))
    return prepared
