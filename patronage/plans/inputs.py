"""Dates, model parameters and input tables shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.models.forecasts import Valuation
from patronage.models.purchases import PurchaseModel
from patronage.models.spend import SpendModel
from patronage.operators.changes import apply_updates
from patronage.operators.features import FEATURES, build_model_features
from patronage.operators.rfm import segment_customers
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_table

ANALYSIS_DATE = date(2021, 6, 1)
# First day of the order log, and exclusive end date of the customer snapshot.
LOG_START = date(2019, 6, 1)
SNAPSHOT_END = date(2021, 5, 31)
# Analysis dates after the end of the change feed and the order log, respectively.
POST_UPDATES_DATE = date(2021, 9, 2)
POST_ORDERS_DATE = date(2021, 12, 1)

# Default model parameters for queries that score customers without fitting a model.
DEFAULT_VALUATION = Valuation(
    PurchaseModel(r=0.66, alpha=0.91, a=2.13, b=6.90),
    SpendModel(p=6.25, q=3.74, v=15.44),
)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_summary")


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def load_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_updates")


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def updated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        apply_updates(customers(spark, data_dir), load_summary_updates(spark, data_dir))
    )


def load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_customers(customers(spark, data_dir), ANALYSIS_DATE)


def load_segmented_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_customers(updated_customers(spark, data_dir), POST_UPDATES_DATE)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_features(customers(spark, data_dir), ANALYSIS_DATE)


def load_materialized_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize ``features`` for queries that read them three or more times."""
    return materialize(
        features(spark, data_dir).select("customer_id", *FEATURES, *extra_columns)
    )
