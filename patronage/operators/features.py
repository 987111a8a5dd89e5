"""The four input features of the purchase and spend models, computed per repeat buyer.

Two terms are defined differently than in RFM segmentation: recency is the number of weeks from the
first order to the last, and monetary value is the mean spend per order. ``frequency`` counts all
orders after outlier capping, including the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import DateOrColumnName, weeks_between
from patronage.operators.outliers import Fences
from patronage.operators.prepare import with_parsed_dates
from patronage.operators.shaping import filter_without_pushdown
from patronage.schema import (
    CUSTOMER_ID,
    FIRST_ORDER_DATE,
    LAST_ORDER_DATE,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
)

FEATURES = ("recency_cltv_weekly", "t_weekly", "frequency", "monetary_cltv_avg")

_UNFIT_REASON_SQL = """
    CASE WHEN (frequency > 1) IS NOT TRUE THEN 'no_repeat_buyer'
         WHEN frequency != rint(frequency) THEN 'fractional_orders'
         WHEN (monetary_cltv_avg > 0) IS NOT TRUE THEN 'no_spend'
         WHEN recency_cltv_weekly IS NULL OR t_weekly IS NULL THEN 'missing_date'
         WHEN recency_cltv_weekly < 0 THEN 'dates_reversed'
         WHEN recency_cltv_weekly > t_weekly THEN 'after_analysis_date' END"""


def build_model_features(customers: DataFrame, as_of: DateOrColumnName) -> DataFrame:
    """Build features for eligible repeat buyers, capping outliers at fences from ``customers``."""
    return filter_eligible_customers(
        with_features(Fences.of(customers).cap(customers), as_of)
    )


def with_features(capped_df: DataFrame, as_of: DateOrColumnName) -> DataFrame:
    """Add ``customer_id``, the model features, and an ``unfit_reason`` for ineligible customers."""
    total_orders = f"{ONLINE_ORDERS} + {OFFLINE_ORDERS}"
    features_df = with_parsed_dates(capped_df).withColumns(
        {
            "customer_id": F.expr(CUSTOMER_ID),
            "recency_cltv_weekly": weeks_between(FIRST_ORDER_DATE, LAST_ORDER_DATE),
            "t_weekly": weeks_between(FIRST_ORDER_DATE, as_of),
            "frequency": F.expr(total_orders),
            "monetary_cltv_avg": F.expr(
                f"try_divide({ONLINE_SPEND} + {OFFLINE_SPEND}, {total_orders})"
            ),
        }
    )
    return features_df.withColumn("unfit_reason", F.expr(_UNFIT_REASON_SQL))


def filter_eligible_customers(features_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(features_df, "unfit_reason IS NULL").drop(
        "unfit_reason"
    )


def get_ineligible_repeat_buyers(features_df: DataFrame) -> DataFrame:
    """Return the repeat buyers excluded from the models by invalid data, with the reason."""
    ineligible_df = filter_without_pushdown(
        features_df, "unfit_reason != 'no_repeat_buyer'"
    )
    return ineligible_df.select("customer_id", *FEATURES, "unfit_reason")


def nullify_ineligible_features(features_df: DataFrame) -> DataFrame:
    """Keep all rows but null the features of ineligible customers, so their forecasts are null."""
    return features_df.withColumns(
        {
            name: F.expr(f"CASE WHEN unfit_reason IS NULL THEN {name} END")
            for name in FEATURES
        }
    )
