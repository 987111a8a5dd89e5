"""Customer scorecard combining RFM segments and lifetime value."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from patronage.models.forecasts import Valuation, with_tiers
from patronage.operators.features import (
    FEATURES,
    nullify_ineligible_features,
    with_features,
)
from patronage.operators.outliers import Fences
from patronage.operators.rfm import segment_customers
from patronage.schema import CUSTOMER_ID
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize

_HORIZONS = ("exp_sales_3_month", "exp_sales_6_month")


def with_segments_and_features(customers: DataFrame, as_of: date) -> DataFrame:
    """Add the RFM segment and model features; ``frequency`` is the capped order count.

    Both steps only add columns to the same rows, so no join on the customer ID is needed.
    """
    segmented_df, fences = run_concurrently(
        customers.sparkSession,
        lambda: segment_customers(customers, as_of),
        lambda: Fences.of(customers),
    )
    return with_features(fences.cap(segmented_df), as_of)


def scorecard(
    customers: DataFrame,
    as_of: date,
    valuation: Valuation,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return uncapped RFM metrics and segments, with forecasts for model-eligible customers."""
    base_columns = (
        CUSTOMER_ID,
        *extra_columns,
        "recency",
        "total_order",
        "monetary",
        "segment",
    )
    features_df = nullify_ineligible_features(
        with_segments_and_features(customers, as_of)
    )
    clv_df = valuation.with_value(
        materialize(features_df.select(*base_columns, *FEATURES)), _HORIZONS
    )
    scorecard_df = with_tiers(clv_df).select(*base_columns, *_HORIZONS, "clv", "tier")
    return scorecard_df.withColumnRenamed("total_order", "frequency")
