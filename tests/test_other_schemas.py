"""Tests for operators on tables whose column names or types differ from the customer summary schema."""

import pytest
from pyspark.sql import functions as F

from patronage.models.scorecard import scorecard
from patronage.operators.prepare import prepare_customer_summary, unreadable_dates
from patronage.operators.profile import describe_numeric_columns, profile_columns
from patronage.plans import inputs, value_sql
from patronage.schema import CHANNEL, ORDER_DATE_COLUMNS
from tests.builders import frame
from tests.compare import assert_matches_sql, assert_same_rows


def test_string_only_table_has_profile_but_no_numeric_statistics(spark):
    strings_df = frame(spark, "note string", [("a",), (None,)])
    assert_same_rows(
        profile_columns(strings_df), [("note", 1, "string", 2, 1, 1, True, *[None] * 7)]
    )
    assert unreadable_dates(strings_df).isEmpty()
    with pytest.raises(ValueError, match="no numeric column"):
        describe_numeric_columns(strings_df)


def test_describe_supports_special_column_names_and_mixed_numeric_types(spark):
    numeric_df = spark.range(3).selectExpr(
        "int(id) AS `a.b c`", "decimal(id) AS `it's`"
    )
    statistics = (3, 1.0, 1.0, 0.0, 0.5, 1.0, 1.5, 2.0)
    assert_same_rows(
        describe_numeric_columns(numeric_df),
        [("a.b c", *statistics), ("it's", *statistics)],
    )


def test_scorecard_supports_timestamp_order_dates(spark, small_dir):
    timestamp_casts = {
        column: F.col(column).cast("timestamp_ntz") for column in ORDER_DATE_COLUMNS
    }
    customers = prepare_customer_summary(
        inputs.customers(spark, small_dir)
    ).withColumns(timestamp_casts)
    scorecard_df = scorecard(
        customers, inputs.ANALYSIS_DATE, inputs.DEFAULT_VALUATION, [CHANNEL]
    )
    assert_matches_sql(
        scorecard_df.drop("exp_sales_3_month"), value_sql.CUSTOMER_SCORECARD, small_dir
    )


def test_describe_supports_fractional_percentiles(spark):
    summary = describe_numeric_columns(
        spark.range(1001), percentiles=[0.5, 5, 99.9, 100]
    ).first()
    assert (summary.p00_5, summary.p05, summary.p99_9, summary.p100) == (
        5,
        50,
        999,
        1000,
    )
