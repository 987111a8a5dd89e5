from datetime import date
from itertools import product

import numpy as np
import pytest

from patronage.operators.clusters import with_clusters
from patronage.operators.prepare import get_default_analysis_date, unreadable_dates
from patronage.operators.quantiles import QuantileEdgeError
from patronage.operators.rfm import (
    METRIC_COLUMNS,
    SCORE_COLUMNS,
    Quintiles,
    segment_customers,
    with_spend_tiebreak,
)
from patronage.operators.rules import skipped_rules
from patronage.plans import segments
from tests.builders import customer, frame, table
from tests.compare import assert_same_rows, get_physical_plan

METRIC_SCHEMA = "master_id string, recency int, frequency double, monetary double"
CLUSTER_SCHEMA = "recency int, frequency double, monetary double, segment string"

# Maps each recency score to its segments for frequency scores 1 to 5.
SEGMENT_GRID = {
    1: "hibernating hibernating at_Risk at_Risk cant_loose",
    2: "hibernating hibernating at_Risk at_Risk cant_loose",
    3: "about_to_sleep about_to_sleep need_attention loyal_customers loyal_customers",
    4: "promising potential_loyalists potential_loyalists loyal_customers loyal_customers",
    5: "new_customers potential_loyalists potential_loyalists champions champions",
}


def score_rows(spark, rows):
    metrics_df = frame(spark, METRIC_SCHEMA, rows)
    return Quintiles.of(metrics_df).checked().score(metrics_df)


def test_maps_all_25_rf_scores_to_segments(spark):
    rf_pairs = list(product(range(1, 6), repeat=2))
    rows = [
        (f"{r}{f}", 100 * (5 - r) + f, 10.0 * f + r, 1000.0 * r + f)
        for r, f in rf_pairs
    ]
    expected = [
        (f"{r}{f}", r, f, r, f"{r}{f}", SEGMENT_GRID[r].split()[f - 1])
        for r, f in rf_pairs
    ]
    result = score_rows(spark, rows).select(
        "master_id", *SCORE_COLUMNS, "rf_score", "segment"
    )
    assert_same_rows(result, expected)


def test_breaks_frequency_ties_by_id(spark):
    result = score_rows(
        spark, [(str(i), i, 3.0, float(i)) for i in reversed(range(10))]
    )
    expected = [(str(i), i // 2 + 1) for i in range(10)]
    assert_same_rows(result.select("master_id", "frequency_score"), expected)


def test_optionally_breaks_frequency_ties_by_descending_spend(spark):
    spend_by_id = {"e": 1e9, "d": 10.0, "c": 9.999, "b": -5.0, "a": None}
    rows = [
        customer(key, last=f"2021-0{month}-01", spend=(spend, 0.0))
        for month, (key, spend) in enumerate(spend_by_id.items(), start=1)
    ]
    customers_df = with_spend_tiebreak(table(spark, "customer_summary", rows))
    result = segment_customers(customers_df, date(2021, 6, 1), tiebreak="spend_order")
    assert_same_rows(
        result.select("frequency_score", "master_id"), enumerate(spend_by_id, start=1)
    )


@pytest.mark.parametrize("count", [0, 1, 10])
def test_raises_when_too_few_distinct_values_for_quintiles(spark, count):
    customers_df = table(
        spark, "customer_summary", [customer(str(i)) for i in range(count)]
    )
    with pytest.raises(QuantileEdgeError):
        segment_customers(customers_df, date(2021, 6, 1))


def test_scoring_avoids_shuffle_and_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(segments.rfm_segments(spark, small_dir))
    assert "Exchange" not in plan
    assert "interested_in_categories_12" not in plan


def test_default_analysis_date_is_based_on_latest_parsable_order_date(spark):
    rows = [
        customer("a", last="2021-05-30"),
        customer("b", None, None, last="2021-13-01"),
    ]
    customers_df = table(spark, "customer_summary", rows)
    assert get_default_analysis_date(customers_df) == date(2021, 6, 1)
    assert_same_rows(
        unreadable_dates(customers_df),
        [("first_order_date", 0), ("last_order_date", 1)],
    )


def test_skipped_rules_include_skip_reason(spark):
    invalid_rules = [
        (1, None, "1", "x"),
        (2, "s", None, "x"),
        (3, "s", "1", None),
        (4, "s", "[1", "x"),
    ]
    schema = "rule_id int, scheme string, code_pattern string, segment_label string"
    skipped_df = skipped_rules(
        frame(spark, schema, [*invalid_rules, (5, "s", "1", "x")])
    )
    reasons = ["no_scheme", "no_pattern", "no_label", "invalid_pattern"]
    assert_same_rows(
        skipped_df.select("rule_id", "skip_reason"), enumerate(reasons, start=1)
    )


def test_clusters_converge_with_lower_inertia_than_segments(spark, data_dir):
    pdf = segments.rfm_behaviour_clusters(spark, data_dir).toPandas()
    metrics_df = segments.rfm_metrics(spark, data_dir)
    eligible_df = metrics_df.where(" AND ".join(f"{m} >= 0" for m in METRIC_COLUMNS))
    assert_same_rows(
        pdf[["master_id", *METRIC_COLUMNS]].itertuples(index=False), eligible_df
    )
    log_metrics = np.log1p(pdf[list(METRIC_COLUMNS)])
    points = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(pdf.cluster_id).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == list(range(10))
    assert (nearest == pdf.cluster_id).mean() >= 0.98
    assert compute_inertia(pdf.cluster_id) <= compute_inertia(pdf.segment)


@pytest.mark.parametrize("different_points", [1, 3, 4])
def test_no_empty_clusters_given_enough_distinct_points(spark, different_points):
    duplicate_rows = [(0, 1.0, 0.1, "only")] * 500
    distinct_rows = [(days, 1.0, 0.1, "only") for days in range(different_points)]
    clustered_df = with_clusters(
        frame(spark, CLUSTER_SCHEMA, duplicate_rows + distinct_rows), clusters=4
    )
    assignments = clustered_df.select("recency", "cluster_id").distinct().collect()
    assert sorted(cluster for _, cluster in assignments) == list(
        range(different_points)
    )


def test_raises_when_clustering_does_not_converge(spark, data_dir, monkeypatch):
    monkeypatch.setattr("patronage.operators.clusters._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        segments.rfm_behaviour_clusters(spark, data_dir)
