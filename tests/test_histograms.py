import numpy as np
import pytest

from patronage.operators.histograms import auto_histogram, box_plot_summary, histogram
from tests.builders import values
from tests.compare import assert_same_rows


def compute_numpy_bins(numbers, bins):
    counts, edges = np.histogram(numbers, bins)
    return zip(
        range(1, len(edges)), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()
    )


@pytest.mark.parametrize(
    "numbers",
    [np.arange(11.0), np.arange(31) / 10 + 0.1, np.full(3, 2.0)],
    ids=["maximum in last bin", "values on edges", "constant"],
)
def test_ten_bin_histogram_matches_numpy(spark, numbers):
    df = values(spark, [*numbers, None, np.nan, np.inf])
    assert_same_rows(histogram(df, "v"), compute_numpy_bins(numbers, 10))


@pytest.mark.parametrize(
    "numbers",
    [
        np.random.default_rng(1).normal(size=300),
        np.append(np.ones(200), 1e6),
        np.full(3, 2.0),
    ],
    ids=["bell", "far outlier", "constant"],
)
def test_auto_histogram_matches_numpy(spark, numbers):
    assert_same_rows(
        auto_histogram(values(spark, numbers), "v"), compute_numpy_bins(numbers, "auto")
    )


def test_counts_all_values_when_bin_width_is_below_float_precision(spark):
    for low, high in ((0.3, np.nextafter(0.3, 1)), (1e18, 1e18)):
        bins = histogram(values(spark, [low, high]), "v").collect()
        assert sum(row.customers for row in bins) == 2
        non_empty_bins = [row for row in bins if row.customers]
        assert all(
            row.lower_edge < row.upper_edge or row.bin_no == 10
            for row in non_empty_bins
        )


def test_whiskers_include_boundary_values_and_exclude_outliers(spark):
    summary = box_plot_summary(values(spark, [-5, 1, 2, 3, 4, 5, 6, 7, 12]), "v")
    assert_same_rows(summary, [(9, 1.0, 2.0, 4.0, 6.0, 12.0, 1, 0)])
