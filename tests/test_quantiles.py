import math
import random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from patronage.operators import quantile_search
from patronage.operators.quantiles import (
    QuantileEdgeError,
    get_bin_edge_levels,
    compute_distributions,
    compute_grouped_quantiles,
    percents_to_fractions,
    build_quantile_label_column,
)
from patronage.session import QUANTILE_SORT_ROWS
from tests.builders import frame, values
from tests.compare import count_shuffled_rows

LEVELS = percents_to_fractions(0, 1, 25, 50, 99.9, 100)


def collect_quantile_labels(spark, numbers, labels):
    df = values(spark, numbers)
    return [
        row[0]
        for row in df.select(build_quantile_label_column(df, "v", labels)).collect()
    ]


@pytest.mark.parametrize("sort_rows", [1, 100_000])
def test_quantiles_match_numpy_regardless_of_sort_threshold(
    spark, configure, sort_rows
):
    configure(QUANTILE_SORT_ROWS.key, sort_rows)
    rng = np.random.default_rng(1)
    columns = {
        "skewed": rng.lognormal(0, 3, 999),
        "one_hot_value": np.where(
            rng.random(999) < 0.6, 7.0, rng.normal(7, 0.001, 999)
        ),
        "neighbours": 1 + rng.integers(0, 50, 999) * 2.0**-52,
        "any_magnitude": rng.choice([-1, 0, 1], 999)
        * 10.0 ** rng.uniform(-320, 307, 999),
    }
    rows = [*zip(*columns.values()), (None,) * 4, (math.nan,) * 4, (math.inf,) * 4]
    df = frame(spark, ", ".join(f"{name} double" for name in columns), rows)
    distributions = compute_distributions(df, list(columns), LEVELS)
    for name, numbers in columns.items():
        expected = np.quantile(numbers, [float(level) for level in LEVELS])
        assert distributions[name].count == 999
        actual = [distributions[name].quantile(level) for level in LEVELS]
        assert actual == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("sort_rows", [1, 100_000])
def test_breaks_ties_by_key_byte_order(spark, configure, sort_rows):
    configure(QUANTILE_SORT_ROWS.key, sort_rows)
    keys = [
        "",
        "a",
        "ab",
        "abc",
        "abcd",
        "￮",
        "\U0001f45f",
        *(f"abc-{i}" for i in range(90)),
    ]
    rows = [(float(len(key) % 2), key) for key in keys]
    df = frame(spark, "v double, id string", rows)
    distribution = compute_distributions(
        df, ["v"], get_bin_edge_levels(5), {"v": "id"}
    )["v"]
    ranked = sorted(rows, key=lambda row: (row[0], row[1].encode()))
    expected = dict(
        zip((key for _, key in ranked), pd.qcut(range(len(rows)), 5, labels=False) + 1)
    )
    assert dict(df.select("id", distribution.bin_number(5)).collect()) == expected


def test_long_common_key_prefix_adds_few_scans(spark, configure):
    configure(QUANTILE_SORT_ROWS.key, 10)
    df = frame(
        spark, "v double, id string", [(1.0, f"customer-{i:060d}") for i in range(101)]
    )
    with patch.object(
        quantile_search, "Lookup", wraps=quantile_search.Lookup
    ) as lookup_spy:
        distribution = compute_distributions(
            df, ["v"], get_bin_edge_levels(2), {"v": "id"}
        )["v"]
    assert lookup_spy.call_count == 4
    assert df.where(distribution.bin_number(2) == 1).count() == 51


def test_search_terminates_with_duplicate_and_null_keys(spark, configure):
    configure(QUANTILE_SORT_ROWS.key, 1)
    df = frame(spark, "v double, id string", [(1.0, "same")] * 9 + [(1.0, None)] * 9)
    assert (
        compute_distributions(df, ["v"], get_bin_edge_levels(2), {"v": "id"})["v"].count
        == 18
    )


def test_grouped_quantiles_match_numpy_for_large_and_small_groups(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.gauss(0, 9) for _ in range(500)],
        "pair": [1.0, 2.0],
        "": [3.0],
    }
    rows = [(name, v) for name, numbers in groups.items() for v in numbers]
    df = frame(
        spark, "size string, v double", [*rows, (None, 1.0), ("no values", None)]
    )
    actual = dict(compute_grouped_quantiles(df, ["size"], ["v"], LEVELS).collect())
    assert actual.keys() == groups.keys()
    for name, numbers in groups.items():
        expected = np.quantile(numbers, [float(level) for level in LEVELS])
        assert [level.quantile for level in actual[name]] == pytest.approx(
            expected, rel=1e-12
        )


def test_grouped_quantiles_break_ties_exactly_without_shuffling_all_keys(
    spark, configure
):
    configure(QUANTILE_SORT_ROWS.key, 5000)
    rng = random.Random(4)
    keys = {
        group: [
            None,
            "",
            "same",
            "same",
            *(rng.randbytes(8).hex() for _ in range(4997)),
        ]
        for group in "abc"
    }
    rows = [(group, 1.0, key) for group in keys for key in keys[group]]
    df = frame(spark, "g string, v double, id string", rows)
    with patch.object(
        quantile_search, "Lookup", wraps=quantile_search.Lookup
    ) as lookup_spy:
        actual = dict(
            compute_grouped_quantiles(
                df, ["g"], ["v"], percents_to_fractions(50), {"v": "id"}
            ).collect()
        )
    for group in keys:
        assert (
            actual[group][0].key
            == sorted(key or "" for key in keys[group])[2500].encode()
        )
    assert (
        sum(
            count_shuffled_rows(call.args[0], "stem")
            for call in lookup_spy.call_args_list
        )
        < len(rows) / 4
    )


def test_bins_match_pandas_qcut_with_ties(spark):
    numbers = np.random.default_rng(3).integers(0, 40, 333).astype(float)
    assert collect_quantile_labels(spark, numbers, range(7)) == list(
        pd.qcut(numbers, 7, labels=False)
    )


def test_bins_differ_from_ntile(spark):
    assert collect_quantile_labels(spark, [1, 2, 3, 4, 5, 6, 7], range(1, 6)) == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_bins_are_right_inclusive_and_missing_values_get_null_label(spark):
    assert collect_quantile_labels(spark, [1, 2, 3, 4, 5, None, math.nan], "DCBA") == [
        *"DDCBA",
        None,
        None,
    ]


@pytest.mark.parametrize("numbers", [[4.0] * 10, [1.0], [1, 1, 1, 1, 2, 3]])
def test_raises_on_duplicate_bin_edges(spark, numbers):
    with pytest.raises(QuantileEdgeError):
        collect_quantile_labels(spark, numbers, "DCBA")


def test_all_null_column_has_no_quantiles(spark):
    distribution = compute_distributions(values(spark, [None]), ["v"], LEVELS)["v"]
    assert (distribution.count, distribution.quantile(LEVELS[2])) == (0, None)
