import pytest

from patronage.operators.outliers import Fences, cap_outliers_by_group
from tests.builders import frame, values
from tests.compare import assert_same_rows

CASES = {
    "fence 3.5 rounds up to even": ([1.0] * 99 + [2.0], 100.0, 4.0),
    "fence 8.5 rounds down to even": ([10.0] + [11.0] * 99, -100.0, 8.0),
    "fence 2.75 raises the value": ([0.0] * 99 + [1.1], 2.8, 3.0),
}


@pytest.mark.parametrize(("usual", "outlier", "cap"), CASES.values(), ids=list(CASES))
def test_caps_only_outliers_at_rounded_fence(spark, usual, outlier, cap):
    df = values(spark, [*usual, outlier, None])
    expected = [*((value, False) for value in usual), (cap, True), (None, False)]
    assert_same_rows(Fences.of(df, ["v"]).cap(df), expected)


def test_caps_outliers_per_group(spark):
    rows = [
        (name, v)
        for name, (inliers, outlier, _) in CASES.items()
        for v in (*inliers, outlier)
    ]
    capped_df = cap_outliers_by_group(
        frame(spark, "g string, v double", rows), ["g"], ["v"]
    )
    expected = [(name, cap, True) for name, (_, _, cap) in CASES.items()]
    assert_same_rows(capped_df.filter("was_capped"), expected)


def test_all_null_column_has_no_fences(spark):
    df = values(spark, [None])
    fences = Fences.of(df, ["v"])
    assert_same_rows(fences.report(spark), [("v", *[None] * 6)])
    assert_same_rows(fences.cap(df), [(None, False)])
