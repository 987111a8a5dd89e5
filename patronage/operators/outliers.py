"""Cap outliers in order counts and spend so that a few accounts do not distort the models.

The fences lie below the 1st and above the 99th percentile by 1.5 times the range between the two.
A value strictly outside a fence is replaced by that fence rounded half to even, which keeps order
counts integral. This differs from clamping: with an upper fence of 2.75, 2.8 becomes 3.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted
from patronage.operators.lookups import join_lookup
from patronage.operators.prepare import with_finite_numbers
from patronage.operators.quantiles import (
    compute_distributions,
    compute_grouped_quantiles,
    percents_to_fractions,
)
from patronage.operators.shaping import inline_sql, build_summary_rows
from patronage.schema import AMOUNT_COLUMNS

FENCE_PERCENTILES = (1, 99)
FENCE_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Outlier fences derived from each column's lower and upper percentiles."""

    percentiles: Mapping[str, Sequence[float | None]]
    reach: float = FENCE_MULTIPLIER

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str] = AMOUNT_COLUMNS,
        percentiles: tuple[float, float] = FENCE_PERCENTILES,
        multiplier: float = FENCE_MULTIPLIER,
    ) -> "Fences":
        levels = percents_to_fractions(*percentiles)
        distributions = compute_distributions(df, columns, levels)
        return cls(
            {
                c: [distributions[c].quantile(level) for level in levels]
                for c in columns
            },
            multiplier,
        )

    def cap(self, df: DataFrame) -> DataFrame:
        """Cap outliers in every configured column and flag the affected rows in ``was_capped``."""
        return _apply_caps(df, self._limits())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its percentiles, fences and caps."""
        rows = [
            {
                "column_name": literal(column),
                "low_percentile": f"double({literal(self.percentiles[column][0])})",
                "up_percentile": f"double({literal(self.percentiles[column][1])})",
                "low_fence": lower,
                "up_fence": upper,
                "low_cap": f"bround({lower})",
                "up_cap": f"bround({upper})",
            }
            for column, (lower, upper) in self._limits().items()
        ]
        return spark.sql(f"SELECT {inline_sql(rows)}")

    def effect_on(self, df: DataFrame) -> DataFrame:
        """Return each column's outlier counts and its statistics before and after capping."""
        statistics = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}

        def build_row(column: str, lower: str, upper: str) -> dict[str, str]:
            name = quoted(column)
            stages = {"before": name, "after": _capped_value_sql(name, lower, upper)}
            return {
                "column_name": literal(column),
                "value_count": f"count({name})",
                "below_fence": f"count_if({name} < {lower})",
                "above_fence": f"count_if({name} > {upper})",
                **{
                    f"{label}_{stage}": f"{function}({value})"
                    for label, function in statistics.items()
                    for stage, value in stages.items()
                },
            }

        rows = [build_row(column, *bounds) for column, bounds in self._limits().items()]
        return build_summary_rows(with_finite_numbers(df), rows)

    def _limits(self) -> dict[str, tuple[str, str]]:
        return {
            column: _fence_bounds_sql(
                f"double({literal(lower)})", f"double({literal(upper)})", self.reach
            )
            for column, (lower, upper) in self.percentiles.items()
        }


def cap_outliers_by_group(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Cap outliers using fences computed separately for each group."""
    quantiles_df = compute_grouped_quantiles(
        df, group_columns, columns, percents_to_fractions(*FENCE_PERCENTILES)
    )
    quantile_columns = {column: f"{column}_levels" for column in columns}
    limits = {
        column: _fence_bounds_sql(
            f"{quoted(quantile_column)}[0].quantile",
            f"{quoted(quantile_column)}[1].quantile",
            FENCE_MULTIPLIER,
        )
        for column, quantile_column in quantile_columns.items()
    }
    return _apply_caps(
        join_lookup(df, quantiles_df, group_columns, "left"), limits
    ).drop(*quantile_columns.values())


def _fence_bounds_sql(lower: str, upper: str, multiplier: float) -> tuple[str, str]:
    margin = f"{literal(multiplier)} * ({upper} - {lower})"
    return f"({lower} - {margin})", f"({upper} + {margin})"


def _capped_value_sql(value: str, lower: str, upper: str) -> str:
    return f"""CASE WHEN {value} < {lower} THEN bround({lower})
                    WHEN {value} > {upper} THEN bround({upper}) ELSE {value} END"""


def _apply_caps(df: DataFrame, limits: Mapping[str, tuple[str, str]]) -> DataFrame:
    is_outlier_sql = " OR ".join(
        f"{quoted(column)} NOT BETWEEN {lower} AND {upper}"
        for column, (lower, upper) in limits.items()
    )
    capped_columns = {
        column: F.expr(_capped_value_sql(quoted(column), *bounds))
        for column, bounds in limits.items()
    }
    return with_finite_numbers(df).withColumns(
        {**capped_columns, "was_capped": F.expr(f"coalesce({is_outlier_sql}, false)")}
    )
