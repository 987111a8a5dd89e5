"""Exact quantiles and quantile bins without sorting or shuffling the table.

Spark's ``percentile`` collects every distinct value in one task, and ``percentile_approx`` can put
customers in the wrong bin. Instead, ``quantile_search`` finds the few rows at the target positions,
and quantiles and bins are derived from those.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted
from patronage.operators.quantile_search import get_group_aliases, locate


class QuantileEdgeError(ValueError):
    """Raised when a column has too few distinct values for the requested number of bins."""


def percents_to_fractions(*percents: float) -> list[Fraction]:
    """Convert percentages to exact fractions to avoid rounding errors in positions."""
    return [Fraction(str(percent)) / 100 for percent in percents]


def get_bin_edge_levels(bins: int) -> list[Fraction]:
    """Return the quantile levels 0, 1/bins, ..., 1."""
    return [Fraction(i, bins) for i in range(bins + 1)]


class ValueRun(NamedTuple):
    """A run of ``size`` rows with the same value and tie-break key, preceded by ``before`` rows."""

    before: int
    size: int
    value: float
    key: bytes


@dataclass(frozen=True)
class Distribution:
    """A column's value count and the runs at the requested quantile levels."""

    column: str
    tiebreak: str | None
    count: int
    runs: tuple[ValueRun, ...]

    def quantile(self, level: Fraction) -> float | None:
        """Return the value interpolated at zero-based position ``(count - 1) * level``."""
        if not self.count:
            return None
        position, weight = divmod((self.count - 1) * level, 1)
        lower = self._at(position).value
        return (
            lower + (self._at(position + 1).value - lower) * float(weight)
            if weight
            else lower
        )

    def require_distinct_edges(self, bins: int) -> None:
        edges = [self.quantile(level) for level in get_bin_edge_levels(bins)]
        if any(lower == upper for lower, upper in pairwise(edges)):
            raise QuantileEdgeError(
                f"Cannot cut {self.count} values of {self.column} into {bins} bins: edges {edges}"
            )

    def bin_number(self, bins: int) -> Column:
        """Return each row's 1-based bin, ``max(1, ceil(bins * (rank - 1) / (count - 1)))``.

        Equal values share the lowest rank unless there is a tie-break. This differs from ``ntile``,
        which splits ties and distributes the remainder differently. The result is null if there
        are fewer than two values.
        """
        if self.count < 2:
            return F.expr("int(NULL)")
        boundary_runs = [
            self._at(int((self.count - 1) * level))
            for level in get_bin_edge_levels(bins)[1:-1]
        ]
        cut_points = [(literal(run.value), literal(run.key)) for run in boundary_runs]
        return F.expr(bin_number_sql(self.column, cut_points, self.tiebreak))

    def _at(self, position: int) -> ValueRun:
        for run in self.runs:
            if run.before <= position < run.before + run.size:
                return run
        raise LookupError(
            f"Position {position} of {self.column} is not at a requested level"
        )


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    tiebreaks: Mapping[str, str] | None = None,
    rank_error: float = 0.0,
) -> dict[str, Distribution]:
    """Locate quantile ``levels`` among the finite values of several columns in shared scans.

    ``tiebreaks`` maps a column to the string column whose byte order breaks its ties.
    A nonzero ``rank_error`` stops the search early, with ranks off by at most that fraction of rows.
    The result holds two rows per column and level, regardless of table size.
    """
    if not columns:
        return {}
    tiebreaks = tiebreaks or {}
    rows = locate(df, (), columns, levels, tiebreaks, rank_error).local.to_pylist()
    distributions = {}
    for measure, column in enumerate(columns):
        measure_rows = [row for row in rows if row["measure"] == measure]
        runs = tuple(
            ValueRun(row["before"], row["size"], row["low"], row["stem"])
            for row in measure_rows
        )
        count = measure_rows[0]["total"] if measure_rows else 0
        distributions[column] = Distribution(column, tiebreaks.get(column), count, runs)
    return distributions


def compute_grouped_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[Fraction],
    tiebreaks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, excluding null group keys.

    Returns one row per group that has values and, per column, an array ``<column>_levels`` of
    one struct per level: ``count`` of values, the interpolated ``quantile``, and the ``value``
    and tie-break ``key`` of the last row at or below the level.
    """
    range_lookup = locate(
        df.dropna(subset=list(groups)), groups, columns, levels, tiebreaks or {}
    )
    group_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(get_group_aliases(groups), groups)
    ]
    runs = range_lookup.frame.groupBy(*group_cols).agg(
        F.expr("collect_list(struct(measure, total, before, size, low, stem)) AS runs")
    )
    fractions_sql = ", ".join(
        f"struct({level.numerator}L AS n, {level.denominator}L AS d)"
        for level in levels
    )

    def build_levels_sql(measure: int) -> str:
        def build_run_sql(offset: int) -> str:
            position = f"least((r.total - 1) * f.n div f.d + {offset}, r.total - 1)"
            contains_position = f"r.measure = {measure} AND {position} - r.before BETWEEN 0 AND r.size - 1"
            return f"get(filter(runs, r -> {contains_position}), 0)"

        bounds_sql = f"f -> named_struct('f', f, 'lower', {build_run_sql(0)}, 'upper', {build_run_sql(1)})"
        weight_sql = "(at.lower.total - 1) * at.f.n % at.f.d / at.f.d"
        return f"""transform(transform(array({fractions_sql}), {bounds_sql}), at -> named_struct(
            'count', at.lower.total, 'value', at.lower.low, 'key', at.lower.stem,
            'quantile', at.lower.low + (at.upper.low - at.lower.low) * ({weight_sql})))"""

    level_exprs = [
        f"{build_levels_sql(i)} AS {quoted(f'{c}_levels')}"
        for i, c in enumerate(columns)
    ]
    return runs.selectExpr(*map(quoted, groups), *level_exprs)


def bin_number_sql(
    column: str, cut_points: Sequence[tuple[str, str]], tiebreak: str | None
) -> str:
    """Build SQL for one plus the number of (value, key) cut points strictly below the row."""
    quoted_col = quoted(column)
    conditions = [
        f"{quoted_col} > {value}"
        + (
            f" OR {quoted_col} = {value} AND binary({quoted(tiebreak)}) > {key}"
            if tiebreak
            else ""
        )
        for value, key in cut_points
    ]
    increments_sql = "".join(f" + int({condition})" for condition in conditions)
    return (
        f"CASE WHEN abs({quoted_col}) < double('infinity') THEN 1{increments_sql} END"
    )


def build_quantile_label_column(
    df: DataFrame,
    column: str,
    labels: Sequence[str] | Sequence[int],
    rank_error: float = 0.0,
) -> Column:
    """Split ``column`` into one quantile bin per label, in ascending order.

    Duplicate edges raise an error because they would make a label meaningless. The check is
    skipped with a nonzero ``rank_error``, as approximate edges cannot reliably reveal duplicates.
    """
    bins = len(labels)
    distribution = compute_distributions(
        df, [column], get_bin_edge_levels(bins), rank_error=rank_error
    )[column]
    if distribution.count and not rank_error:
        distribution.require_distinct_edges(bins)
    return F.get(F.lit(list(labels)), distribution.bin_number(bins) - 1)
