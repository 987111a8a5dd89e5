"""Backfills of monthly segment history and model parameter history from the order log.

Dates are processed in batches that share scans. Each commit records the dates in its batch, so
an interrupted run resumes with the missing dates and any date can be rebuilt on its own.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql_text import literal
from patronage.models.training import fit_clv_models_by_group
from patronage.operators.features import (
    FEATURES,
    filter_eligible_customers,
    with_features,
)
from patronage.operators.orders import (
    compute_month_start_metrics,
    build_monthly_totals_history,
    compute_totals_as_of,
)
from patronage.operators.outliers import cap_outliers_by_group
from patronage.operators.rfm import score_within_groups
from patronage.operators.shaping import create_local_dataframe, filter_without_pushdown
from patronage.sources.scratch import materialize
from patronage.sources.stored import StoredTable


class HistoryTable:
    """A stored table partitioned by ``as_of``, where reads return each date's latest version."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.table = StoredTable(spark, output_dir, name)

    def pending(
        self, dates: Sequence[date], rebuild: Collection[date] = ()
    ) -> list[date]:
        committed = self._latest_versions()
        return [as_of for as_of in dates if as_of not in committed or as_of in rebuild]

    def write(self, df: DataFrame, dates: Sequence[date]) -> None:
        self.table.append(
            df, {"days": [as_of.isoformat() for as_of in dates]}, ["as_of"]
        )

    def read(self) -> DataFrame:
        dates_by_version: dict[str, list[date]] = {}
        for as_of, version in self._latest_versions().items():
            dates_by_version.setdefault(version, []).append(as_of)
        if not dates_by_version:
            raise FileNotFoundError(f"No finished date at {self.table.path}")
        version_dfs = [
            self.table.read([version]).filter(
                f"as_of IN ({', '.join(map(literal, dates))})"
            )
            for version, dates in dates_by_version.items()
        ]
        return reduce(DataFrame.unionAll, version_dfs)

    def _latest_versions(self) -> dict[date, str]:
        return {
            date.fromisoformat(as_of): version
            for version in self.table.versions()
            for as_of in self.table.notes(version)["days"]
        }


def month_starts(start: date, end: date, every: int = 1) -> list[date]:
    """Return month start dates from the month of ``start`` through the month of ``end``."""
    months = range(12 * start.year + start.month - 1, 12 * end.year + end.month, every)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def backfill_segments(
    order_log: DataFrame,
    output_dir: str,
    months: Sequence[date],
    rebuild: Collection[date] = (),
    months_per_commit: int = 15,
) -> DataFrame:
    """Write every customer's segment at each month start to ``segment_history`` and return it."""
    if any(month.day != 1 for month in months):
        raise ValueError("Segments are rebuilt as of the first day of a month")
    history = HistoryTable(order_log.sparkSession, output_dir, "segment_history")
    if pending := history.pending(months, rebuild):
        monthly_totals = materialize(build_monthly_totals_history(order_log))
        # Compute quintiles for all pending months at once; only the writes are batched.
        scored = score_within_groups(
            compute_month_start_metrics(monthly_totals, sorted(set(pending))), ["as_of"]
        )
        for batch in batched(pending, months_per_commit):
            batch_df = scored.filter(scored.as_of.isin(*batch))
            history.write(
                filter_without_pushdown(batch_df, "segment IS NOT NULL"), batch
            )
    return history.read()


def refit_models(
    order_log: DataFrame,
    output_dir: str,
    dates: Sequence[date],
    rebuild: Collection[date] = (),
    dates_per_commit: int = 4,
) -> DataFrame:
    """Fit both CLV models on the sales before each date and write them to ``model_history``."""
    spark = order_log.sparkSession
    history = HistoryTable(spark, output_dir, "model_history")
    for batch in batched(history.pending(dates, rebuild), dates_per_commit):
        capped = cap_outliers_by_group(
            materialize(compute_totals_as_of(order_log, batch)), ["as_of"]
        )
        features = filter_eligible_customers(with_features(capped, "as_of")).select(
            "as_of", *FEATURES
        )
        date_spine = create_local_dataframe(
            spark, [{"as_of": as_of} for as_of in batch], "as_of date"
        )
        fits = date_spine.join(
            fit_clv_models_by_group(features, "as_of"), "as_of", "left"
        )
        history.write(fits.fillna({"customers": 0}), batch)
    return history.read()
