"""Streaming jobs over customer change events. Late-arriving changes are never dropped."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from patronage.models.forecasts import DISCOUNT_RATE, MONTHS, Valuation
from patronage.models.stored_fit import StoredFit
from patronage.operators.changes import (
    snapshot_as_changes,
    unusable_updates,
    filter_valid_changes,
    winning_changes,
)
from patronage.operators.features import (
    FEATURES,
    filter_eligible_customers,
    with_features,
)
from patronage.operators.outliers import Fences
from patronage.operators.rfm import (
    SCORE_COLUMNS,
    Quintiles,
    score_by_edges,
    with_metrics,
)
from patronage.schema import AMOUNT_COLUMNS, CUSTOMER_ID, ORDER_DATE_COLUMNS
from patronage.session import run_concurrently
from patronage.sources.scratch import held
from patronage.streaming import tables
from patronage.streaming.replays import deduplicate_events
from patronage.streaming.sinks import MicroBatchTable, load_or_compute, run_stream


def keep_customers_current(
    snapshot: DataFrame,
    updates: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Apply upserts and deletes to ``live_customers``, which is initialized from ``snapshot``.

    Deletes are kept as tombstones, so a late-arriving older upsert cannot restore a customer.
    Invalid updates are written to ``quarantined_updates``.
    """
    spark = updates.sparkSession
    table = tables.live_customers(spark, output_dir)
    quarantine = tables.quarantined_updates(spark, output_dir)
    if not table.stored.exists():
        table.stored.replace(snapshot_as_changes(snapshot))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.add(
                winning_changes(filter_valid_changes(batch_df)), batch_id
            ),
            lambda: quarantine.add(unusable_updates(batch_df).distinct(), batch_id),
        )

    run_stream(updates, table, write_batch, interval)
    return table.read()


def score_segments(
    snapshot: DataFrame,
    updates: DataFrame,
    output_dir: str,
    as_of: date,
    interval: str | None = None,
) -> DataFrame:
    """Append each upsert's RFM scores and segment, as of its change date, to ``segment_scores``.

    Quintile edges are computed from ``snapshot`` at ``as_of`` on the first run and then reused.
    """
    table = MicroBatchTable(updates.sparkSession, output_dir, "segment_scores")
    baseline_df = with_metrics(snapshot, as_of)
    edges = load_or_compute(
        table, "edges", lambda: Quintiles.of(baseline_df, tiebreak=None).edges()
    )
    scored_df = score_by_edges(
        with_metrics(_deduplicate_upserts(updates), "changed_on"), edges
    )
    return table.follow(
        scored_df.select("update_id", CUSTOMER_ID, *SCORE_COLUMNS, "segment"),
        interval=interval,
    )


def score_value(
    snapshot: DataFrame,
    updates: DataFrame,
    output_dir: str,
    valuation: Valuation,
    interval: str | None = None,
) -> DataFrame:
    """Append each upsert's forecast and lifetime value, as of its change date, to ``value_scores``.

    The outlier fences of ``snapshot`` and the ``valuation`` are saved on the first run and reused.
    """
    table = MicroBatchTable(updates.sparkSession, output_dir, "value_scores")
    fences = Fences(
        **load_or_compute(table, "fences", lambda: asdict(Fences.of(snapshot)))
    )
    saved_valuation = Valuation.from_dict(
        load_or_compute(table, "valuation", lambda: asdict(valuation))
    )
    return _append_value_scores(updates, table, fences, saved_valuation, interval)


def score_value_with_fit(
    updates: DataFrame,
    fit_dir: str,
    output_dir: str,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    interval: str | None = None,
) -> DataFrame:
    """Score upserts like ``score_value``, using the outlier fences and models in ``fit_dir``.

    The fit is loaded on every start, so restarting the stream picks up a newer one.
    """
    fit = StoredFit.load(updates.sparkSession, fit_dir)
    table = MicroBatchTable(updates.sparkSession, output_dir, "value_scores")
    return _append_value_scores(
        updates, table, fit.fences, fit.valuation(months, discount_rate), interval
    )


def _append_value_scores(
    updates: DataFrame,
    table: MicroBatchTable,
    fences: Fences,
    valuation: Valuation,
    interval: str | None,
) -> DataFrame:
    output_columns = [
        "update_id",
        CUSTOMER_ID,
        "frequency",
        "exp_sales_6_month",
        "exp_average_value",
        "clv",
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            table.add(
                valuation.with_value(batch_df, ["exp_sales_6_month"]).select(
                    output_columns
                ),
                batch_id,
            )

    features_df = filter_eligible_customers(
        with_features(fences.cap(_deduplicate_upserts(updates)), "changed_on")
    )
    run_stream(
        features_df.select("update_id", CUSTOMER_ID, *FEATURES),
        table,
        write_batch,
        interval,
    )
    return table.read()


def _deduplicate_upserts(updates: DataFrame) -> DataFrame:
    upserts_df = filter_valid_changes(updates).filter("change_type = 'upsert'")
    select_exprs = (
        "update_id",
        CUSTOMER_ID,
        *ORDER_DATE_COLUMNS,
        *AMOUNT_COLUMNS,
        "date(changed_at) AS changed_on",
    )
    return deduplicate_events(upserts_df.selectExpr(*select_exprs), "update_id")
