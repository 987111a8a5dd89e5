"""Customer segmentation and lifetime value on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import history, merges
from patronage.jobs.holdouts import run_holdout
from patronage.jobs.lifetime_value import (
    publish_fit,
    run_lifetime_value,
    score_with_fit,
)
from patronage.jobs.loading import load_customers
from patronage.jobs.profiling import run_exploration
from patronage.jobs.propensity import run_propensity
from patronage.jobs.refresh import run_refresh
from patronage.jobs.segmentation import run_segmentation
from patronage.models.forecasts import DISCOUNT_RATE, MONTHS
from patronage.models.purchases import PURCHASE_PENALTY
from patronage.models.spend import SPEND_PENALTY
from patronage.operators.audiences import campaign_members
from patronage.operators.rfm import segment_customers
from patronage.operators.segment_reports import compute_monthly_segment_trends
from patronage.plans import inputs
from patronage.plans.catalogue import QUERIES
from patronage.session import get_session
from patronage.sources.stored import StoredTable, store
from patronage.sources.tables import stream_table
from patronage.streaming import orders, updates
from patronage.streaming.deliveries import load_arriving_files


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a predefined query and save the result if an output directory is given."""
    result = QUERIES[name](spark, data_dir)
    return store(result, output_dir, name) if output_dir else result


def train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
) -> DataFrame:
    """Fit the purchase and spend models on the customer table and save them for scoring."""
    customers = inputs.customers(spark, data_dir)
    publish_fit(customers, output_dir, as_of, purchase_penalty, spend_penalty)
    return StoredTable(spark, output_dir, "model_parameters").read()


def score(
    spark: SparkSession,
    data_dir: str,
    fit_dir: str,
    output_dir: str,
    as_of: date,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    after_updates: bool = False,
) -> DataFrame:
    """Predict customer lifetime value from saved models, without refitting."""
    customers = (inputs.updated_customers if after_updates else inputs.customers)(
        spark, data_dir
    )
    return score_with_fit(customers, fit_dir, output_dir, as_of, months, discount_rate)


def holdout(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date, seed: int = 0
) -> DataFrame:
    """Hold out a random control group from each campaign export and compare sales by arm."""
    segmented = segment_customers(inputs.customers(spark, data_dir), as_of)
    members = campaign_members(segmented, inputs.campaigns(spark, data_dir))
    run_holdout(members, inputs.order_log(spark, data_dir), output_dir, as_of, seed)
    return StoredTable(spark, output_dir, "holdout_report").read()


def propensity(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 24 weeks."""
    return run_propensity(inputs.order_log(spark, data_dir), output_dir, as_of)


def merge_orders(
    spark: SparkSession, data_dir: str, output_dir: str, since: date
) -> DataFrame:
    """Merge new sales into the stored customer totals."""
    return merges.merge_order_files(
        inputs.customers(spark, data_dir), data_dir, output_dir, since
    )


def merge_updates(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply the change feed to the stored customer table."""
    snapshot = inputs.customers(spark, data_dir)
    feed = inputs.load_summary_updates(spark, data_dir)
    return merges.merge_updates(snapshot, feed, output_dir)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    since: date,
    until: date,
    rebuild: Sequence[date] = (),
) -> DataFrame:
    """Backfill missing months in the customer segment history."""
    order_log = inputs.order_log(spark, data_dir)
    months = history.month_starts(since, until)
    return compute_monthly_segment_trends(
        history.backfill_segments(order_log, output_dir, months, rebuild)
    )


def refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    since: date,
    until: date,
    rebuild: Sequence[date] = (),
) -> DataFrame:
    """Backfill the model parameter history at six-month intervals."""
    order_log = inputs.order_log(spark, data_dir)
    as_of_dates = history.month_starts(since, until, every=6)
    return history.refit_models(order_log, output_dir, as_of_dates, rebuild)


STREAMS = (
    "customers",
    "segments",
    "value",
    "totals",
    "channels",
    "reactivations",
    "spells",
)


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    as_of: date = inputs.ANALYSIS_DATE,
    interval: str | None = None,
    fit_dir: str | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Run a streaming job that updates a table from the order log or the change feed."""
    load_snapshot = partial(inputs.customers, spark, data_dir)
    stream_updates = partial(stream_table, spark, data_dir, "summary_updates")
    stream_orders = partial(stream_table, spark, data_dir, "order_log")
    match job:
        case "customers":
            return updates.keep_customers_current(
                load_snapshot(), stream_updates(), output_dir, interval
            )
        case "segments":
            return updates.score_segments(
                load_snapshot(), stream_updates(), output_dir, as_of, interval
            )
        case "value" if fit_dir:
            return updates.score_value_with_fit(
                stream_updates(), fit_dir, output_dir, months, discount_rate, interval
            )
        case "value":
            default_valuation = inputs.DEFAULT_VALUATION
            valuation = replace(
                default_valuation, months=months, discount_rate=discount_rate
            )
            return updates.score_value(
                load_snapshot(), stream_updates(), output_dir, valuation, interval
            )
        case "totals":
            return orders.maintain_customer_totals(
                stream_orders(), output_dir, interval
            )
        case "channels":
            return orders.maintain_daily_channel_sales(
                stream_orders(), output_dir, interval
            )
        case "reactivations":
            return orders.maintain_reactivations(
                load_snapshot(), stream_orders(), output_dir, as_of, interval
            )
        case "spells":
            return orders.maintain_activity_sessions(
                stream_orders(), output_dir, interval
            )
    raise ValueError(f"No stream job is called {job!r}")


COMMANDS = {
    "load": load_customers,
    "explore": run_exploration,
    "segment": run_segmentation,
    "value": run_lifetime_value,
    "refresh": run_refresh,
    "train": train,
    "score": score,
    "holdout": holdout,
    "propensity": propensity,
    "watch": load_arriving_files,
    "merge-orders": merge_orders,
    "merge-updates": merge_updates,
    "backfill": backfill,
    "refit": refit,
    "stream": stream,
    "query": run_query,
}

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Map command function parameters to CLI arguments.
_POSITIONAL_ARGS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see the command 'list'"},
    "job": {"choices": STREAMS},
}
_OPTIONS = {
    "input_dir": ("--input", {"help": "folder of customer CSV files"}),
    "data_dir": ("--data", {"help": "folder of Parquet input tables"}),
    "output_dir": ("--output", {"help": "folder for the stored tables"}),
    "as_of": ("--analysis-date", {**_DATE_ARG, "help": "the day that counts as today"}),
    "since": ("--since", {**_DATE_ARG, "help": "first day"}),
    "until": ("--until", {**_DATE_ARG, "help": "last day"}),
    "rebuild": (
        "--rebuild",
        {**_DATE_ARG, "nargs": "+", "help": "finished dates to do again"},
    ),
    "interval": (
        "--interval",
        {"help": "keep running at this pace, such as '1 minute'"},
    ),
    "fit_dir": ("--fit", {"help": "output folder of 'train', 'value' or 'refresh'"}),
    "purchase_penalty": (
        "--purchase-penalty",
        {"type": float, "help": "of the purchase model"},
    ),
    "spend_penalty": ("--spend-penalty", {"type": float, "help": "of the spend model"}),
    "months": ("--months", {"type": int, "help": "horizon of lifetime value"}),
    "discount_rate": ("--discount", {"type": float, "help": "per month, such as 0.01"}),
    "seed": ("--seed", {"type": int, "help": "of the random draw"}),
    "extra_columns": (
        "--extra-columns",
        {"action": "store_true", "help": "keep further columns"},
    ),
    "after_updates": (
        "--after-updates",
        {"action": "store_true", "help": "apply the feed first"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name in _POSITIONAL_ARGS:
                subparser.add_argument(
                    parameter.name, **_POSITIONAL_ARGS[parameter.name]
                )
            elif parameter.name in _OPTIONS:
                flag, option_kwargs = _OPTIONS[parameter.name]
                subparser.add_argument(
                    flag,
                    dest=parameter.name,
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **option_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    COMMANDS[command](get_session(f"patronage {command}"), **arguments).show(
        truncate=40
    )


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
