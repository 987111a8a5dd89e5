"""Resumable pipeline for loading, segmentation, audience exports and lifetime value.

Each output's metadata records its input fingerprint and arguments. A stage is skipped when all
of its outputs match, so an interrupted run resumes where it stopped and a change reruns only the
affected stages.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql_text import literal
from patronage.jobs import lifetime_value, loading, segmentation
from patronage.jobs.exports import export_ids
from patronage.models.forecasts import DISCOUNT_RATE, MONTHS
from patronage.models.purchases import PURCHASE_PENALTY
from patronage.models.spend import SPEND_PENALTY
from patronage.operators.audiences import LOYAL_WOMEN, MEN_CHILDREN
from patronage.operators.prepare import get_default_analysis_date
from patronage.session import run_concurrently
from patronage.sources.deliveries import fingerprint
from patronage.sources.exports import Export
from patronage.sources.stored import TableMetadata, StoredTable

log = logging.getLogger(__name__)

AUDIENCES = {"loyal_women": LOYAL_WOMEN, "men_children": MEN_CHILDREN}
MAIN_OUTPUTS = ("customers", "rejected_lines", "rfm", *AUDIENCES, "clv")


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    extra_columns: bool = False,
) -> DataFrame:
    """Refresh all stale outputs and return row counts for the six main outputs."""

    def get_table(name: str) -> Export | StoredTable:
        return (Export if name in AUDIENCES else StoredTable)(spark, output_dir, name)

    def run_if_stale(
        outputs: Sequence[str], metadata: TableMetadata, publish: Callable[..., object]
    ) -> None:
        if all(get_table(name).notes() == metadata for name in outputs):
            log.info("Already finished: %s", ", ".join(outputs))
        else:
            publish(output_dir=output_dir, notes=metadata)

    source_metadata = {
        "input": fingerprint(spark, input_dir),
        "extra_columns": extra_columns,
    }
    load = partial(
        loading.load_customers, spark, input_dir, extra_columns=extra_columns
    )
    run_if_stale(loading.OUTPUTS, source_metadata, load)
    customers = get_table("customers").read()
    as_of = as_of or get_default_analysis_date(customers)
    analysis_metadata = {**source_metadata, "as_of": as_of.isoformat()}

    def refresh_segments_and_audiences() -> None:
        publish = partial(segmentation.publish_segments, customers, as_of=as_of)
        run_if_stale(segmentation.OUTPUTS, analysis_metadata, publish)
        rfm = get_table("rfm").read()
        for name, audience in AUDIENCES.items():
            run_if_stale(
                [name],
                analysis_metadata,
                partial(export_ids, audience.members(rfm), name=name),
            )

    def refresh_lifetime_value() -> None:
        clv_params = {
            "purchase_penalty": purchase_penalty,
            "spend_penalty": spend_penalty,
            "months": months,
            "discount_rate": discount_rate,
        }
        publish = partial(lifetime_value.publish_lifetime_value, customers, as_of=as_of)
        run_if_stale(
            lifetime_value.OUTPUTS,
            analysis_metadata | clv_params,
            partial(publish, **clv_params),
        )

    run_concurrently(spark, refresh_segments_and_audiences, refresh_lifetime_value)
    row_counts = [
        get_table(name)
        .read()
        .selectExpr(f"{literal(name)} AS output_name", "count(*) AS row_count")
        for name in MAIN_OUTPUTS
    ]
    return reduce(DataFrame.unionAll, row_counts)
