"""Holdout experiments that measure a campaign's incremental lift against a control group."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.jobs.exports import export_campaigns
from patronage.operators.orders import purchases
from patronage.operators.ranking import with_position
from patronage.schema import CUSTOMER_ID
from patronage.session import run_concurrently
from patronage.sources.stored import store

CONTROL_ONE_IN = 10


def run_holdout(
    members: DataFrame,
    order_log: DataFrame,
    output_dir: str,
    since: date,
    seed: int = 0,
    control_one_in: int = CONTROL_ONE_IN,
) -> DataFrame:
    """Write ``holdout_arms``, export the contact arm and return each member's purchases.

    ``members`` holds each campaign's customers and their segments. ``holdout_results`` contains
    their sales on or after ``since``, and ``holdout_report`` compares the arms.
    """
    arms = store(
        assign_holdout_arms(members, seed, control_one_in), output_dir, "holdout_arms"
    )
    campaign_id = F.explode("campaign_ids").alias("campaign_id")

    def export_contact_arm() -> None:
        export_campaigns(
            arms.filter("arm = 'contact'").select(campaign_id, CUSTOMER_ID), output_dir
        )

    def compare_arms() -> DataFrame:
        customer_sales = arms.join(
            purchases(order_log, since), CUSTOMER_ID, "left"
        ).fillna(0)
        member_sales = customer_sales.select(
            campaign_id, CUSTOMER_ID, "segment", "arm", "sale_count", "revenue"
        )
        results = store(member_sales, output_dir, "holdout_results")
        report = results.groupBy("campaign_id", "arm").agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(sale_count > 0) / count(*) AS buyer_share"),
            F.expr("avg(revenue) AS revenue_mean"),
            F.expr("stddev_samp(revenue) / sqrt(count(*)) AS revenue_mean_error"),
        )
        store(report, output_dir, "holdout_report")
        return results

    return run_concurrently(members.sparkSession, compare_arms, export_contact_arm)[0]


def assign_holdout_arms(
    members: DataFrame, seed: int, control_one_in: int = CONTROL_ONE_IN
) -> DataFrame:
    """Return one row per customer with their ``campaign_ids`` and one ``arm`` for all campaigns.

    Assignment is stratified by segment: customers are ordered by a hash of the seed and their id,
    and every ``control_one_in``-th goes to the control arm. This makes the control share exact
    and keeps assignment independent of other customer attributes.
    """
    customers = members.groupBy(CUSTOMER_ID, "segment").agg(
        F.expr("sort_array(collect_set(campaign_id)) AS campaign_ids")
    )
    sort_hash = F.expr(f"sha2(concat({int(seed)}, ':', {CUSTOMER_ID}), 256)")
    arm_sql = f"if(_place % {control_one_in} = 0, 'control', 'contact') AS arm"
    ranked = with_position(
        customers, [sort_hash, CUSTOMER_ID], "_place", groups=["segment"]
    )
    return ranked.selectExpr(*customers.columns, arm_sql)
