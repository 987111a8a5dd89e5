"""Tests for campaigns with a holdout control group."""

from datetime import date

from patronage.cli import main
from patronage.jobs.holdouts import assign_holdout_arms, run_holdout
from patronage.plans import inputs
from patronage.plans.campaigns_sql import CAMPAIGN_AUDIENCES
from patronage.plans.inputs_sql import SALES_CTE
from patronage.sources.stored import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows


def members(spark, size):
    """Build memberships with all customers in campaign 1 and the first half also in campaign 2."""
    return spark.range(size).selectExpr(
        "lpad(string(id), 6, '0') AS master_id",
        "'champions' AS segment",
        f"explode(sequence(1L, if(id < {size // 2}, 2, 1))) AS campaign_id",
    )


def test_ten_percent_of_each_segment_is_held_out_from_all_exports(
    spark, medium_dir, output_dir
):
    path_args = [f"--data={medium_dir}", f"--output={output_dir}"]
    main(["holdout", *path_args, "--analysis-date=2021-06-01"])
    results_df = StoredTable(spark, output_dir, "holdout_results").read()
    sql = f"""
        WITH {SALES_CTE}, later AS (FROM sales WHERE ordered_at >= DATE '2021-06-01')
        SELECT campaign_id, master_id, segment, count(order_id) AS sale_count,
               coalesce(sum(amount_minor), 0) / 1000 AS revenue
        FROM ({CAMPAIGN_AUDIENCES}) LEFT JOIN later USING (master_id) GROUP BY ALL"""
    assert_matches_sql(results_df.drop("arm"), sql, medium_dir)

    results_pdf = results_df.toPandas()
    arms = results_pdf[["master_id", "segment", "arm"]].drop_duplicates()
    assert arms.master_id.is_unique
    assert all(
        (group.arm == "control").sum() == len(group) // 10
        for _, group in arms.groupby("segment")
    )
    exported = spark.read.csv(f"{output_dir}/campaign_audiences", header=True)
    assert_same_rows(
        exported, results_df.where("arm = 'contact'").select("master_id", "campaign_id")
    )

    report = (
        StoredTable(spark, output_dir, "holdout_report")
        .read()
        .drop("revenue_mean_error")
    )
    groups = results_pdf.groupby(["campaign_id", "arm"])
    expected = [
        (
            int(campaign),
            arm,
            len(group),
            (group.sale_count > 0).mean(),
            group.revenue.mean(),
        )
        for (campaign, arm), group in groups
    ]
    assert_same_rows(report, expected)


def test_arm_assignment_is_unbiased_and_deterministic_per_seed(spark):
    def get_control_ids(df, seed):
        return {
            row.master_id
            for row in assign_holdout_arms(df, seed).where("arm = 'control'").collect()
        }

    members_df = members(spark, 10_009)
    control_ids = get_control_ids(members_df, 1)
    assert (
        len(control_ids) == 1000
        and 440 < sum(key < "005000" for key in control_ids) < 560
    )
    assert get_control_ids(members_df.repartition(7), 1) == control_ids
    assert 60 < len(get_control_ids(members_df, 2) & control_ids) < 140


def test_empty_audience_returns_empty_results(spark, small_dir, output_dir):
    order_log = inputs.order_log(spark, small_dir)
    assert run_holdout(
        members(spark, 0), order_log, output_dir, date(2021, 6, 1)
    ).isEmpty()
