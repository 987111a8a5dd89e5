"""Queries that build and export campaign audiences."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.text import contains_any
from patronage.jobs.exports import export_campaign_changes, export_campaigns, export_ids
from patronage.jobs.holdouts import run_holdout
from patronage.operators import audiences
from patronage.plans import inputs
from patronage.schema import CUSTOMER_ID, INTERESTS
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize, new_scratch_path


def loyal_women_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champions and loyal customers interested in women's products and export their IDs."""
    members = audiences.LOYAL_WOMEN.members(
        inputs.load_segmented_customers(spark, data_dir)
    )
    export_ids(members, new_scratch_path(spark, "audiences"), "loyal_women")
    return members


def men_children_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hibernating, can't-lose and new customers with men's or children's interests."""
    return audiences.MEN_CHILDREN.members(
        inputs.load_segmented_customers(spark, data_dir)
    )


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every campaign and export each audience to its own directory."""
    members = audiences.campaign_members(
        inputs.load_segmented_customers(spark, data_dir),
        inputs.campaigns(spark, data_dir),
    )
    export_campaigns(members, new_scratch_path(spark, "audiences"))
    return members.select("campaign_id", CUSTOMER_ID, "segment")


def campaign_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases of the treatment and holdout groups; export only the treatment group."""
    members = audiences.campaign_members(
        inputs.load_segmented_customers(spark, data_dir),
        inputs.campaigns(spark, data_dir),
    )
    orders = inputs.order_log(spark, data_dir)
    return run_holdout(
        members, orders, new_scratch_path(spark, "holdout"), inputs.ANALYSIS_DATE
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise overlap between campaign audiences to avoid contacting customers twice."""
    return audiences.campaign_overlap(
        inputs.load_segmented_customers(spark, data_dir),
        inputs.campaigns(spark, data_dir),
    )


def audience_delta_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each audience's additions and removals after applying the change feed."""
    campaigns = inputs.campaigns(spark, data_dir)
    old_members, new_members = run_concurrently(
        spark,
        lambda: audiences.campaign_members(
            inputs.load_segmented_customers(spark, data_dir), campaigns
        ),
        lambda: audiences.campaign_members(
            inputs.load_segmented_after_updates(spark, data_dir), campaigns
        ),
    )
    changes = materialize(audiences.audience_changes(old_members, new_members))
    export_campaign_changes(changes, new_scratch_path(spark, "audiences"))
    return changes


def target_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a win-back audience of lapsed frequent buyers with women's or men's interests."""
    win_back = audiences.Audience(
        segments=("at_Risk", "cant_loose"), words=("KADIN", "ERKEK")
    )
    return win_back.members(inputs.load_segmented_customers(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the men's and children's audience to CSV and read it back as a consumer would."""
    members = men_children_audience_job(spark, data_dir)
    return export_ids(
        members, new_scratch_path(spark, "audiences"), "men_children"
    ).read()


def join_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer segments to the interests in the customer table on customer ID."""
    segments = inputs.load_segmented_customers(spark, data_dir).select(
        CUSTOMER_ID, "segment"
    )
    return segments.join(
        inputs.customers(spark, data_dir).select(CUSTOMER_ID, INTERESTS), CUSTOMER_ID
    )


def interest_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer's interests match each of the two predefined audiences."""
    return inputs.customers(spark, data_dir).select(
        CUSTOMER_ID,
        contains_any(INTERESTS, audiences.LOYAL_WOMEN.words).alias("women"),
        contains_any(INTERESTS, audiences.MEN_CHILDREN.words).alias("men_or_children"),
    )
