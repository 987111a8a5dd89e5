"""Campaign audiences: customers selected by segment and interest keywords.

Keywords are matched as plain substrings of the interest text, so COCUK also matches MINICOCUK.
Segment before filtering: quintiles must be computed over the whole customer base.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.functions.text import contains_any
from patronage.operators.lookups import Lookup
from patronage.operators.shaping import inline_sql, filter_without_pushdown
from patronage.schema import CUSTOMER_ID, INTERESTS
from patronage.sources.scratch import materialize

_CAMPAIGNS_PER_SCAN = 64
_SHORT_WORD_LIST = 8


@dataclass(frozen=True)
class Audience:
    """Customers in any of ``segments`` whose interests contain any of ``words``."""

    segments: tuple[str, ...]
    words: tuple[str, ...]

    def members(self, segmented_df: DataFrame) -> DataFrame:
        interest_matches = segmented_df.filter(contains_any(INTERESTS, self.words))
        segment_predicate = (
            " OR ".join(f"segment = {literal(name)}" for name in self.segments)
            or "false"
        )
        return filter_without_pushdown(interest_matches, segment_predicate).select(
            CUSTOMER_ID, "segment", INTERESTS
        )


# Predefined audiences. KADIN, COCUK and ERKEK are the women's, children's and men's categories.
LOYAL_WOMEN = Audience(("champions", "loyal_customers"), ("KADIN",))
MEN_CHILDREN = Audience(
    ("hibernating", "cant_loose", "new_customers"), ("COCUK", "ERKEK")
)


def campaign_members(segmented_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each row of ``segmented_df`` once per campaign that targets it, in a single scan."""
    campaign_lookup = Lookup(
        campaigns.filter("interest_words IS NOT NULL").selectExpr(
            "campaign_id",
            "filter(interest_words, word -> word != '') AS _words",
            "explode(array_distinct(target_segments)) AS segment",
        )
    )
    candidates = campaign_lookup.attach_to(segmented_df, ["segment"], "left")
    return filter_without_pushdown(
        candidates, _contains_any_word_sql(campaign_lookup)
    ).drop("_words")


def campaign_overlap(segmented_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the shared member count and Jaccard index for each pair of overlapping campaigns.

    Customers are pre-aggregated to a count per set of campaigns they belong to. The overlap
    matrix is then a grouped aggregation over those sets, with one sum per campaign.
    """
    profiles = segmented_df.groupBy("segment", INTERESTS).agg(
        F.expr("count(*) AS customers")
    )
    memberships = materialize(
        campaign_members(profiles, campaigns)
        .groupBy(*profiles.columns)
        .agg(F.expr("sort_array(collect_list(campaign_id)) AS campaign_ids"))
        .groupBy("campaign_ids")
        .agg(F.expr("sum(customers) AS customers"))
    ).selectExpr("*", "explode(campaign_ids) AS campaign_id_a")
    by_campaign = memberships.groupBy("campaign_id_a")
    audience_size = F.expr("sum(customers) AS members_a")

    def compute_batch_overlap(batch: tuple[tuple[int, int], ...]) -> DataFrame:
        overlap_rows = [
            {
                "campaign_id_b": f"{campaign_id}L",
                "members_b": f"{member_count}L",
                "shared_members": f"sum(if(array_contains(campaign_ids, {campaign_id}L), customers, 0))",
            }
            for campaign_id, member_count in batch
        ]
        return by_campaign.agg(audience_size, F.expr(inline_sql(overlap_rows)))

    batches = list(
        batched(by_campaign.agg(audience_size).toLocalIterator(), _CAMPAIGNS_PER_SCAN)
    )
    overlap_matrix = reduce(
        DataFrame.unionAll, map(compute_batch_overlap, batches or [((0, 0),)])
    )
    return overlap_matrix.filter(
        "campaign_id_a < campaign_id_b AND shared_members > 0"
    ).selectExpr(
        "campaign_id_a",
        "campaign_id_b",
        "members_a",
        "members_b",
        "shared_members",
        "shared_members / (members_a + members_b - shared_members) AS overlap_share",
    )


def audience_changes(old_members: DataFrame, new_members: DataFrame) -> DataFrame:
    """Return the members added and removed between the old and new campaign audiences."""
    keys = ("campaign_id", CUSTOMER_ID)
    return (
        old_members.selectExpr(*keys, "-1 AS step")
        .unionAll(new_members.selectExpr(*keys, "1 AS step"))
        .groupBy(*keys)
        .agg(
            F.expr(
                "CASE sum(step) WHEN 1 THEN 'add' WHEN -1 THEN 'remove' END AS delta_type"
            )
        )
        .filter("delta_type IS NOT NULL")
    )


def _contains_any_word_sql(campaign_lookup: Lookup) -> str:
    """Return a SQL predicate that checks whether the interests contain any campaign keyword.

    Short lists are unrolled into an OR chain because ``exists`` does not support codegen.
    """
    if not campaign_lookup.frame.filter(F.size("_words") > _SHORT_WORD_LIST).isEmpty():
        return f"exists(_words, word -> contains({INTERESTS}, word))"
    return " OR ".join(
        f"contains({INTERESTS}, get(_words, {i}))" for i in range(_SHORT_WORD_LIST)
    )
