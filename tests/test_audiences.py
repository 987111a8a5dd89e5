import pytest

from patronage.operators import audiences
from patronage.operators.audiences import Audience, campaign_members, campaign_overlap
from patronage.schema import INTERESTS
from patronage.session import BROADCAST_MAX_ROWS
from tests.builders import frame
from tests.compare import assert_same_rows

CAMPAIGN_SCHEMA = (
    "campaign_id bigint, target_segments array<string>, interest_words array<string>"
)


@pytest.fixture
def segmented(spark):
    rows = [
        ("a", "champions", "[KADINCANTA, KOSU]"),
        ("b", "champions", "[KADINCANTA, KOSU]"),
        ("c", "promising", "[KOSU]"),
        ("d", "champions", None),
        ("e", None, "[KOSU]"),
    ]
    return frame(spark, f"master_id string, segment string, {INTERESTS} string", rows)


@pytest.mark.parametrize(("other_words", "broadcast_rows"), [(0, 99), (50, 99), (0, 0)])
def test_members_are_unique_for_any_word_list_and_join_strategy(
    spark, segmented, configure, other_words, broadcast_rows
):
    configure(BROADCAST_MAX_ROWS.key, broadcast_rows)
    words = [*(f"word {i}" for i in range(other_words)), None, "KADIN", "KOSU", "KOSU"]
    rows = [
        (1, ["champions", None, "champions"], words),
        (2, ["promising"], [""]),
        (3, [], None),
    ]
    members = campaign_members(segmented, frame(spark, CAMPAIGN_SCHEMA, rows))
    assert_same_rows(members.select("campaign_id", "master_id"), [(1, "a"), (1, "b")])


def test_overlap_handles_campaigns_spanning_multiple_scans(
    spark, segmented, monkeypatch
):
    monkeypatch.setattr(audiences, "_CAMPAIGNS_PER_SCAN", 2)
    rows = [
        (1, ["champions"], ["KADIN"]),
        (2, ["promising"], ["KOSU"]),
        (3, ["champions", "promising"], ["KOSU"]),
    ]
    overlap = campaign_overlap(segmented, frame(spark, CAMPAIGN_SCHEMA, rows))
    assert_same_rows(overlap, [(1, 3, 2, 3, 2, 2 / 3), (2, 3, 1, 3, 1, 1 / 3)])


def test_overlap_is_empty_without_campaigns(spark, segmented):
    assert campaign_overlap(segmented, frame(spark, CAMPAIGN_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "audience", [Audience((), ("KOSU",)), Audience(("champions",), ())]
)
def test_audience_without_segments_or_words_is_empty(segmented, audience):
    assert audience.members(segmented).isEmpty()
