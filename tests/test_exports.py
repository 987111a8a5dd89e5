"""Tests for CSV exports, read as an external consumer would read them."""

import csv
from pathlib import Path

import pytest

from patronage.jobs.exports import export_campaign_changes, export_campaigns, export_ids
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.interruptions import stopped_before_commit


def read_exported_ids(folder):
    """Return the sorted IDs from all CSV files under a folder, recursively."""
    files = (path.read_text().splitlines() for path in Path(folder).rglob("*.csv"))
    return sorted(row["master_id"] for lines in files for row in csv.DictReader(lines))


def audience(spark, *ids):
    return frame(spark, "master_id string", [(key,) for key in ids])


def test_second_export_overwrites_first_in_same_folder(spark, output_dir):
    export_ids(audience(spark, "earlier", " padded "), output_dir, "ids")
    export = export_ids(audience(spark, " padded ", 'a,"b"'), output_dir, "ids")
    assert read_exported_ids(f"{output_dir}/ids") == [" padded ", 'a,"b"']
    assert spark.read.csv(f"{output_dir}/ids", header=True).count() == 2
    assert_same_rows(export.read(), [(" padded ",), ('a,"b"',)])
    assert read_exported_ids(f"{output_dir}/_exports") == [" padded ", "earlier"]

    assert export_ids(audience(spark), output_dir, "ids").read().isEmpty()
    assert read_exported_ids(f"{output_dir}/ids") == []


def test_interrupted_export_preserves_previous_export(spark, output_dir):
    export_ids(audience(spark, "earlier"), output_dir, "ids")
    with stopped_before_commit("ids"):
        export_ids(audience(spark, "later"), output_dir, "ids")
    assert read_exported_ids(f"{output_dir}/ids") == ["earlier"]


def test_export_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    (tmp_path / "ids" / "theirs.csv").write_text("master_id\ntheirs\n")
    with pytest.raises(FileExistsError):
        export_ids(audience(spark, "ours"), str(tmp_path), "ids")
    assert read_exported_ids(tmp_path) == ["theirs"]


def test_export_partitions_by_campaign_and_drops_stale_partitions(spark, output_dir):
    members = frame(spark, "campaign_id bigint, master_id string", [(1, "a"), (2, "b")])
    export_campaigns(members, output_dir)
    export_campaigns(members.filter("campaign_id = 2"), output_dir)
    folder = Path(output_dir, "campaign_audiences")
    assert [path.name for path in folder.glob("campaign*")] == ["campaign_id=2"]
    assert read_exported_ids(folder) == ["b"]


def test_campaign_changes_are_partitioned_by_delta_type(spark, output_dir):
    schema = "campaign_id bigint, master_id string, delta_type string"
    export_campaign_changes(
        frame(spark, schema, [(1, "a", "add"), (1, "b", "remove")]), output_dir
    )
    assert read_exported_ids(
        f"{output_dir}/audience_changes/campaign_id=1/delta_type=remove"
    ) == ["b"]
