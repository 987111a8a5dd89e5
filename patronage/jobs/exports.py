"""CSV audience exports for a mailing system. Each export overwrites the previous one."""

from pyspark.sql import DataFrame

from patronage.schema import CUSTOMER_ID
from patronage.sources.exports import Export
from patronage.sources.stored import TableMetadata


def export_ids(
    audience: DataFrame, output_dir: str, name: str, notes: TableMetadata | None = None
) -> Export:
    """Export one audience as CSV files with the single column ``master_id``."""
    return Export(audience.sparkSession, output_dir, name).replace(
        audience.select(CUSTOMER_ID), notes
    )


def export_campaigns(members: DataFrame, output_dir: str) -> Export:
    """Export member ids partitioned by ``campaign_id``. Empty campaigns get no partition."""
    return _export_partitioned(
        members, output_dir, "campaign_audiences", ["campaign_id"]
    )


def export_campaign_changes(changes: DataFrame, output_dir: str) -> Export:
    """Export the ids to add and remove, partitioned by ``campaign_id`` and ``delta_type``."""
    return _export_partitioned(
        changes, output_dir, "audience_changes", ["campaign_id", "delta_type"]
    )


def _export_partitioned(
    df: DataFrame, output_dir: str, name: str, partition_cols: list[str]
) -> Export:
    # Rebalancing coalesces a small audience into one file and splits a large one into several.
    rebalanced = df.select(*partition_cols, CUSTOMER_ID).hint(
        "rebalance", *partition_cols
    )
    return Export(df.sparkSession, output_dir, name).replace(
        rebalanced, partition_by=partition_cols
    )
