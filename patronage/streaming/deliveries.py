"""Streaming ingestion of customer CSV files."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.ingest import accepted_lines, validate_lines, rejected_lines
from patronage.session import run_concurrently
from patronage.sources.deliveries import skipped_files, stream_lines
from patronage.sources.scratch import held
from patronage.sources.stored import store
from patronage.sources.tables import FILES_PER_BATCH
from patronage.streaming.sinks import MicroBatchTable, run_stream


def load_arriving_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append each file's lines exactly once to ``accepted_lines`` or ``quarantined_lines``.

    Lines are validated individually. Conflicts between records are not checked, because a later
    file could introduce new ones. ``skipped_files`` lists the hidden files in the input folder as
    of startup or the latest micro-batch.
    """
    accepted_table = MicroBatchTable(spark, output_dir, "accepted_lines")
    quarantine_table = MicroBatchTable(spark, output_dir, "quarantined_lines")

    def write_skipped_files() -> None:
        store(skipped_files(spark, input_dir), output_dir, "skipped_files")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(validate_lines(batch_df)) as validated_df:
            run_concurrently(
                spark,
                lambda: accepted_table.add(accepted_lines(validated_df), batch_id),
                lambda: quarantine_table.add(rejected_lines(validated_df), batch_id),
                write_skipped_files,
            )

    write_skipped_files()
    run_stream(
        stream_lines(spark, input_dir, files_per_batch),
        accepted_table,
        write_batch,
        interval,
    )
    return accepted_table.read()
