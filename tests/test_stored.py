from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.conf import RuntimeConfig

from patronage.sources.folders import HadoopFolder
from patronage.sources.scratch import materialize, new_scratch_path
from patronage.sources.stored import StoredTable
from tests.builders import frame
from tests.compare import assert_same_rows, sum_plan_metric


def test_replace_and_append(spark, output_dir):
    table = StoredTable(spark, output_dir, "t")
    assert not table.exists()
    table.append(spark.range(5))
    table.replace(table.read().filter("id < 2"))
    table.append(spark.range(7, 8), {"step": 3})
    assert_same_rows(table.read(), [(0,), (1,), (7,)])
    assert table.notes() == {"step": 3}
    assert table.unused_folders() == [f"{output_dir}/t/v00000001"]


def test_failed_write_preserves_previous_version(spark, output_dir):
    table = StoredTable(spark, output_dir, "t")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('on purpose'), id) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(1))
    assert_same_rows(table.read(), [(0,)])


def test_reading_uncommitted_table_raises(spark, output_dir):
    spark.range(2).write.parquet(f"{output_dir}/t/v00000001")
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output_dir, "t").read()


def test_empty_partitioned_table_preserves_schema(spark, output_dir):
    df = frame(spark, "day date, v int", [(date(2021, 1, 1), 1)])
    table = StoredTable(spark, output_dir, "t")
    for input_df in (df, df.filter("v = 0")):
        table.replace(input_df, partition_by=["day"])
        assert table.read().dtypes == df.dtypes
        assert_same_rows(table.read(), input_df)


def test_filter_prunes_partitions_across_versions(spark, output_dir):
    rows = [(date(2021, 1, 1 + v % 3), v) for v in range(12)]
    table = StoredTable(spark, output_dir, "t")
    for batch in (rows[:6], [], rows[6:]):
        table.append(frame(spark, "day date, v int", batch), partition_by=["day"])
    assert_same_rows(table.read(), rows)
    filtered_df = table.read().filter("day = DATE '2021-01-02'")
    assert sum_plan_metric(filtered_df, "Scan", "numOutputRows", "v") == 4
    assert_same_rows(filtered_df, rows[1::3])


def test_create_text_does_not_overwrite_existing_file(spark, output_dir):
    folder = HadoopFolder(spark, output_dir)
    folder.create_text("a", "ç")
    with pytest.raises(FileExistsError):
        folder.create_text("a", "other")
    assert folder.read_text("a") == "ç"


def test_scratch_data_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        RuntimeConfig, "get", lambda _, key, default: conf.get(key, default)
    )
    assert new_scratch_path(spark, "x").startswith(str(tmp_path))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "x")
