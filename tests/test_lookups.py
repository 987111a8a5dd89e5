from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from patronage.operators.key_filters import merge_changed_keys, split_by_keys
from patronage.operators.lookups import join_lookup
from patronage.session import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, KEY_FILTER_WORDS
from patronage.streaming.sinks import MicroBatchTable
from tests.builders import frame
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: half the rows are duplicates with key 0, and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 != 0 THEN id % 97 END AS k"
    return spark.range(0, 4000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "hot"),
        (0, "hot too"),
        (None, "none"),
        *((k, "cold") for k in range(1, 60)),
    ]
    return frame(spark, "k bigint, label string", rows)


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(facts, lookup, ["k"]))


def test_small_lookup_is_not_collected_to_driver(facts, lookup):
    with patch.object(type(lookup), "toArrow", side_effect=AssertionError("fetched")):
        assert_same_rows(join_lookup(facts, lookup, ["k"]), facts.join(lookup, "k"))


def test_micro_batch_cleans_up_staged_lookup(
    spark, facts, lookup, tmp_path, output_dir
):
    staged_files = []

    def enrich_batch(batch_df):
        joined = join_lookup(batch_df, lookup, ["k"])
        staged_files.extend(
            urlparse(file).path for file in joined.inputFiles() if "/lookup-" in file
        )
        return joined

    expected = join_lookup(facts, lookup, ["k"])
    facts.write.parquet(str(tmp_path / "facts"))
    stream = spark.readStream.schema(facts.schema).parquet(str(tmp_path / "facts"))
    assert_same_rows(
        MicroBatchTable(spark, output_dir, "t").follow(stream, enrich_batch), expected
    )
    assert staged_files and not any(Path(file).parent.exists() for file in staged_files)


@pytest.mark.parametrize("limit", [BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES])
def test_lookup_over_either_broadcast_limit_uses_sort_merge_join(
    facts, lookup, configure, limit
):
    configure(limit.key, 10)
    assert "SortMergeJoin" in get_physical_plan(join_lookup(facts, lookup, ["k"]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, configure, how):
    configure(BROADCAST_MAX_ROWS.key, 10)
    assert_same_rows(
        join_lookup(facts, lookup, ["k"], how), facts.join(lookup, "k", how)
    )


@pytest.mark.parametrize("hot", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(facts, lookup, configure, hot):
    configure(BROADCAST_MAX_ROWS.key, 10)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined = join_lookup(facts.replace(0, hot), lookup, ["k"], "left")
    key_partitions = joined.selectExpr("k", "spark_partition_id()").collect()
    assert len({partition for key, partition in key_partitions if key == hot}) >= 4


@pytest.mark.parametrize(
    "wide", ["space(2000)", "sequence(1, 300)", "array(space(2000))"]
)
def test_wide_lookup_is_computed_once_and_not_collected_to_driver(
    spark, facts, configure, wide
):
    configure(BROADCAST_MAX_BYTES.key, 50_000)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup = (
        spark.range(50)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id AS k", f"{wide} AS wide")
    )
    with patch.object(type(lookup), "toArrow", side_effect=AssertionError("fetched")):
        assert (
            join_lookup(facts, lookup, ["k"]).count() == facts.filter("k < 50").count()
        )
    assert row_counter.value == 50


@pytest.mark.parametrize("words", [1, 40, 4_000_000])
def test_key_filter_of_any_size_preserves_rows_and_has_no_false_negatives(
    spark, facts, configure, words
):
    configure(KEY_FILTER_WORDS.key, words)
    candidates_df, unmatched_df = split_by_keys(
        facts, spark.range(1, 30).selectExpr("int(id) AS k"), "k"
    )
    assert_same_rows(candidates_df.union(unmatched_df), facts)
    assert unmatched_df.filter("k BETWEEN 1 AND 29").isEmpty()


def test_unchanged_rows_bypass_merge(spark):
    def merge(existing_df, changes_df):
        assert existing_df.count() == 50
        return existing_df.union(changes_df).distinct()

    merged = merge_changed_keys(spark.range(100), spark.range(50, 101), "id", merge)
    assert_same_rows(merged, spark.range(101))
