"""Tests for the predefined corpus queries on the sample datasets."""

import pytest
from pyspark.sql import functions as F

from patronage.llm import queries, queries_sql
from patronage.llm.__main__ import main
from patronage.llm.shards import SHARD_BYTES
from patronage.sources.stored import StoredTable
from tests.compare import assert_same_rows
from tests.llm.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "quality_verdicts",
        "jaccard_components",
        "jaccard_link_counts",
        "substring_dedup",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    result = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), medium_dir)


def test_tokenization_round_trips_every_document(spark, small_dir):
    assert (
        queries.sentence_pieces(spark, small_dir).agg(F.every("round_trip")).first()[0]
    )


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts = queries.quality_verdicts(spark, medium_dir)
    labeled_df = verdicts.filter("n_words >= 20").join(labels, "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


@pytest.mark.parametrize("query", [queries.target_likeness, queries.substring_dedup])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_dir, configure, query
):
    configure(SHARD_BYTES.key, 100_000)
    result = query(spark, small_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected, tolerance=0)


def test_cli_writes_query_result(spark, small_dir, output_dir):
    main(["token_counts", "--data", small_dir, "--output", output_dir])
    counts = StoredTable(spark, output_dir, "token_counts").read()
    assert counts.filter("n_tokens >= n_words AND n_unknown = 0").count() == 200
