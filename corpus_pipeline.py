"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read by the
next stage, so no stage is recomputed and losing an executor only retries its running tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.credentials import redact_secrets
from patronage.llm.jaccard import remove_near_duplicates
from patronage.llm.mixing import mix_documents
from patronage.llm.piece_model import PieceModel
from patronage.llm.quality import filter_by_policy
from patronage.llm.queries import TRAINING_MIX
from patronage.llm.sentence_pieces import with_round_trip
from patronage.llm.text import text_or_empty
from patronage.sources.scratch import stage_as_parquet
from patronage.sources.tables import read_raw_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the default quality policy.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped.
    """
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Clusters use five-word shingles and a Jaccard similarity threshold of 0.8. Rows with no id or
    no words are kept, and rows that share an id are kept or dropped together.
    """
    return remove_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the training mix.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return mix_documents(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether they decode to the original.

    Null text produces no token ids.
    """
    decoded = with_round_trip(docs, PieceModel.load())
    validation_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded_text") == text_or_empty(),
    }
    return decoded.withColumns(validation_columns).drop("text", "decoded_text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input gives an empty result."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
