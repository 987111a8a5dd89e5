"""Predefined corpus queries that take ``(spark, data_dir)`` and read Parquet tables."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.credentials import STRONG_DETECTORS, find_secrets
from patronage.llm.fingerprints import find_edit_duplicates
from patronage.llm.jaccard import JaccardJoin
from patronage.llm.lm_scoring import cross_entropy_difference
from patronage.llm.mixing import MixConfig, Source, plan_mix
from patronage.llm.piece_model import PieceModel
from patronage.llm.quality import (
    MINIMAL,
    apply_policy,
    compute_quality_metrics,
    rule_ablations,
)
from patronage.llm.sentence_pieces import with_round_trip
from patronage.llm.shingles import SimilarityConfig
from patronage.llm.substrings import remove_duplicate_substrings
from patronage.llm.text import text_or_empty, split_words
from patronage.llm.token_counts import COUNT_COLUMNS, WordPieces, with_token_counts
from patronage.sources.tables import read_raw_table


def _cyclic_source_weights(sources: Sequence[Source]) -> list[float]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


TRAINING_MIX = MixConfig(_cyclic_source_weights, volume=1.5, max_epochs=2)
CLOSE_COPIES = SimilarityConfig(shingle_words=4, percent=85)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return with_round_trip(_read_documents(spark, data_dir), PieceModel.load()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        (F.col("decoded_text") == text_or_empty()).alias("round_trip"),
    )


def edit_distance_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, finding candidates by fingerprint and verifying by edit distance."""
    return find_edit_duplicates(_read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens, for budgeting a training run."""
    tokenizer = WordPieces.from_piece_model(PieceModel.load())
    return with_token_counts(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id", *COUNT_COLUMNS
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower is closer."""
    target_df = read_raw_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(_read_documents(spark, data_dir), target_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits, and minimal and standard policy results."""
    results_df = apply_policy(compute_quality_metrics(_read_documents(spark, data_dir)))
    return results_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~MINIMAL.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by toggling each rule under each policy version."""
    return rule_ablations(compute_quality_metrics(_read_documents(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    return plan_mix(_read_documents(spark, data_dir), TRAINING_MIX)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates by Jaccard similarity."""
    return JaccardJoin(_read_documents(spark, data_dir), CLOSE_COPIES).components()


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct matches."""
    return JaccardJoin(_read_documents(spark, data_dir)).link_counts()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    A strong span covers its detector's full match, so an assignment starts at the variable name.
    ``base_sha256`` and its alias ``base_match_sha256`` are the hash of the strong spans.
    """

    def expand_strong_span(span: Column) -> Column:
        start = F.when(span["strong"], span["match_start"]).otherwise(span["start"])
        return span.withField("start", start)

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, expand_strong_span))
        formatted = F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strong_spans = F.filter("secrets", lambda span: span["strong"])
    return find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            count_secrets(detector.kind).alias(f"n_{detector.kind}")
            for detector in STRONG_DETECTORS
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.sha2(format_spans(strong_spans), 256).alias("base_match_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings duplicated from earlier documents."""
    deduplicated_text = F.concat_ws(" ", split_words(F.col("kept_text")))
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(deduplicated_text, 256).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")
