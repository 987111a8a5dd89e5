"""Document quality rules, with failures recorded as a bitmask.

Scanning the text is the expensive step, so it happens once: ``compute_quality_metrics`` records each
document's metrics and one bit per failed rule. A policy is a versioned mask over those bits, so
evaluating another policy or running a rule ablation needs only the stored metrics.
This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    split_words,
)

REPEAT_WINDOW = 8

# Failure condition for each rule. Append only: a rule's position is its bit in stored metrics.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capital_runs > 50 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "unfinished_lines": "100 * n_unfinished_lines > 80 * n_lines",
}

# A line counts as finished if it ends with one of these characters.
_TERMINAL_PUNCTUATION = list(".!?\"')»”。！？")


def rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - RULES.keys():
        raise ValueError(f"Unknown quality rules: {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return F.col("failure_bits").bitwiseAND(rule_mask(self.rules))

    def keeps(self) -> Column:
        return self.violations() == 0


MINIMAL = QualityPolicy(1, ("too_few_words", "repeated_passages"))
STANDARD = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "small_vocabulary",
    ),
)
PROSE_ONLY = QualityPolicy(3, (*STANDARD.rules, "unfinished_lines"))
POLICIES = (MINIMAL, STANDARD, PROSE_ONLY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``docs``.

    Null text is treated as empty and fails ``too_few_words``. Ids are passed through unchanged, so
    they may be null or duplicated. Other columns are ignored.
    """
    return _measure_and_flag(docs, F.col("doc_id"))


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add ``policy_version`` and the boolean ``kept`` column to the quality metrics."""
    return metrics_df.withColumns(
        {"policy_version": F.lit(policy.version), "kept": policy.keeps()}
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged and without a shuffle."""
    metrics_df = _measure_and_flag(docs, F.struct("*").alias("document"))
    return metrics_df.filter(policy.keeps()).select("document.*")


def rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule under each policy. Empty input returns no rows.

    ``failing_documents`` counts documents that fail the rule. ``decided_documents`` and
    ``decided_words`` cover those that fail no other rule in the policy: disabling an ``enforced``
    rule would retain them, and enabling an unenforced rule would drop them. ``always_with`` is the
    bitmask of the other rules that fail whenever this one does.
    """
    failure_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.lit(rule_mask([rule])).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = "failure_bits & bit != 0"
    fails_only_rule = f"{fails_rule} AND violations & ~bit = 0"
    return (
        failure_counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            F.expr("sum(if(violations = 0, documents, 0)) AS kept_documents"),
            F.expr(f"sum(if({fails_rule}, documents, 0)) AS failing_documents"),
            F.expr(f"sum(if({fails_only_rule}, documents, 0)) AS decided_documents"),
            F.expr(f"sum(if({fails_only_rule}, words, 0)) AS decided_words"),
            F.expr(
                f"bit_and(failure_bits & ~bit) FILTER (WHERE {fails_rule}) AS always_with"
            ),
        )
    )


def _measure_and_flag(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(text, split_words(text).alias("words"), lines.alias("lines"))
    # Emit the metrics from a generator so that downstream filters do not recompute them.
    metrics_df = docs.select(passthrough_col, text_or_empty().alias("text")).select(
        "*", F.inline(F.transform(F.array(parts), _metrics_struct))
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    return metrics_df.drop("text").withColumn("failure_bits", F.expr(bitmask_sql))


def _metrics_struct(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    non_alpha_pattern = (
        rf"[{WHITESPACE_CHARS}][^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
    )

    def is_unfinished(line: Column) -> Column:
        return ~F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(
            _TERMINAL_PUNCTUATION
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_unfinished_lines": F.size(F.filter(lines, is_unfinished)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(non_alpha_pattern)
        ),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the same text.

    A hash check short-circuits texts with no duplicate n-grams. For the remaining texts, the
    n-grams are sorted and compared as strings.
    """
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        starts = F.sequence(F.lit(1), n_ngrams)
        return F.transform(
            starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda ngram, start: F.xxhash64(ngram))
    ngrams = map_ngrams(
        lambda ngram, start: F.struct(
            F.concat_ws(" ", ngram).alias("words"), start.alias("at")
        )
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
