"""Label customers using marketing-defined regex rules over the three-digit RFM code.

There are only 125 codes, so patterns are evaluated once per code rather than per customer.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import constant
from patronage.operators.lookups import join_lookup
from patronage.operators.rfm import NUM_QUINTILES, SCORE_COLUMNS
from patronage.schema import CUSTOMER_ID

_RFM_CODES = [
    "".join(map(str, code))
    for code in product(range(1, NUM_QUINTILES + 1), repeat=len(SCORE_COLUMNS))
]


def with_skip_reason(rules: DataFrame) -> DataFrame:
    """Add ``skip_reason``, which is null for valid rules."""
    try_compile_sql = "try_reflect('java.util.regex.Pattern', 'compile', code_pattern)"
    return rules.selectExpr(
        "*",
        f"""CASE WHEN scheme IS NULL THEN 'no_scheme'
                 WHEN code_pattern IS NULL THEN 'no_pattern'
                 WHEN segment_label IS NULL THEN 'no_label'
                 WHEN {try_compile_sql} IS NULL THEN 'invalid_pattern' END AS skip_reason""",
    )


def skipped_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid rules with their ``skip_reason``."""
    return with_skip_reason(rules).filter("skip_reason IS NOT NULL")


def label_by_rules(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one label per fully scored customer and scheme.

    Of the valid rules whose pattern matches anywhere in the code, the one with the lowest id takes
    precedence. If none matches, the code itself is the label.
    """
    matching_id_sql = "CASE WHEN rfm_code RLIKE code_pattern THEN rule_id END"
    labels = (
        with_skip_reason(rules)
        .filter("skip_reason IS NULL")
        .withColumn("rfm_code", F.explode(constant(_RFM_CODES, "array<string>")))
        .groupBy("scheme", "rfm_code")
        .agg(
            F.expr(
                f"coalesce(min_by(segment_label, {matching_id_sql}), rfm_code) AS segment_label"
            )
        )
    )
    # A null score produces a code of fewer than three digits, which the join drops.
    digits_sql = ", ".join(f"string({score})" for score in SCORE_COLUMNS)
    customer_codes = scored.selectExpr(
        CUSTOMER_ID, f"concat_ws('', {digits_sql}) AS rfm_code"
    )
    return join_lookup(customer_codes, labels, ["rfm_code"]).select(
        CUSTOMER_ID, *labels.columns
    )
