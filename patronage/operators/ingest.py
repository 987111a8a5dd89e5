"""Validate and parse the lines of a delivery (see ``patronage.sources.deliveries``).

A line is rejected with the first reason that applies:

- ``bad_header``: the file's header is malformed or does not list each summary column exactly once
- ``bad_shape``: a stray or unclosed quote, or a field count that differs from the header's
- ``no_id``, ``bad_number``, ``bad_date``: a missing key, or a value that cannot be parsed
- ``conflict``: another valid line, in any file, has different values for the same customer

Empty lines are neither accepted nor rejected, and identical customer records are deduplicated.

A header is validated like any other line and always fails. It is indistinguishable from a later
duplicate of itself, so reports exclude exactly one ``header_copy`` per file.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.cleaning import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_date_strict,
    parse_number_strict,
)
from patronage.functions.csv_fields import (
    field_value_sql,
    is_well_formed,
    split_raw_fields,
)
from patronage.functions.sql_text import literal
from patronage.operators.key_filters import split_by_keys
from patronage.operators.lookups import join_lookup
from patronage.operators.shaping import share
from patronage.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_ID,
    EXTRAS,
    ORDER_DATE_COLUMNS,
    SUMMARY_COLUMNS,
)
from patronage.sources.scratch import materialize, stage_as_parquet


@dataclass(frozen=True)
class Intake:
    """A validated delivery: the resulting ``customers`` and the outcome of every line.

    ``failed_lines`` is the subset of ``lines`` that was not accepted. Only lines that match a Bloom
    filter of the conflicting ids are joined to those ids, so all other line text avoids a shuffle.
    """

    customers: DataFrame
    lines: DataFrame
    failed_lines: DataFrame

    @classmethod
    def of(cls, delivery: DataFrame, extra_columns: bool = False) -> "Intake":
        validated_df = stage_as_parquet(
            validate_lines(delivery, extra_columns), "checked-lines"
        )
        valid_df = validated_df.filter("outcome = 'accepted'")
        # A customer's records are identical if min equals max; both aggregates combine map-side.
        values_sql = (
            f"struct({', '.join(c for c in SUMMARY_COLUMNS if c != CUSTOMER_ID)})"
        )
        versions_df = stage_as_parquet(
            valid_df.groupBy(CUSTOMER_ID)
            .agg(
                F.expr(f"min({values_sql}) AS least"),
                F.expr(f"max({values_sql}) AS greatest"),
            )
            .selectExpr(CUSTOMER_ID, "least.*", "least != greatest AS disputed"),
            "customer-versions",
        )
        customers = versions_df.filter("NOT disputed").drop("disputed")
        if extra_columns:
            customers = customers.join(
                _collect_extras_by_customer(valid_df), CUSTOMER_ID, "left"
            )

        conflicts_df = versions_df.filter("disputed").select(CUSTOMER_ID, "disputed")
        candidates_df, conflict_free_df = split_by_keys(
            valid_df, conflicts_df, CUSTOMER_ID
        )
        flagged_df = candidates_df.join(conflicts_df, CUSTOMER_ID, "left").withColumn(
            "outcome", F.expr("if(disputed, 'conflict', outcome)")
        )
        columns = ["file_name", "line_text", "header_copy", "outcome"]
        invalid_df = validated_df.filter("outcome != 'accepted'")
        possible_failures_df = invalid_df.select(columns).unionAll(
            flagged_df.select(columns)
        )
        failed_df = possible_failures_df.filter("outcome != 'accepted'")
        return cls(
            customers,
            possible_failures_df.unionAll(conflict_free_df.select(columns)),
            failed_df,
        )


def validate_lines(delivery: DataFrame, extra_columns: bool = False) -> DataFrame:
    """Return every line with its parsed values and ``outcome``, without checking for conflicts.

    With ``extra_columns``, also include the names and string values of any additional fields.
    """
    lines = _split_lines(
        join_lookup(
            delivery,
            _resolve_file_layouts(delivery, extra_columns),
            ["file_name"],
            "left",
        )
    )
    raw_fields_df = lines.selectExpr(
        "*",
        *(f"get(fields, positions[{i}]) AS {c}" for i, c in enumerate(SUMMARY_COLUMNS)),
    )
    values_df = raw_fields_df.withColumns(
        {c: F.expr(field_value_sql(c)) for c in SUMMARY_COLUMNS}
    )
    parsers = {c: parse_number_strict(c) for c in AMOUNT_COLUMNS} | {
        c: parse_date_strict(c) for c in ORDER_DATE_COLUMNS
    }
    typed_df = values_df.withColumns(
        {f"typed_{c}": parser for c, parser in parsers.items()}
    )

    def any_parse_failure_sql(columns: tuple[str, ...]) -> str:
        return " OR ".join(f"{c} IS NOT NULL AND typed_{c} IS NULL" for c in columns)

    extra_value_sql = field_value_sql("get(fields, place.position)")
    extras_sql = f"transform(extra_places, place -> struct(place.name, {extra_value_sql} AS value))"
    return typed_df.selectExpr(
        "file_name",
        "line_text",
        "at_start AND xxhash64(line_text) = header_hash AS header_copy",
        *(f"typed_{c} AS {c}" if c in parsers else c for c in SUMMARY_COLUMNS),
        f"""CASE WHEN line_text = '' THEN 'empty'
                 WHEN positions IS NULL THEN 'bad_header'
                 WHEN NOT sound OR size(fields) != width THEN 'bad_shape'
                 WHEN {CUSTOMER_ID} IS NULL THEN 'no_id'
                 WHEN {any_parse_failure_sql(AMOUNT_COLUMNS)} THEN 'bad_number'
                 WHEN {any_parse_failure_sql(ORDER_DATE_COLUMNS)} THEN 'bad_date'
                 ELSE 'accepted' END AS outcome""",
        *([f"{extras_sql} AS {EXTRAS}"] if extra_columns else []),
    )


def get_passthrough_columns(customers: DataFrame) -> list[str]:
    """Return the extras column name in a list, or an empty list if it was not loaded."""
    return [EXTRAS] if EXTRAS in customers.columns else []


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("outcome = 'accepted'").select(
        "file_name", *SUMMARY_COLUMNS
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected data lines to quarantine, with their file, text and ``reason``."""
    # Only header copies must share a window partition. Salt the rest by source partition to avoid skew.
    salted_df = validated_df.filter("outcome NOT IN ('accepted', 'empty')").selectExpr(
        "*", "if(header_copy, -1, spark_partition_id()) AS batch"
    )
    return (
        salted_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY file_name, batch ORDER BY 1) AS n"
        )
        .filter("NOT header_copy OR n > 1")
        .selectExpr("file_name", "line_text", "outcome AS reason")
    )


def count_outcomes_by_file(validated_df: DataFrame) -> DataFrame:
    """Count data lines per file and outcome."""
    return (
        validated_df.groupBy("file_name", "outcome")
        .agg(F.expr("count(*) - int(bool_or(header_copy)) AS line_count"))
        .filter("line_count > 0")
        .withColumn("file_share", share("line_count", "file_name"))
    )


def infer_column_types(delivery: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    An integer column with nulls is inferred as double. Malformed lines are ignored. Values are
    first aggregated by the line's field count, to avoid joining every line to its header.
    """
    headers_df = materialize(_parse_headers(delivery))
    weighted_df = delivery.selectExpr(
        "file_name", "line_text", "1L AS weight"
    ).unionAll(headers_df.selectExpr("file_name", "line_text", "-1L AS weight"))
    fields_df = _split_lines(weighted_df).selectExpr(
        "file_name",
        "weight",
        "size(fields) AS width",
        "posexplode(CASE WHEN sound THEN fields END) AS (i, field)",
    )
    count_conditions = {
        "value_count": "value IS NOT NULL",
        "null_count": "value IS NULL",
        "non_integers": f"value NOT RLIKE {literal(INTEGER_PATTERN)}",
        "non_numbers": f"value NOT RLIKE {literal(NUMBER_PATTERN)}",
    }
    counts_df = (
        fields_df.selectExpr("*", f"{field_value_sql('field')} AS value")
        .groupBy("file_name", "width", "i")
        .agg(
            *(
                F.expr(f"sum(if({condition}, weight, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    columns_df = headers_df.selectExpr(
        "file_name", "width", "posexplode(names) AS (i, column_name)"
    )
    return (
        columns_df.join(counts_df, ["file_name", "width", "i"], "left")
        .fillna(0, list(count_conditions))
        .selectExpr(
            "file_name",
            "i + 1 AS column_position",
            "column_name",
            """CASE WHEN value_count = 0 THEN NULL
                    WHEN non_integers + null_count = 0 THEN 'bigint'
                    WHEN non_numbers = 0 THEN 'double'
                    ELSE 'string' END AS inferred_type""",
            "value_count",
            "null_count",
        )
    )


def _collect_extras_by_customer(lines: DataFrame) -> DataFrame:
    """Collect each customer's extra fields, keeping the minimum value per field.

    The result is a map because header names may differ only in case.
    """
    return (
        lines.selectExpr(CUSTOMER_ID, f"inline({EXTRAS}) AS (name, value)")
        .groupBy(CUSTOMER_ID, "name")
        .agg(F.expr("min(value) AS value"))
        .groupBy(CUSTOMER_ID)
        .agg(
            F.expr(
                f"map_from_entries(sort_array(collect_list((name, value)))) AS {EXTRAS}"
            )
        )
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Add the raw ``fields`` and a ``sound`` flag that marks well-formed, non-empty lines."""
    split_df = lines.withColumn("fields", split_raw_fields("line_text"))
    return split_df.withColumn(
        "sound", is_well_formed("line_text", "fields") & F.expr("line_text != ''")
    )


def _parse_headers(delivery: DataFrame, keep_text_condition: str = "true") -> DataFrame:
    """Return each file's first line with ``header_hash``, ``width`` and ``names`` (null if malformed).

    Lines that fail ``keep_text_condition`` keep only their hash. They collapse into one group per
    file in a hash aggregate, so only the few remaining lines are shuffled or sorted.
    """
    first_lines_df = (
        delivery.filter("at_start")
        .selectExpr("*", "monotonically_increasing_id() AS read_order")
        .groupBy(
            "file_name",
            F.expr(f"if({keep_text_condition}, line_text, NULL) AS spelled"),
        )
        .agg(
            F.expr("min(read_order) AS read_order"),
            F.expr("min_by(xxhash64(line_text), read_order) AS line_hash"),
        )
        .groupBy("file_name")
        .agg(
            F.expr("min_by(spelled, read_order) AS line_text"),
            F.expr("min_by(line_hash, read_order) AS header_hash"),
        )
    )
    names_sql = f"transform(fields, field -> {field_value_sql('field')})"
    return _split_lines(first_lines_df).selectExpr(
        *first_lines_df.columns,
        "size(fields) AS width",
        f"if(sound, {names_sql}, NULL) AS names",
    )


def _resolve_file_layouts(delivery: DataFrame, extra_columns: bool) -> DataFrame:
    """Return each file's column positions, compact enough to broadcast for a million files."""
    required_names = [literal(column) for column in SUMMARY_COLUMNS]
    valid_header_sql = " AND ".join(
        f"size(array_remove(names, {name})) = width - 1" for name in required_names
    )
    positions_sql = ", ".join(
        f"int(array_position(names, {name})) - 1" for name in required_names
    )
    indexed_names_sql = (
        "transform(names, (name, i) -> named_struct('name', name, 'position', i))"
    )
    extra_positions_sql = f"filter({indexed_names_sql}, place -> place.name NOT IN ({', '.join(required_names)}))"
    return _parse_headers(
        delivery, f"contains(line_text, {literal(CUSTOMER_ID)})"
    ).selectExpr(
        "file_name",
        "width",
        "header_hash",
        f"CASE WHEN {valid_header_sql} THEN array({positions_sql}) END AS positions",
        *([f"{extra_positions_sql} AS extra_places"] if extra_columns else []),
    )
