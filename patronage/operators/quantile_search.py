"""Find the rows at given positions of a sort order by iterative histogram refinement.

1. The first scan counts rows in narrow value buckets (``band``). Cumulative counts identify the
   ranges that contain a target position; the others are discarded.
2. Each subsequent scan splits only those ranges: into 4,096 slices or, if all values are equal, by
   the next bytes of the tie-break key. Sufficiently small ranges are sorted directly.

Two scans resolve millions of distinct values, and each extra scan thousands of times as many.
Only counts are shuffled, with map-side aggregation, so frequent values and large groups do not
cause skew. Ties that are small within each group can add up to most of the table, so they are
pruned by short key prefixes before being sorted.

A series is one column (``measure``) within one group. Each of its ranges covers the ``size`` rows
with values from ``low`` to ``high`` and key prefix ``stem``; ``before`` of the series' ``total``
rows precede them. A range is resolved (``settled``) once its rows have the same value and key, or
its size is within the allowed rank error.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted
from patronage.operators.lookups import Lookup
from patronage.operators.shaping import inline_sql
from patronage.session import QUANTILE_SORT_ROWS

_SLICES = 4096
_KEY_BYTES_PER_SCAN = 3

# Limits for a "crowded" search, where the unresolved tied rows across all groups exceed what an
# ungrouped search would sort. Each task counts fewer prefixes per tie and sorts only very small ties.
_CROWDED_KEY_BYTES = 2
_CROWDED_SORT_ROWS = 256

# Maps a value to a log-scale bucket 0.25% wide. The offset exceeds the logarithm of any double, so
# bucket indexes are monotonic across zero, and there are at most 1.2 million of them.
_BAND = "coalesce(int(sign(value) * (ln(abs(value)) + 750) * 400), 0)"

_SHARED_BYTES = """substring(first_key, 1, array_max(filter(
    sequence(0, length(first_key)), n -> startswith(last_key, substring(first_key, 1, n)))))"""


def locate(
    frame: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[Fraction],
    tiebreaks: Mapping[str, str],
    rank_error: float = 0.0,
) -> Lookup:
    """Return the resolved ranges containing position ``floor((total - 1) * level)`` or the next.

    ``measure`` is the index into ``columns``, and group columns are named by ``get_group_aliases``.
    """
    series_cols = [*get_group_aliases(groups), "measure"]
    keys = {
        i: tiebreaks[column] for i, column in enumerate(columns) if column in tiebreaks
    }
    max_sort_rows = QUANTILE_SORT_ROWS.get(frame.sparkSession)
    positions = [
        f"(total - 1) * {level.numerator} div {level.denominator}" for level in levels
    ]
    contains_target = " OR ".join(
        f"{pos} >= before - 1 AND {pos} < before + size" for pos in positions
    )
    settled_sql = (
        f"low = high AND whole_key OR size <= total * {literal(rank_error)} AS settled"
    )

    def filter_target_ranges(ranges: DataFrame) -> DataFrame:
        fields = ("band", "total", "before", "size", "low", "high", "stem")
        return ranges.filter(contains_target).selectExpr(
            *series_cols, *fields, settled_sql
        )

    values_df = _unpivot_measures(frame, groups, dict(enumerate(columns)), keys={})
    # Each series keeps at most two ranges per level, so the lookup is bounded unless there are groups.
    range_lookup = Lookup(
        filter_target_ranges(_build_initial_ranges(values_df, series_cols, keyed=keys)),
        bounded=not groups,
    )
    num_scans = 1
    while unresolved_counts := _count_unresolved_rows_by_measure(range_lookup):
        values_df = _unpivot_measures(
            frame, groups, {i: columns[i] for i in sorted(unresolved_counts)}, keys
        )
        candidates = range_lookup.attach_to(values_df, [*series_cols, "band"]).filter(
            "NOT settled AND value >= low AND value <= high AND startswith(key, stem)"
        )
        crowded = bool(groups) and any(
            unresolved_counts[i] > max_sort_rows * len(levels) for i in keys
        )
        refined_ranges = _split_ranges(
            candidates, series_cols, max_sort_rows, crowded, longest_stems=num_scans > 1
        )
        target_ranges = filter_target_ranges(refined_ranges).unionAll(
            range_lookup.frame.filter("settled")
        )
        range_lookup = Lookup(target_ranges, bounded=not groups)
        num_scans += 1
    return range_lookup


def get_group_aliases(groups: Sequence[str]) -> list[str]:
    """Return aliases for the group columns that cannot collide with the range columns."""
    return [f"group_{i}" for i in range(len(groups))]


def _unpivot_measures(
    frame: DataFrame,
    groups: Sequence[str],
    measures: Mapping[int, str],
    keys: Mapping[int, str],
) -> DataFrame:
    """Unpivot to one row per finite value, with groups, ``measure``, ``value``, ``key`` and ``band``."""
    row_exprs = [
        {
            "measure": str(measure),
            "value": f"double({quoted(column)})",
            "key": (
                f"coalesce(binary({quoted(keys[measure])}), X'')"
                if measure in keys
                else "X''"
            ),
        }
        for measure, column in measures.items()
    ]
    group_exprs = [
        f"{quoted(name)} AS {alias}"
        for alias, name in zip(get_group_aliases(groups), groups)
    ]
    values_df = frame.selectExpr(*group_exprs, inline_sql(row_exprs)).filter(
        "abs(value) < double('infinity')"
    )
    return values_df.selectExpr("*", f"{_BAND} AS band")


def _build_initial_ranges(
    values_df: DataFrame, series_cols: Sequence[str], keyed: Iterable[int]
) -> DataFrame:
    """Build the initial histogram. It needs no tie-break keys, so the widest column is pruned."""
    window_sql = f"PARTITION BY {', '.join(series_cols)} ORDER BY band ROWS"
    ranges = values_df.groupBy(*series_cols, "band").agg(*_build_range_aggregates())
    return ranges.selectExpr(
        "*",
        f"sum(size) OVER ({window_sql} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
        f"sum(size) OVER ({window_sql} UNBOUNDED PRECEDING) - size AS before",
        "X'' AS stem",
        f"{' AND '.join(f'measure != {measure}' for measure in keyed) or 'true'} AS whole_key",
    )


def _split_ranges(
    candidates: DataFrame,
    series_cols: Sequence[str],
    max_sort_rows: int,
    crowded: bool,
    longest_stems: bool,
) -> DataFrame:
    """Split each range. ``longest_stems`` also extends each stem to its keys' longest common prefix.

    This saves many scans on ids like ``customer-000042``, but makes Spark sort the candidates, so
    it is only enabled after the first split has had a chance to prune them.
    """
    max_key_sort_rows = (
        min(max_sort_rows, _CROWDED_SORT_ROWS) if crowded else max_sort_rows
    )
    key_bytes = _CROWDED_KEY_BYTES if crowded else _KEY_BYTES_PER_SCAN
    grouped = candidates.selectExpr(
        *series_cols,
        "band",
        "total",
        "value",
        "key",
        "before AS start",
        f"""CASE WHEN size <= {max_sort_rows} OR low = high THEN value
                 ELSE floor((value - low) / (high - low) * {_SLICES}) END AS slice""",
        f"""CASE WHEN size <= {max_key_sort_rows} THEN key
                 WHEN low = high THEN substring(key, 1, length(stem) + {key_bytes})
                 ELSE stem END AS stem""",
    ).groupBy(*series_cols, "band", "total", "start", "slice", "stem")
    aggregates = [
        *_build_range_aggregates(),
        F.expr("bool_and(key = stem) AS whole_key"),
    ]
    if longest_stems:
        key_bounds = grouped.agg(
            *aggregates, F.expr("min(key) AS first_key"), F.expr("max(key) AS last_key")
        )
        ranges = key_bounds.withColumn("stem", F.expr(_SHARED_BYTES))
    else:
        ranges = grouped.agg(*aggregates)
    window_sql = f"PARTITION BY {', '.join(series_cols)}, start ORDER BY low, stem ROWS UNBOUNDED PRECEDING"
    return ranges.selectExpr(
        "*", f"start + sum(size) OVER ({window_sql}) - size AS before"
    )


def _build_range_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    ]


def _count_unresolved_rows_by_measure(range_lookup: Lookup) -> Counter[int]:
    """Count the rows in unresolved ranges for each measure that needs another scan."""
    if range_lookup.local is not None:
        rows = range_lookup.local.select(["measure", "settled", "size"]).to_pylist()
    else:
        sizes = range_lookup.frame.groupBy("measure", "settled").agg(
            F.expr("sum(size) AS size")
        )
        rows = sizes.collect()
    unresolved_counts: Counter[int] = Counter()
    for row in rows:
        if not row["settled"]:
            unresolved_counts[row["measure"]] += row["size"]
    return unresolved_counts
