"""Global row numbers, running totals, and first and last row selection.

An unpartitioned window would send every row to one task. Instead, the table is sorted across the
cluster, each partition is counted, and rows are offset by the count of all preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.sql_text import quoted
from patronage.operators.lookups import join_lookup
from patronage.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_position(
    frame: DataFrame, order: SortOrder, name: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ``order`` within each non-null group.

    End ``order`` with a unique key so that ties are deterministic and can span partitions.
    """
    sorted_df = _sort_and_materialize(frame, [*groups, *order])
    partition_stats = sorted_df.groupBy("_block", *groups).agg(
        F.expr("count(*) AS _size"), F.expr("min(_slot) AS _first")
    )
    offsets = partition_stats.select(
        "_block", *groups, F.expr(f"{_block_offset_sql(groups)} - _first + 1 AS _shift")
    )
    joined_df = join_lookup(sorted_df, offsets, ["_block", *groups])
    return joined_df.selectExpr(
        *map(quoted, frame.columns), f"_slot + _shift AS {quoted(name)}"
    )


def with_ascending_rank(
    ranked_df: DataFrame, value_col: str, position_col: str, name: str
) -> DataFrame:
    """Derive an ascending rank from a row number ordered by ``value_col`` descending, nulls last.

    Ties keep their order and null values get a null rank. This avoids a second sort.
    """
    position_sql = quoted(position_col)
    tie_bounds = ranked_df.groupBy(value_col).agg(
        F.expr(f"min({position_sql}) + max({position_sql}) AS _ends")
    )
    non_null_count = ranked_df.agg(F.count(value_col)).first()[0]
    return join_lookup(ranked_df, tie_bounds, [value_col], "left").selectExpr(
        *map(quoted, ranked_df.columns),
        f"{non_null_count + 1}L - _ends + {position_sql} AS {quoted(name)}",
    )


def with_running_total(
    frame: DataFrame, order: SortOrder, weight_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``weight_col`` by ``order``, including the current row."""
    sorted_df = _sort_and_materialize(frame, order)
    partition_totals = sorted_df.groupBy("_block").agg(F.sum(weight_col).alias("_size"))
    offsets = partition_totals.selectExpr(
        "_block", f"{_block_offset_sql(())} AS _shift"
    )
    window_sql = "PARTITION BY _block ORDER BY _slot ROWS UNBOUNDED PRECEDING"
    return join_lookup(sorted_df, offsets, ["_block"]).selectExpr(
        *map(quoted, frame.columns),
        f"_shift + sum({quoted(weight_col)}) OVER ({window_sql}) AS {quoted(name)}",
    )


def get_first_n_rows(
    frame: DataFrame, order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    top_df = frame.orderBy(*order).limit(n)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def get_top_n_rows(frame: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, with nulls last and ties broken by ``key``."""
    return get_first_n_rows(frame, [F.desc_nulls_last(measure), key], n, "top_position")


def head_and_tail(frame: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``key``, with their global row numbers."""
    head = get_first_n_rows(frame, [key], n, "_place")
    tail = get_first_n_rows(frame, [F.desc(key)], n, "_place")
    columns = [quoted(column) for column in frame.columns]
    head_exprs = ("'head' AS table_end", "bigint(_place) AS row_position")
    tail_exprs = (
        "'tail' AS table_end",
        f"{frame.count() + 1}L - _place AS row_position",
    )
    return head.selectExpr(*head_exprs, *columns).unionAll(
        tail.selectExpr(*tail_exprs, *columns)
    )


def get_first_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``, with nulls sorted first."""
    return _deduplicate_by_key(frame, keys, order, "min_by")


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order``, with nulls sorted first."""
    return _deduplicate_by_key(frame, keys, order, "max_by")


def _deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    """Keep one row per key. Unlike a window, an aggregate combines map-side, avoiding hot-key skew."""
    fields = ", ".join(quoted(column) for column in frame.columns if column not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({fields}), struct({', '.join(map(quoted, order))})) AS _row"
    )
    return frame.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def _sort_and_materialize(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and materialize the rows, since recomputing would sample different partition bounds."""
    id_exprs = (
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _slot",
    )
    return materialize(frame.orderBy(*order).selectExpr("*", *id_exprs))


def _block_offset_sql(groups: Sequence[str]) -> str:
    """Build SQL for the total size of preceding partitions.

    The window holds at most one row per Spark partition.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, groups))}" if groups else ""
    )
    return f"sum(_size) OVER ({partition_clause} ORDER BY _block) - _size"
