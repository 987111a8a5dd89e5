"""Pre-filter a large table so that rows that cannot match a join avoid its shuffle.

The other side's join keys are hashed into a Bloom filter: a table of 64-bit words in which each key
sets three bits of one word. Only non-zero words are stored, at most ``KEY_FILTER_WORDS`` of them, so
the filter can be broadcast regardless of the key count. Tens of millions of keys only raise the
false positive rate.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import quoted
from patronage.session import KEY_FILTER_WORDS


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows whose key definitely is not."""
    hash_sql = f"xxhash64(string({quoted(key)}))"
    word_index_sql = (
        f"pmod({hash_sql} >> 18, {KEY_FILTER_WORDS.get(df.sparkSession)}) AS _word"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter_df = keys.groupBy(F.expr(word_index_sql)).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    joined_df = df.selectExpr("*", word_index_sql).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    missing_bits = F.expr(f"({bitmask_sql}) & ~coalesce(_bits, 0L)")
    candidates_df, unmatched_df = (
        joined_df.filter(condition)
        for condition in (missing_bits == 0, missing_bits != 0)
    )
    return candidates_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def merge_changed_keys(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes_df`` into ``target_df``. ``merge_fn`` must leave unmatched target rows unchanged."""
    candidates_df, unchanged_df = split_by_keys(target_df, changes_df, key)
    return merge_fn(candidates_df, changes_df).unionByName(unchanged_df)
