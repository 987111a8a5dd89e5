"""Join a large table to a lookup table that is usually, but not necessarily, small.

Channels, segments and file names are skewed join keys: one value may account for a third of all
rows. The lookup is therefore measured first. A small one is broadcast to avoid shuffling the large
side; a large one uses a salted shuffle join that spreads hot keys over many tasks.
"""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructField

from patronage.functions.sql_text import quoted
from patronage.session import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS
from patronage.sources.scratch import materialize, stage_as_parquet


class Lookup:
    """A lookup table that is staged once, measured on the executors, and reused across joins.

    ``frame`` is the full table. A ``bounded`` table, whose size cannot grow with the data, is
    collected to the driver instead of staged, and its rows are also available in ``local``.
    """

    local: pa.Table | None = None

    def __init__(self, source: DataFrame, bounded: bool = False):
        if bounded:
            self.local = source.toArrow()
        self._source = source if bounded else stage_as_parquet(source, "lookup")

    @cached_property
    def frame(self) -> DataFrame:
        """The full table as a DataFrame, regardless of size."""
        if self.local is None:
            return self._source
        return self._source.sparkSession.createDataFrame(
            self.local, self._source.schema
        )

    @cached_property
    def _is_small(self) -> bool:
        """Whether the table is within the broadcast limits.

        Spark's own estimate uses the compressed file size, which can be far below the in-memory size.
        """
        spark = self.frame.sparkSession
        row_bytes_sql = " + ".join(map(_estimate_bytes_sql, self.frame.schema))
        row_count, size_bytes = self.frame.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()
        return row_count <= BROADCAST_MAX_ROWS.get(
            spark
        ) and size_bytes <= BROADCAST_MAX_BYTES.get(spark)

    def attach_to(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table. ``how`` is inner, left, semi or anti."""
        if self.local is not None or self._is_small:
            return facts.join(F.broadcast(self.frame), list(on), how)
        return salted_join(facts, self.frame, on, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, using a broadcast join if it is small and a salted join otherwise."""
    return Lookup(lookup).attach_to(facts, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join with salting so that no hot key in ``facts``, including null, overloads a task.

    A key with k times the rows of an average partition gets k salt values, and only its lookup rows
    are replicated. There are fewer hot keys than partitions, so they are safe to broadcast.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Wrapping the join key in a struct makes the comparison null-safe.
    join_key = F.struct(*on).alias("_key")
    key_counts_df = materialize(facts.groupBy(*on).agg(F.expr("count(*) AS _rows")))
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    salt_counts_df = key_counts_df.select(
        join_key, F.expr(f"int(ceil(_rows * {num_partitions} / {total_rows})) AS _ways")
    )
    hot_keys_df = F.broadcast(salt_counts_df.filter("_ways > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.select("*", join_key).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_ways")

    # Salting by source partition id also splits identical rows and is stable across task retries.
    salted_facts_df = add_salt(facts, "pmod(spark_partition_id(), coalesce(_ways, 1))")
    replicated_lookup_df = add_salt(
        lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_facts_df.join(
        replicated_lookup_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _estimate_bytes_sql(field: StructField) -> str:
    """Return SQL that estimates the in-memory size of a column value in bytes."""

    def is_fixed_width(data_type: object) -> bool:
        return isinstance(data_type, AtomicType) and not isinstance(
            data_type, StringType | BinaryType
        )

    name = quoted(field.name)
    data_type = field.dataType
    if is_fixed_width(data_type):
        return "8L"
    if isinstance(data_type, ArrayType) and is_fixed_width(data_type.elementType):
        return f"8L + 8L * greatest(size({name}), 0)"
    value_sql = name if isinstance(data_type, AtomicType) else f"string({name})"
    return f"8L + coalesce(octet_length({value_sql}), 0)"
