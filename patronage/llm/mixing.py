"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with a fixed word count. Blocks are allocated to sources by the
highest-quotient method, then each source's blocks are allocated to shards the same way, so every
shard approximates the overall mix. The seed determines shard assignment, document order within a
shard, and the starting block of each quota. A skewed source, such as one with a third of all rows,
is therefore spread across shards like any other.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import group_indices, concat_ranges
from patronage.llm.text import text_or_empty, split_words
from patronage.sources.scratch import stage_as_parquet

# Memory limits: the driver collects one row per source, and a single task holds one row per shard
# of a source.
MAX_SOURCES = 1_000_000
MAX_SHARDS = 250_000

# Target block count per (source, shard) cell. Blocks shrink to reach it, limiting rounding error.
_BLOCKS_PER_CELL = 256

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    The word budget is ``volume`` times the corpus word count, split across sources in proportion to
    ``weights``. ``weights`` is either a mapping from source to weight (0 if missing) or a function
    that receives all sources sorted by code point, nulls last. No word is sampled more than
    ``max_epochs`` times; a source's shortfall is redistributed to the others. Each shard has about
    ``shard_documents`` documents, or more if the shard count would exceed ``MAX_SHARDS``.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    max_block_words: int = 1024
    shard_documents: int = 2048

    def weigh(self, sources: Sequence[Source]) -> np.ndarray:
        if callable(self.weights):
            weights = np.array(self.weights(sources), float)
        else:
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        if not (np.isfinite(weights) & (weights >= 0)).all():
            raise ValueError("Weights must be finite and not negative.")
        return weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per row of ``docs`` with the number of words sampled from it.

    The columns are ``doc_id``, ``size`` (in words), the source's ``source_size`` and ``target``,
    ``taken`` (words sampled, including repeats), ``source``, ``shard``, ``quota`` (the source's
    block count in that shard) and ``block_words``. The result is deterministic for a given seed,
    regardless of row order or partitioning.

    A null source is treated as a regular source. Null and empty texts have size 0 and contribute no
    words. Rows with null or duplicate ids count as separate documents. Other columns are ignored.
    """
    return _allocate_documents(docs.select("doc_id", "text", "source"), config).drop(
        "document"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as often as ``plan_mix`` samples it.

    A document that straddles a quota boundary is included in full if at least half is sampled.
    """
    n_copies = F.expr("int(round(try_divide(taken, size)))")
    repeated = _allocate_documents(docs, config).select(
        "document", F.explode(F.array_repeat(F.lit(0), n_copies))
    )
    return repeated.select("document.*")


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Split ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = np.where(weights > 0, caps, 0.0)
    weighted = np.flatnonzero(weights > 0)
    order = weighted[np.argsort(caps[weighted] / weights[weighted], kind="stable")]
    # Allocation per unit of weight, assuming all earlier entries in the order are capped.
    rates = (total - np.cumsum(caps[order]) + caps[order]) / np.cumsum(
        weights[order][::-1]
    )[::-1]
    below_cap = np.flatnonzero(rates * weights[order] < caps[order])
    if len(below_cap):
        first = below_cap[0]
        shares[order[first:]] = rates[first] * weights[order[first:]]
    return shares


def allocate_sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate ``seats`` to the highest quotients votes / 1, 3, 5, ...; lower indices win ties.

    Rounding the exact shares awards all quotients above a common divisor. That is within one seat
    per party of the total, so only the quotients near the divisor need to be ranked.
    """
    if seats == 0 or not votes.any():
        return np.zeros(len(votes), np.int64)
    fractions = votes / votes.sum()
    min_seats = np.floor(fractions * max(seats - len(votes), 0) + 0.5).astype(np.int64)
    max_extra_seats = (
        np.floor(fractions * (seats + len(votes)) + 0.5).astype(np.int64) - min_seats
    )
    parties = group_indices(max_extra_seats)
    quotients = votes[parties] / (2 * concat_ranges(min_seats, max_extra_seats) + 1)
    winners = parties[np.argsort(-quotients, kind="stable")[: seats - min_seats.sum()]]
    return min_seats + np.bincount(winners, minlength=len(votes))


def _allocate_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    n_shards = min(math.ceil(docs.count() / config.shard_documents) or 1, MAX_SHARDS)
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    source = F.col("source").cast("string").alias("source")
    rows = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        doc_hash.alias("draw"),
        F.struct(source, F.pmod(doc_hash, F.lit(n_shards)).alias("shard")).alias(
            "cell"
        ),
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("cell_size"))
    quotas = _compute_shard_quotas(
        stage_as_parquet(cells.select("cell.*", "cell_size"), "mix-cells"), config
    )
    rows_with_quota = rows.join(
        quotas.withColumn("cell", F.struct("source", "shard")), "cell"
    )

    cell_window = Window.partitionBy("cell").orderBy("draw", "doc_id", "size")
    offset = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    first_block = f"pmod(xxhash64({config.seed}, cell), cell_size div block_words + 1)"
    start = f"{first_block} * block_words"
    end = f"{start} + least(quota * block_words, {config.max_epochs} * cell_size)"

    def words_before_sql(position: str) -> str:
        """Build SQL counting a document's words before ``position``, cycling over its cell."""
        partial_epoch = f"greatest(0, least(size, ({position}) % cell_size - offset))"
        return f"(({position}) div cell_size * size + {partial_epoch})"

    return rows_with_quota.withColumn("offset", offset).selectExpr(
        "document",
        "doc_id",
        "size",
        "source_size",
        "target",
        f"if(size = 0, 0L, {words_before_sql(end)} - {words_before_sql(start)}) AS taken",
        "source",
        "shard",
        "quota",
        "block_words",
    )


def _compute_shard_quotas(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Return each (source, shard) cell with its source-level allocation and block ``quota``."""

    def allocate_to_shards(source_cells: pa.Table) -> pa.Table:
        source_cells = source_cells.sort_by("shard")
        sizes = source_cells["cell_size"].to_numpy()
        source_stats = source_cells.slice(0, 1).to_pylist()[0]
        if source_stats["exhausted"]:
            quota = -(-config.max_epochs * sizes // source_stats["block_words"])
        else:
            quota = allocate_sainte_lague(sizes, source_stats["blocks"])
        return source_cells.append_column("quota", pa.array(quota))

    sources = _allocate_source_blocks(cells, config)
    enriched_cells = cells.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in enriched_cells.dtypes)
    return enriched_cells.groupBy("source").applyInArrow(
        allocate_to_shards, f"{schema_ddl}, quota bigint"
    )


def _allocate_source_blocks(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count and number of blocks.

    An ``exhausted`` source gets no blocks here and is instead used in full, ``max_epochs`` times.
    """
    totals = cells.groupBy("source").agg(
        F.sum("cell_size").alias("size"), F.count("*").alias("n")
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES:,} sources; group them first."
        )
    sources = totals.toArrow().sort_by("source")
    sizes = sources["size"].to_numpy()
    caps = config.max_epochs * sizes
    weights = config.weigh(sources["source"].to_pylist())
    targets = allocate_capped_shares(config.volume * sizes.sum(), weights, caps)

    ideal_block_words = targets.sum() / max(
        1, _BLOCKS_PER_CELL * sources["n"].to_numpy().sum()
    )
    block_words = int(np.clip(ideal_block_words, 1, config.max_block_words))
    exhausted = targets >= caps
    votes = np.where(exhausted, 0, targets)
    table = {
        "name": sources["source"],
        "source_size": sizes,
        "target": targets,
        "exhausted": exhausted,
        "blocks": allocate_sainte_lague(votes, round(votes.sum() / block_words)),
        "block_words": np.full(len(sizes), block_words),
    }
    return cells.sparkSession.createDataFrame(pa.table(table))
