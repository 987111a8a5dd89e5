"""Exact Jaccard self-join on word shingles, using T-occurrence search.

1. Count shingle frequencies across the corpus and apply prefix filtering: two sets can only match
   if their prefixes (their rarest shingles) overlap. Most documents have a prefix that occurs
   nowhere else and are pruned at this stage.
2. Deduplicate identical sets and partition the rest into tiles of bounded size, co-locating similar
   sets where possible. Each tile is loaded into an inverted index within a task.
3. Probe each set against the tiles that contain one of its prefix shingles.

Shingles are compared as 64-bit hashes. There is no sampling, and posting lists are never truncated.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.arrays import lengths_to_offsets
from patronage.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    minorities,
    unsettled,
    with_component,
)
from patronage.llm.occurrence_search import InvertedIndex
from patronage.llm.shards import Shards
from patronage.llm.shingles import ShingleSets, SimilarityConfig
from patronage.session import SizeThreshold
from patronage.sources.scratch import stage_as_parquet

TILE_SHINGLES = SizeThreshold("spark.patronage.llm.tileShingles", 400_000)

PAIRS_SCHEMA = "doc_id long, other_id long, n_common long, jaccard double"

_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "largest_partner": pa.int64(),
        "digest": pa.binary(),
        "home": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)

_SIZE_COLUMNS = ("n_shingles", "largest_partner")

# A set's contribution to the tile size. The per-row overhead bounds the number of sets per tile.
_ROW_WEIGHT_SQL = "n_shingles + 100"


class JaccardJoin:
    """A similarity self-join of ``docs``.

    The constructor eagerly counts shingles; the methods run the search.

    Null texts, texts without words and rows with a null id never match. Rows with the same id count
    as one document with the union of their links. Other columns are ignored.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._similarity = similarity
        self._tile_weight = TILE_SHINGLES.get(docs.sparkSession)
        self._sets = stage_as_parquet(
            _build_set_summaries(docs, similarity), "shingle-sets"
        )
        self._placed = stage_as_parquet(self._place_distinct_sets(), "tiles")

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component.
        """
        return with_component(
            self._sets.select("doc_id", "n_shingles"), self.duplicates()
        )

    def duplicates(self) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for all but the smallest id of each component.

        Sets already known to be connected are never compared. Each tile is first joined with
        itself. Next, one delegate per component probes the largest component it shares a shingle
        with. Finally, sets that are still outside that component probe all candidate tiles.
        """
        local_tasks = self._placed.selectExpr(
            "tile",
            "0L AS chunk",
            "doc_id",
            "doc_id AS component_id",
            "true AS indexed",
            "digest",
        )
        links = self._search(local_tasks, _find_spanning_links, LINKS_SCHEMA)
        components = connected_components(self.copies().union(links))
        postings = self._holders()
        for route in (_route_representatives_to_leaders, _route_minority_components):
            postings = unsettled(postings, components)
            probes = stage_as_parquet(route(postings).distinct(), "visits")
            if not probes.isEmpty():
                tasks = with_component(self._tasks(probes), components)
                links = self._search(tasks, _find_spanning_links, LINKS_SCHEMA)
                components = connected_components(components.union(links))
        return components

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` that may have links to the smallest id with an identical set."""
        representatives = self._placed.selectExpr(
            "digest", "doc_id AS representative_id"
        )
        return self._sets.join(representatives, "digest").select(
            "doc_id", "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching representative pair once as ``PAIRS_SCHEMA``, larger id first."""
        postings = self._holders()
        probes = _route_probes_to_tiles(
            postings, postings, F.min("doc_id"), "found < doc_id"
        )
        return self._search(
            self._tasks(stage_as_parquet(probes.distinct(), "visits")),
            _find_similar_pairs,
            PAIRS_SCHEMA,
        )

    def link_counts(self) -> DataFrame:
        """Return ``components`` plus ``n_links``, the number of other documents each one matches.

        Unlike ``components``, this is quadratic in the size of a cluster of non-identical near
        duplicates.
        """
        copies = stage_as_parquet(self.copies(), "copies")
        pairs = stage_as_parquet(self.pairs(), "pairs").select("doc_id", "other_id")
        group_sizes = copies.groupBy(
            F.col("representative_id").alias("other_id")
        ).count()
        neighbors = pairs.union(pairs.select("other_id", "doc_id")).join(
            group_sizes, "other_id"
        )
        exact_match_counts = group_sizes.selectExpr("other_id", "count - 1")
        match_counts = neighbors.select("doc_id", "count").union(exact_match_counts)
        by_representative = match_counts.groupBy(
            F.col("doc_id").alias("representative_id")
        ).sum("count")
        by_document = copies.join(by_representative, "representative_id").groupBy(
            "doc_id"
        )
        n_links = by_document.agg(F.max("sum(count)").alias("n_links"))
        rows = self._sets.select("doc_id", "n_shingles")
        components = with_component(rows, connected_components(copies.union(pairs)))
        return components.join(n_links, "doc_id", "left").fillna({"n_links": 0})

    def _place_distinct_sets(self) -> DataFrame:
        """Assign distinct sets to tiles by ``home``, salting groups too large for one tile."""
        sets = self._sets.where("home IS NOT NULL").withColumn(
            "weight", F.expr(_ROW_WEIGHT_SQL)
        )
        n_tiles = math.ceil(
            (sets.agg(F.sum("weight")).first()[0] or 1) / self._tile_weight
        )
        distinct_sets = sets.groupBy("digest", "home", "weight").agg(
            F.min("doc_id").alias("doc_id")
        )
        salt_counts = distinct_sets.groupBy("home").agg(self._parts_needed())
        tile = F.expr(f"pmod(xxhash64(home, pmod(xxhash64(digest), parts)), {n_tiles})")
        return distinct_sets.join(salt_counts, "home").select(
            "doc_id", "digest", "weight", tile.alias("tile")
        )

    def _parts_needed(self) -> Column:
        return F.ceil(F.sum("weight") / self._tile_weight).alias("parts")

    def _holders(self) -> DataFrame:
        """Return the prefix postings: one row per representative and prefix shingle (``key``)."""
        tiled_sets = self._placed.join(
            self._sets.where("home IS NOT NULL"), ["doc_id", "digest"]
        )
        return tiled_sets.select(
            "doc_id", "tile", *_SIZE_COLUMNS, F.explode("prefix").alias("key")
        )

    def _tasks(self, probes: DataFrame) -> DataFrame:
        """Split each tile's probes into bounded chunks and replicate the tile's sets to each."""
        probe_sets = probes.join(self._placed.drop("tile"), "doc_id")
        chunk_counts = probe_sets.groupBy("tile").agg(self._parts_needed())
        queries = probe_sets.join(chunk_counts, "tile").selectExpr(
            "tile",
            "pmod(xxhash64(doc_id), parts) AS chunk",
            "doc_id",
            "digest",
            "false AS indexed",
        )
        indexed = self._placed.join(chunk_counts, "tile").selectExpr(
            "tile", "explode(sequence(0, parts - 1))", "doc_id", "digest", "true"
        )
        return queries.union(indexed)

    def _search(
        self,
        tasks: DataFrame,
        search_fn: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity
        texts = self._sets.where("home IS NOT NULL").select(
            "doc_id", "digest", *_SIZE_COLUMNS, "text"
        )
        chunks = tasks.join(texts, ["doc_id", "digest"]).groupBy("tile", "chunk")
        return chunks.applyInArrow(lambda rows: search_fn(rows, similarity), schema)


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each component unchanged.

    Unmatched rows are kept, including those with a null id or text. Rows with the same id are kept
    or dropped together.
    """
    duplicates = JaccardJoin(docs, similarity).duplicates()
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _route_representatives_to_leaders(holders: DataFrame) -> DataFrame:
    minority_components = minorities(holders)
    delegates, leaders = (
        holders.join(
            minority_components.selectExpr("key", f"{role} AS doc_id"),
            ["key", "doc_id"],
            "semi",
        )
        for role in ("delegate", "leader")
    )
    return _route_probes_to_tiles(
        delegates, leaders, F.min("component_id"), "found != component_id"
    )


def _route_minority_components(holders: DataFrame) -> DataFrame:
    minority_postings = holders.join(
        minorities(holders), ["key", "component_id"], "semi"
    )
    component_range = F.array(F.min("component_id"), F.max("component_id"))
    return _route_probes_to_tiles(
        minority_postings,
        holders,
        component_range,
        "found != array(component_id, component_id)",
    )


def _route_probes_to_tiles(
    probes: DataFrame, holders: DataFrame, agg_expr: Column, predicate: str
) -> DataFrame:
    """Route each probe to the tiles where sets of a compatible size share one of its keys.

    ``agg_expr`` aggregates ``holders`` by key and tile into the column ``found``. ``predicate`` is
    an additional SQL filter on that column.
    """
    tile_stats = holders.groupBy("key", "tile").agg(
        agg_expr.alias("found"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_welcome"),
    )
    candidates = probes.drop("tile").join(tile_stats, "key").where(predicate)
    size_filtered = candidates.where(
        "smallest <= largest_partner AND n_shingles <= largest_welcome"
    )
    return size_filtered.select("doc_id", "tile")


def _build_set_summaries(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``_SHINGLE_SETS_SCHEMA`` row per document.

    ``prefix`` contains only shingles that also occur in other documents. If there are none, only
    the id and size columns are populated. A duplicate of an earlier set in the same shard gets only
    those and its ``digest``. ``home`` is the minimum hash of the shared shingles, which similar
    sets usually have in common.
    """

    def count_shingles(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = ShingleSets(shard["text"], similarity.shingle_words)
        return sets.hashes, np.bincount(sets.members, minlength=len(sets.hashes))

    shards = Shards(docs)
    # Prefix filtering only needs a consistent global order, so log-scale the frequencies to fit in
    # one byte. A frequency of 1 maps to 0.
    frequencies = shards.totals(
        count_shingles, lambda doc_counts: np.ceil(6 * np.log2(doc_counts)), 4
    )
    return shards.apply(
        partial(_summarize_shard_sets, similarity),
        from_arrow_schema(_SHINGLE_SETS_SCHEMA),
        frequencies,
    )


def _summarize_shard_sets(
    similarity: SimilarityConfig, shard: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    sets = ShingleSets(shard["text"], similarity.shingle_words)
    n_shared = np.diff(lengths_to_offsets(frequencies[sets.members] > 0)[sets.offsets])
    prefix_sizes = n_shared - similarity.least_overlap(sets.sizes) + 1
    is_candidate = (
        (n_shared > 0) & (prefix_sizes > 0) & np.asarray(pc.is_valid(shard["doc_id"]))
    )

    digests, min_hashes, prefixes, texts = ([None] * len(shard) for _ in range(4))
    seen = set()
    for row in np.flatnonzero(is_candidate).tolist():
        members = sets.of_text(row)
        digests[row] = xxhash.xxh3_128_digest(sets.hashes[members])
        if digests[row] not in seen:
            seen.add(digests[row])
            shared = members[frequencies[members] > 0]
            hashes = sets.hashes[shared].view(np.int64)
            rarest = np.argsort(frequencies[shared], kind="stable")[: prefix_sizes[row]]
            min_hashes[row], prefixes[row], texts[row] = hashes[0], hashes[rarest], row
    texts = shard["text"].take(pa.array(texts, pa.int64()))
    max_match_sizes = similarity.largest_partner(sets.sizes, n_shared)
    columns = [
        shard["doc_id"],
        sets.sizes,
        max_match_sizes,
        digests,
        min_hashes,
        prefixes,
        texts,
    ]
    return pa.table(columns, schema=_SHINGLE_SETS_SCHEMA)


class _TileIndex:
    """An inverted index over the ``indexed`` rows.

    The remaining rows are the queries. If there are none, the indexed rows are self-joined.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.rows = rows = rows.sort_by(
            [("indexed", "descending"), ("doc_id", "ascending")]
        )
        self.sets = sets = ShingleSets(rows["text"], similarity.shingle_words)
        self.size = size = pc.sum(rows["indexed"]).as_py()
        self.queries = range(size if size < len(rows) else 0, len(rows))
        self._similarity = similarity
        self._partners = rows["largest_partner"].to_numpy()
        indexed_shingles = sets.members[: sets.offsets[size]]
        self._index = InvertedIndex(
            indexed_shingles, sets.sizes[:size], len(sets.hashes)
        )

    def search(
        self, query: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching rows in ``candidate_mask`` that precede ``query``, with overlaps."""
        query_size = self.sets.sizes[query]
        sizes = self.sets.sizes[: self.size]
        candidate_mask &= (sizes <= self._partners[query]) & (
            query_size <= self._partners[: self.size]
        )
        candidate_mask[query:] = False
        min_overlaps = self._similarity.needed_overlap(query_size, sizes)
        return self._index.search(
            self.sets.of_text(query), min_overlaps, candidate_mask
        )


def _find_spanning_links(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return just enough links to merge the components connected by the chunk's matching pairs."""
    tile = _TileIndex(rows, similarity)
    initial_labels = tile.rows["component_id"].to_numpy()
    labels = initial_labels.copy()
    for query in tile.queries:
        candidate_mask = labels[: tile.size] != labels[query]
        for matches, _ in tile.search(query, candidate_mask):
            merged = np.isin(labels, labels[np.append(matches, query)])
            labels[merged] = labels[merged].min()
            candidate_mask &= ~merged[: tile.size]
    changed = labels != initial_labels
    return pa.table(
        {"doc_id": initial_labels[changed], "component_id": labels[changed]}
    )


def _find_similar_pairs(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = _TileIndex(rows, similarity)
    ids = tile.rows["doc_id"].to_numpy()
    sizes = tile.sets.sizes
    batches = [
        (np.full(len(matches), query), matches, overlaps)
        for query in tile.queries
        for matches, overlaps in tile.search(query, ids[: tile.size] < ids[query])
    ]
    left, right, n_common = np.hstack([np.empty((3, 0), np.int64), *batches])
    jaccard = n_common / (sizes[left] + sizes[right] - n_common)
    return pa.table(
        {
            "doc_id": ids[left],
            "other_id": ids[right],
            "n_common": n_common,
            "jaccard": jaccard,
        }
    )
