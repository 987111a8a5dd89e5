"""Connected components of linked documents, and pruning of candidates that cannot change them."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import SizeThreshold
from patronage.sources.scratch import stage_as_parquet

LINKS_PER_TASK = SizeThreshold("spark.patronage.llm.linksPerTask", 1_000_000)

LINKS_SCHEMA = "doc_id long, component_id long"


def connected_components(links: DataFrame) -> DataFrame:
    """Given pairs of ids, map each ``doc_id`` to the smallest id in its connected component.

    The smallest id itself is omitted from the result.

    Each iteration contracts bounded batches of links within tasks. While there is more than one
    batch, links are then redirected to the smallest neighbours, roughly halving the longest paths.
    To limit skew, a very large component only ever appears on the many side of a join or as the key
    of a partially aggregated minimum.
    """
    links_per_task = LINKS_PER_TASK.get(links.sparkSession)
    links = stage_as_parquet(_orient_links(links), "links")
    while True:
        num_batches = max(1, math.ceil(links.count() / links_per_task))
        batch_id = F.pmod(F.xxhash64("doc_id", "component_id"), F.lit(num_batches))
        contracted_df = stage_as_parquet(
            links.groupBy(batch_id).applyInArrow(_contract_links, LINKS_SCHEMA),
            "components",
        )
        if num_batches == 1:
            return contracted_df
        links = stage_as_parquet(_relink_to_min_neighbor(contracted_df), "links")
        if links.filter("moved").isEmpty():
            return contracted_df


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``df``, defaulting to ``doc_id`` for unlinked documents."""
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def unsettled(doc_keys_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` spans multiple components, with ``component_id`` added.

    Documents that share a key are candidates for a link. Once they are all in the same component,
    comparing them cannot change the result.
    """
    labelled_df = with_component(doc_keys_df.drop("component_id"), components_df)
    key_flags_df = labelled_df.groupBy("key").agg(
        F.expr("min(component_id) < max(component_id) AS several")
    )
    return stage_as_parquet(
        labelled_df.join(key_flags_df.filter("several"), "key", "semi"), "unsettled"
    )


def minorities(doc_keys_df: DataFrame) -> DataFrame:
    """Return, for each ``key``, every component except the one with the most rows for that key.

    ``delegate`` is the component's smallest ``doc_id`` for the key, and ``leader`` is the delegate
    of the largest component. Every pair that still needs comparing has a document in one of the
    returned components, so a large cluster of near-duplicates is never compared with itself.
    """
    groups_df = doc_keys_df.groupBy("key", "component_id").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("delegate")
    )
    sort_key = F.struct("members", F.xxhash64("key", "delegate"))
    leaders_df = groups_df.groupBy("key").agg(
        F.max_by("delegate", sort_key).alias("leader")
    )
    return groups_df.join(leaders_df, "key").filter("delegate != leader")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left`` and ``right`` pair and return an updated copy of ``roots``.

    ``roots`` is a union-find array that maps each index to the smallest index in its set.
    """
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def links_to_roots(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return ``LINKS_SCHEMA`` rows linking each non-root id to its root. ``ids`` must ascend."""
    is_non_root = ids[roots] != ids
    return pa.table(
        {"doc_id": ids[is_non_root], "component_id": ids[roots[is_non_root]]}
    )


def _orient_links(links: DataFrame) -> DataFrame:
    src, dst, *extra_cols = (F.col(name) for name in links.columns)
    return links.filter(src != dst).select(
        F.greatest(src, dst).alias("doc_id"),
        F.least(src, dst).alias("component_id"),
        *extra_cols,
    )


def _relink_to_min_neighbor(links: DataFrame) -> DataFrame:
    min_neighbor_df = links.groupBy("doc_id").agg(F.min("component_id").alias("lowest"))
    joined_df = links.join(min_neighbor_df, "doc_id").join(
        min_neighbor_df.toDF("component_id", "beyond"), "component_id", "left"
    )
    return _orient_links(
        joined_df.selectExpr(
            "if(component_id = lowest, doc_id, lowest) AS one",
            "coalesce(beyond, component_id) AS other",
            "component_id != lowest OR beyond IS NOT NULL AS moved",
        )
    )


def _contract_links(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["doc_id"].to_numpy(), links["component_id"].to_numpy()]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    return links_to_roots(
        ids, union_roots(np.arange(len(ids)), *indices.reshape(2, -1))
    )
