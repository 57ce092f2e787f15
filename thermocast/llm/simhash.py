"""Near-duplicate detection using SimHash fingerprints and exact radius search in vantage-point trees.

A routing tree, built from a sample, partitions the distinct fingerprints into shards by Hamming distance.
Each fingerprint also queries the shards that its search radius overlaps, and a deeper tree in each shard
prunes the search further. No match is missed, and tasks return spanning edges instead of all pairs.

Unrelated fingerprints differ in 32 +/- 4 bits, so a search radius of 4 would cross most boundaries. However,
two fingerprints that differ in at most 4 bits differ in at most 1 within some third of the bits. Each third
therefore has its own tree, searched with the smaller radius, and candidates are verified on all 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.batches import expand_ranges, apply_text_udf
from thermocast.llm.cells import search_cells
from thermocast.llm.columns import wrap_rows, column, text_or_empty, unwrap_rows
from thermocast.llm.components import DisjointSets, connected_components
from thermocast.llm.sampling import bounded_sample
from thermocast.llm.vantage_tree import VantageTree
from thermocast.operators.skew import join_skewed
from thermocast.sources.workspace import materialize

SHINGLE_WORDS = 4
SHINGLE_SEED = 42
MAX_DISTANCE = 4

LEAF_POINTS = 16
_HASH_BATCH_SIZE = 2**14

# Sample size for building the routing trees: fingerprints per shard, and a cap on the total.
SAMPLE_PER_SHARD = 256
MAX_SAMPLE_SIZE = 2**22


@dataclass(frozen=True)
class ForestConfig:
    """Tree and shard settings for the search. These affect performance only, not the result."""

    n_trees: int = 3
    shard_rows: int = 100_000
    min_shards: int = 8

    def mask(self, tree_index: int) -> int:
        """Return the bitmask that the given tree uses to compute distances."""
        return sum(1 << bit for bit in range(tree_index, 64, self.n_trees))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint as a bigint. ``text`` must not be null.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, counting duplicates. Text shorter than a shingle forms one shingle, and text with no words returns 0.
    """

    def compute_fingerprint(content: bytes) -> np.ndarray:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(compute_fingerprint, texts.cast(pa.large_binary()).to_pylist()),
                np.int64,
            )
        )

    return apply_text_udf(fingerprint_batch, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest_config: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null, empty and blank texts have
    fingerprint 0, which is matched like any other. Long texts are not truncated. Every row is returned, including
    duplicates and rows with null ids; a group with only null ids has a null ``component_id``. Empty input returns
    no rows. Other columns are ignored.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_words)
    fingerprints = materialize(
        docs.select(column(id_col).alias("member"), fingerprint.alias("fingerprint"))
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance, forest_config)
    representatives = clusters.groupBy("root").agg(F.min("first").alias("component_id"))
    component_ids = join_skewed(clusters, representatives, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_skewed(fingerprints, component_ids, ["fingerprint"]).selectExpr(
        "member AS doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest_config: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    doc_id = column(id_col)
    text = text_or_empty(text_col)
    # A scalar key lets deduplication and the join share a single shuffle of the texts.
    key = F.concat_ws(":", doc_id, F.xxhash64(text))
    member = F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), key.alias("key")
    )
    fingerprints = docs.select(
        member.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    representatives = (
        _cluster_fingerprints(fingerprints, max_distance, forest_config)
        .groupBy("root")
        .agg(F.min("first")["key"].alias("key"))
    )
    return unwrap_rows(
        wrap_rows(docs, key=key)
        .dropDuplicates(["key"])
        .join(representatives, "key", "semi")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, forest_config: ForestConfig
) -> DataFrame:
    """Deduplicate by ``fingerprint``, returning each one's minimum member (``first``) and component ``root``."""
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots = connected_components(
        spanning_links(deduplicated.select("fingerprint"), max_distance, forest_config)
    )
    with_roots = deduplicated.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    forest_config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all matching pairs. Fingerprints must be distinct."""
    n_rows = fingerprints.count()
    depth = (
        max(-(-n_rows // forest_config.shard_rows), forest_config.min_shards) - 1
    ).bit_length()
    sample = bounded_sample(
        fingerprints,
        "fingerprint",
        min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE_SIZE),
        n_rows,
    ).toArrow()
    routing_trees = [
        VantageTree(_to_uint64(sample["fingerprint"]), forest_config.mask(i), depth)
        for i in range(forest_config.n_trees)
    ]
    radius = max_distance // forest_config.n_trees

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in (_to_uint64(batch["fingerprint"]) for batch in batches):
            for tree_index, tree in enumerate(routing_trees):
                primary_shards = tree.leaves_of(points)
                for query_indices, shards in tree.leaves_near(points, radius):
                    values = [
                        (tree_index << depth) + shards,
                        points[query_indices].view(np.int64),
                        shards == primary_shards[query_indices],
                    ]
                    # Cross-shard pairs only need to be searched in one direction.
                    yield pa.record_batch(
                        values, ["cell", "query_id", "is_home"]
                    ).filter(shards >= primary_shards[query_indices])

    def search_shard(members: pa.Table, queries: pa.Table) -> pa.Table:
        mask = forest_config.mask(queries["cell"][0].as_py() >> depth)
        return _cluster_shard(
            _to_uint64(members["query_id"]),
            _to_uint64(queries["query_id"]),
            mask,
            radius,
            max_distance,
        )

    routed_queries = materialize(
        fingerprints.mapInArrow(
            route_to_shards, "cell BIGINT, query_id BIGINT, is_home BOOLEAN"
        )
    )
    return search_cells(
        routed_queries.filter("is_home"),
        routed_queries,
        4 * forest_config.shard_rows,
        search_shard,
        "a BIGINT, b BIGINT",
    )


def _cluster_shard(
    points: np.ndarray, queries: np.ndarray, mask: int, radius: int, max_distance: int
) -> pa.Table:
    """Search one shard, merging matches incrementally with union-find, and return the spanning edges."""
    tree = VantageTree(points, mask, (len(points) // LEAF_POINTS).bit_length())
    point_leaves = tree.leaves_of(points)
    points = points[np.argsort(point_leaves)]
    counts = np.bincount(point_leaves, minlength=2**tree.depth)
    starts = np.cumsum(counts) - counts

    nodes, node_indices = np.unique(
        np.concatenate([points, queries]), return_inverse=True
    )
    disjoint_sets = DisjointSets(len(nodes))
    for query_indices, leaves in tree.leaves_near(queries, radius):
        probe_indices, candidate_indices = expand_ranges(starts[leaves], counts[leaves])
        is_match = (
            np.bitwise_count(
                queries[query_indices][probe_indices] ^ points[candidate_indices]
            )
            <= max_distance
        )
        disjoint_sets.unite(
            node_indices[candidate_indices[is_match]],
            node_indices[len(points) + query_indices[probe_indices[is_match]]],
        )
    return disjoint_sets.spanning_links(nodes.view(np.int64))


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
