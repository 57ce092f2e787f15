"""Approximate cosine nearest neighbour search using inverted lists (IVF) and ADSampling (Gao and Long, 2023).

Unit vectors are randomly rotated, so that any subset of dimensions gives an unbiased sample of a distance, and
are stored in column blocks. After each block, a hypothesis test prunes candidates whose partial distance is
significantly above the query's k-th best. The rest are scored by exact cosine similarity on the original vectors.
"""

from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.sampling import bounded_sample
from thermocast.llm.vector_index import (
    CELL_ROWS,
    MAX_REGIONS,
    Layout,
    Leaders,
    SearchMethod,
    VectorIndex,
    as_matrix,
    find_nearest_centroids,
    iter_row_blocks,
    filter_valid_vectors,
)
from thermocast.settings import SEED

BLOCK_COLUMNS = 16
PAGE_ROWS = 256

# Pruning margin: how far a partial distance may exceed its expected value, in units of 1 / sqrt(dimensions scanned).
SIGNIFICANCE = 2.1

K_MEANS_ITERATIONS = 10

# The number of probes is calibrated on the nearest neighbours of this many sampled vectors.
CALIBRATION_QUERIES = 1000
CALIBRATION_NEIGHBOURS = 10

# Upper bound on the float32 rounding error of a squared distance.
_TOLERANCE = 1e-4

_ROW_COLUMNS = ("ids", "rotated", "originals")


def build_inverted_lists(
    df: DataFrame,
    target_recall: float = 0.97,
    sample_rows: int = 20_000,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> VectorIndex:
    """Build an IVF index whose ``search`` scores by cosine similarity in double precision.

    Centroids are fitted on at most ``sample_rows`` vectors. The number of lists probed per query is calibrated
    to reach ``target_recall`` on the same sample, so clustered data needs few probes.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    An empty index returns no results. Other columns are ignored.
    """
    vectors_df = filter_valid_vectors(df, id_col, vector_col).filter(
        F.exists("vector", lambda x: x != 0)
    )
    n_rows, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = bounded_sample(vectors_df, "id", sample_rows, n_rows).toArrow()["vector"]
    points = np.unique(_normalize_rows(as_matrix(sample, width or 1)), axis=0)
    rng = np.random.default_rng(seed)
    rng.shuffle(points)

    centroids = _spherical_k_means(
        points, min(isqrt(n_rows), len(points) // 8 + 1, MAX_REGIONS)
    )
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    method = DimensionScan(
        centroids,
        rotation,
        _estimate_n_probes(points, centroids, target_recall),
        SIGNIFICANCE,
    )
    return VectorIndex.build(vectors_df, method, cell_rows)


def measure_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Compute recall@k for the queries, using an exhaustive scan of all lists as the ground truth."""
    exact_index = replace(
        index, method=replace(index.method, n_probes=MAX_REGIONS, significance=np.inf)
    )
    exact_df, approx_df = (
        idx.search(queries_df, k, id_col, vector_col) for idx in (exact_index, index)
    )
    joined_df = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.col("rank").isNotNull().cast("int")), F.lit(1.0))
    ).first()[0]


@dataclass(frozen=True)
class DimensionScan(SearchMethod):
    """Search method that stores inverted lists as pages and scans them with ADSampling."""

    centres: np.ndarray
    rotation: np.ndarray
    n_probes: int
    significance: float

    page_schema = "cell BIGINT, page INT, list INT, ids ARRAY<BIGINT>, rotated ARRAY<FLOAT>, originals ARRAY<DOUBLE>"
    score_type = "double"
    lowest_score = -2.0

    @property
    def width(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.rotation)

    def on_sphere(self, vectors: pa.Array) -> np.ndarray:
        return _normalize_rows(as_matrix(vectors, self.width))[:, : self.width]

    def directions(self, queries: pa.Array) -> np.ndarray:
        return self.on_sphere(queries)

    def _rotated(self, vectors: pa.Array) -> np.ndarray:
        return (self.on_sphere(vectors) @ self.rotation).astype(np.float32)

    def regions_to_search(
        self, queries: pa.RecordBatch, cosines: np.ndarray, layout: Layout, k: int
    ) -> np.ndarray:
        """Return a mask of the lists to probe for each query.

        Selects the nearest lists, adding more until they hold ``k`` rows besides the query's own.
        A zero query probes no lists.
        """
        order = np.argsort(-cosines, axis=1, kind="stable")
        rows_before = np.cumsum(layout.counts[order], axis=1) - layout.counts[order]
        is_probed = np.zeros(cosines.shape, bool)
        np.put_along_axis(
            is_probed,
            order,
            (np.arange(len(self.centres)) < self.n_probes) | (rows_before <= k),
            axis=1,
        )
        return is_probed & as_matrix(queries["vector"], self.width).any(
            axis=1, keepdims=True
        )

    def build_pages(self, members: pa.Table) -> pa.Table:
        members = members.sort_by([("region", "ascending"), ("id", "ascending")])
        list_ids = members["region"].to_numpy()
        ids = members["id"].to_numpy()
        rotated = self._rotated(members["vector"])
        originals = _rescale_rows(as_matrix(members["vector"], self.width))
        offset_in_list = np.arange(len(ids)) - np.searchsorted(list_ids, list_ids)
        page_starts = np.flatnonzero(offset_in_list % PAGE_ROWS == 0)
        pages = np.split(np.arange(len(ids)), page_starts[1:])
        return pa.table(
            {
                "cell": pa.repeat(members["cell"][0], len(pages)),
                "page": np.arange(len(pages), dtype=np.int32),
                "list": list_ids[page_starts],
                "ids": [ids[rows] for rows in pages],
                "rotated": [rotated[rows].T.ravel() for rows in pages],
                "originals": [originals[rows].ravel() for rows in pages],
            }
        )

    def scan(self, pages: pa.Table, probes: pa.Table, top_k: Leaders) -> None:
        rotated_queries = self._rotated(probes["vector"])
        exact_queries = _rescale_rows(as_matrix(probes["vector"], self.width))
        query_norms = np.linalg.norm(exact_queries, axis=1)
        regions = probes["regions"].combine_chunks()
        probe_queries = pc.list_parent_indices(regions).to_numpy()
        probe_lists = pc.list_flatten(regions).to_numpy()
        for page_idx, list_id in enumerate(pages["list"].to_numpy()):
            ids, rotated, originals = (
                pages[name][page_idx].values.to_numpy() for name in _ROW_COLUMNS
            )
            columns = rotated.reshape(self.width, -1)
            originals = originals.reshape(-1, self.width)
            row_norms, page_queries = (
                np.linalg.norm(originals, axis=1),
                probe_queries[probe_lists == list_id],
            )
            for batch in (
                page_queries[block]
                for block in iter_row_blocks(len(page_queries), rotated.size)
            ):
                query_idx, row_idx = self.survivors(
                    rotated_queries[batch], columns, 2 - 2 * top_k.floors(batch)
                )
                query_idx = batch[query_idx]
                dot_products = (
                    exact_queries[query_idx, : self.width] * originals[row_idx]
                ).sum(axis=1)
                top_k.offer(
                    query_idx,
                    ids[row_idx],
                    dot_products / (query_norms[query_idx] * row_norms[row_idx]),
                )

    def survivors(
        self, queries: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, page row) index pairs whose squared distance may be within the query's threshold."""

        def get_threshold_ratio(n_dims: int) -> float:
            """Return the fraction of the threshold that a partial distance over ``n_dims`` dimensions may reach.

            Capped at 1, since a candidate above the full threshold can never qualify.
            """
            return min(
                1.0,
                n_dims / self.width * (1 + self.significance / np.sqrt(n_dims)) ** 2,
            )

        # Every pair needs the first block, so use one matrix product. Later blocks are read only for unpruned pairs.
        query_block = queries[:, :BLOCK_COLUMNS]
        block = columns[:BLOCK_COLUMNS]
        partial_dist = (
            np.square(query_block).sum(axis=1)[:, None]
            + np.square(block).sum(axis=0)
            - 2 * query_block @ block
        )
        query_idx, row_idx = np.nonzero(
            partial_dist
            <= thresholds[:, None] * get_threshold_ratio(len(block)) + _TOLERANCE
        )
        partial_dist = partial_dist[query_idx, row_idx]
        for start in range(BLOCK_COLUMNS, self.width, BLOCK_COLUMNS):
            block = columns[start : start + BLOCK_COLUMNS]
            diffs = queries[:, start : start + len(block)].take(
                query_idx, axis=0
            ) - block.T.take(row_idx, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = np.flatnonzero(
                partial_dist
                <= (thresholds * get_threshold_ratio(start + len(block)) + _TOLERANCE)[
                    query_idx
                ]
            )
            query_idx = query_idx[unpruned]
            row_idx = row_idx[unpruned]
            partial_dist = partial_dist[unpruned]
        return query_idx, row_idx


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow when squaring, preserving cosines exactly."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _spherical_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit-norm centroids, initialised from the first ``n_centroids`` points."""
    centroids = points[:n_centroids]
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(points, centroids), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def _estimate_n_probes(
    points: np.ndarray, centroids: np.ndarray, target_recall: float
) -> int:
    """Estimate how many of its nearest lists a query must probe to reach ``target_recall`` on ``points``."""
    if len(points) <= CALIBRATION_NEIGHBOURS:
        return len(centroids)
    list_ids = find_nearest_centroids(points, centroids)
    query_idx = np.arange(min(CALIBRATION_QUERIES, len(points)))
    ranks = []
    for rows in (
        query_idx[block] for block in iter_row_blocks(len(query_idx), len(points))
    ):
        cosines = points[rows] @ points.T
        cosines[np.arange(len(rows)), rows] = -np.inf
        neighbours = np.argpartition(cosines, -CALIBRATION_NEIGHBOURS, axis=1)[
            :, -CALIBRATION_NEIGHBOURS:
        ]
        list_ranks = np.argsort(np.argsort(-points[rows] @ centroids.T, axis=1), axis=1)
        ranks.append(np.take_along_axis(list_ranks, list_ids[neighbours], axis=1))
    return int(np.quantile(np.concatenate(ranks), target_recall, method="higher")) + 1
