"""Exact maximum inner product search over integer vectors using M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so vectors are mapped onto the unit sphere: each is divided by the maximum norm
and given an extra coordinate that brings it to unit length. The distance from a query to a mapped vector then
decreases as their inner product increases. Scores remain exact integers; distances are only used for pruning.

The region pivots and covering radii form the root level, which lets a query skip entire cells. Each cell holds a tree
of pages. An entry stores a vector, its distance from the page's parent, and the covering radius of its child page.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
    filter_valid_vectors,
)

PAGE_ENTRIES = 128
FANOUT = 16
REGIONS_PER_CELL = 8

# Widen bounds by more than the rounding error of a distance so that ties are never pruned.
TOLERANCE = 1e-5

_NO_CHILD = -1
_ENTRY_COLUMNS = ("ids", "vectors", "parent_distances", "radii", "children")


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(``scale`` * x), or null if that is null, non-finite or beyond +/-2^62."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) <= 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_metric_trees(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = CELL_ROWS,
    page_entries: int = PAGE_ENTRIES,
) -> VectorIndex:
    """Build an index over integer vectors whose ``search`` scores integer queries by exact inner product.

    Rows with a null id, vector or component are skipped. Shorter vectors, including empty ones, are zero-padded,
    and zero vectors score 0. Rows are deduplicated by id, keeping the greatest vector. Empty input yields no
    matches. Other columns are ignored. The search fails if a score overflows 64 bits.
    """
    if dict(df.dtypes)[vector_col] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise ValueError(f"{vector_col} must hold integers; see quantized()")
    vectors = filter_valid_vectors(df, id_col, vector_col)
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    n_rows, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    n_pivots = min(REGIONS_PER_CELL * (n_rows // cell_rows + 1), MAX_REGIONS)
    pivots = bounded_sample(vectors, "id", n_pivots, n_rows).toArrow()["vector"]
    return VectorIndex.build(
        vectors,
        MetricTree.around(pivots, width or 1, max_norm or 1.0, page_entries),
        cell_rows,
    )


@dataclass(frozen=True)
class MetricTree(SearchMethod):
    """Bulk-loads and searches M-trees over vectors of dimension ``width`` and maximum norm ``reach``."""

    centres: np.ndarray
    width: int
    reach: float
    page_entries: int

    page_schema = """cell BIGINT, page INT, ids ARRAY<BIGINT>, vectors ARRAY<BIGINT>,
        parent_distances ARRAY<DOUBLE>, radii ARRAY<DOUBLE>, children ARRAY<BIGINT>"""
    score_type = "bigint"
    lowest_score = -(2**63 - 1)

    @classmethod
    def around(
        cls, pivots: pa.Array, width: int, max_norm: float, page_entries: int
    ) -> "MetricTree":
        """Create an instance that uses the given integer vectors as region centres."""
        without_regions = cls(np.zeros((0, width + 1)), width, max_norm, page_entries)
        return replace(without_regions, centres=without_regions.on_sphere(pivots))

    def _integers(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors.cast(pa.list_(pa.int64())), self.width, np.int64)[
            :, : self.width
        ]

    def on_sphere(self, vectors: pa.Array) -> np.ndarray:
        scaled = self._integers(vectors) / self.reach
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def directions(self, queries: pa.Array) -> np.ndarray:
        query_vectors = self._integers(queries)
        return np.column_stack(
            [
                query_vectors / _norms(query_vectors)[:, None],
                np.zeros(len(query_vectors)),
            ]
        )

    def regions_to_search(
        self, queries: pa.RecordBatch, cosines: np.ndarray, layout: Layout, k: int
    ) -> np.ndarray:
        scales = _norms(self._integers(queries["vector"])) * self.reach
        return (
            _chord_distance(cosines) - layout.radii
            <= _chord_distance(queries["floor"].to_numpy() / scales)[:, None]
            + TOLERANCE
        )

    def build_pages(self, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        ids = members["id"].to_numpy()
        vectors = self._integers(members["vector"])
        points = self.on_sphere(members["vector"])
        rng = np.random.default_rng(0)

        # Build breadth-first: the list grows during iteration, and a subtree's index is its page number.
        subtrees, pages = [(np.arange(len(ids)), 0)], []
        for rows, parent in subtrees:
            entries = rows
            radii = np.zeros(len(rows))
            children = np.full(len(rows), _NO_CHILD)
            if len(rows) > self.page_entries:
                groups = self._split(points, rows, rng)
                entries = np.array([pivot for _, pivot in groups])
                radii = np.array(
                    [
                        _distances(points[group], points[pivot]).max()
                        for group, pivot in groups
                    ]
                )
                children = len(subtrees) + np.arange(len(groups))
                subtrees += groups
            parent_distances = _distances(points[entries], points[parent])
            pages.append(
                (
                    ids[entries],
                    vectors[entries].ravel(),
                    parent_distances,
                    radii,
                    children,
                )
            )

        key_columns = [
            pa.repeat(members["cell"][0], len(pages)),
            pa.array(range(len(pages)), pa.int32()),
        ]
        return pa.table(
            [*key_columns, *map(pa.array, zip(*pages))],
            ["cell", "page", *_ENTRY_COLUMNS],
        )

    def _split(
        self, points: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> list[tuple[np.ndarray, int]]:
        """Cluster ``rows`` around random pivots and return each group with its most central member for routing."""
        n_groups = max(
            2, min(FANOUT, self.page_entries, -(-2 * len(rows) // self.page_entries))
        )
        labels = find_nearest_centroids(
            points[rows], points[rng.choice(rows, n_groups, replace=False)]
        )
        groups = [rows[labels == label] for label in np.unique(labels)]
        if len(groups) == 1:
            groups = np.array_split(rows, n_groups)
        return [
            (group, group[(points[group] @ points[group].mean(axis=0)).argmax()])
            for group in groups
        ]

    def scan(self, pages: pa.Table, cell_queries: pa.Table, top_k: Leaders) -> None:
        """Scan pages best-first by distance lower bound, each only for queries whose top k it could still improve."""
        query_vectors = self._integers(cell_queries["vector"])
        scales = _norms(query_vectors) * self.reach

        def get_search_radii(query_indices: np.ndarray) -> np.ndarray:
            return (
                _chord_distance(top_k.floors(query_indices) / scales[query_indices])[
                    :, None
                ]
                + TOLERANCE
            )

        queue = [(0.0, 0, np.arange(len(query_vectors)), None)]
        while queue:
            _, page_number, query_indices, query_parent_distances = heapq.heappop(queue)
            page = {
                name: pages[name][page_number].values.to_numpy()
                for name in _ENTRY_COLUMNS
            }
            entries = np.arange(len(page["ids"]))
            if query_parent_distances is not None:
                # Prune entries before scoring them, using the triangle inequality on query, parent and entry.
                is_candidate = np.abs(
                    query_parent_distances[:, None] - page["parent_distances"]
                ) - page["radii"] <= get_search_radii(query_indices)
                query_indices, entries = (
                    query_indices[is_candidate.any(axis=1)],
                    entries[is_candidate.any(axis=0)],
                )
            if not len(query_indices):
                continue
            scores = inner_products(
                query_vectors[query_indices],
                page["vectors"].reshape(-1, self.width)[entries],
            )
            if page["children"][0] == _NO_CHILD:
                row, entry = np.nonzero(scores >= top_k.floors(query_indices)[:, None])
                top_k.offer(
                    query_indices[row], page["ids"][entries[entry]], scores[row, entry]
                )
                continue
            distances = _chord_distance(scores / scales[query_indices, None])
            lower_bounds = distances - page["radii"][entries]
            is_candidate = lower_bounds <= get_search_radii(query_indices)
            for entry in np.flatnonzero(is_candidate.any(axis=0)):
                mask = is_candidate[:, entry]
                child = int(page["children"][entries[entry]])
                heapq.heappush(
                    queue,
                    (
                        lower_bounds[mask, entry].min(),
                        child,
                        query_indices[mask],
                        distances[mask, entry],
                    ),
                )


def inner_products(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute exact inner products between the rows of two integer matrices. Doubles are faster, and exact up to 2^53."""
    float_products = queries.astype(float) @ entries.astype(float).T
    if (
        float(np.abs(queries).max()) * float(np.abs(entries).max()) * queries.shape[1]
        < 2.0**53
    ):
        return float_products.astype(np.int64)
    if np.abs(float_products).max() >= 0.999 * 2.0**63:
        raise OverflowError(
            "An inner product does not fit in 64 bits; quantize with a smaller scale"
        )
    return queries @ entries.T


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of integer vectors. A zero vector gets norm 1, making it equidistant from all points."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)
