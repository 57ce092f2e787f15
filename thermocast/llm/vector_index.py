"""Shared index layout and two-pass top-k search for exact and approximate vector search.

Each vector is assigned to the region of its nearest centroid. Regions are concatenated and split into
equal-sized cells, so small regions share a cell and a large one spans many. The first pass searches one cell of
the query's nearest region. Its k-th best score is the initial threshold for the second pass over the other cells.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.udf import apply_nondeterministic_udf
from thermocast.llm.batches import expand_ranges
from thermocast.llm.cells import search_cells
from thermocast.llm.columns import column
from thermocast.llm.parameters import load_parameters, save_parameters
from thermocast.session import get_target_parallelism
from thermocast.sources.paths import join_path, escape_glob
from thermocast.sources.workspace import materialize

# Centroids are serialized with every task, so their count is capped. Beyond it, regions grow and span more cells.
MAX_REGIONS = 4096

CELL_ROWS = 8192
QUERY_BLOCK_ROWS = 4096

# Maximum number of entries in a temporary matrix.
MAX_MATRIX_ENTRIES = 2**20


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or a component is null, NaN or infinite."""
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    return vectors.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically greatest vector."""
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def iter_row_blocks(n_rows: int, entries_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to keep a matrix within ``MAX_MATRIX_ENTRIES``."""
    step = max(1, MAX_MATRIX_ENTRIES // max(entries_per_row, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid. Points and centroids must be unit vectors."""
    nearest = np.zeros(len(points), np.int32)
    for rows in iter_row_blocks(len(points), len(centroids)):
        nearest[rows] = (points[rows] @ centroids.T).argmax(axis=1)
    return nearest


class Leaders:
    """Tracks the top k candidates for each query in a block, ordered by descending score, then ascending id."""

    def __init__(self, query_ids: np.ndarray, thresholds: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.vacant = np.ones(self.scores.shape, bool)

    def floors(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to be considered for each query's top k."""
        return self.scores[query_indices, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each candidate into the top k of its query, excluding self-matches."""
        is_eligible = (scores >= self.floors(query_indices)) & (
            ids != self.query_ids[query_indices]
        )
        affected = np.unique(query_indices[is_eligible])
        group_keys = np.concatenate(
            [np.repeat(affected, self.k), query_indices[is_eligible]]
        )
        current = (self.ids, self.vacant, self.scores)
        incoming = (ids, np.zeros(len(ids), bool), scores)
        merged = [
            np.concatenate([old[affected].ravel(), new[is_eligible]])
            for old, new in zip(current, incoming)
        ]
        order = np.lexsort((merged[0], merged[1], -merged[2], group_keys))
        top_indices = order[
            np.searchsorted(group_keys[order], affected)[:, None] + np.arange(self.k)
        ]
        for old, values in zip(current, merged):
            old[affected] = values[top_indices]

    def table(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` for the filled top-k slots."""
        slots = np.nonzero(~self.vacant)
        return pa.table(
            {
                "query_id": self.query_ids[slots[0]],
                "vec_id": self.ids[slots],
                "score": self.scores[slots],
            }
        )


class SearchMethod(ABC):
    """Array operations for one index type. It is sent to tasks and persisted, so fields must be arrays or numbers."""

    centres: np.ndarray
    page_schema: str
    score_type: str
    lowest_score: float

    @abstractmethod
    def on_sphere(self, vectors: pa.Array) -> np.ndarray:
        """Map indexed vectors to unit vectors for comparison with the centroids."""

    @abstractmethod
    def directions(self, queries: pa.Array) -> np.ndarray:
        """Map queries to unit vectors for comparison with the centroids."""

    @abstractmethod
    def build_pages(self, cell_vectors: pa.Table) -> pa.Table:
        """Build one cell's index pages from rows of ``cell``, ``region``, ``id`` and ``vector``."""

    @abstractmethod
    def regions_to_search(
        self, queries: pa.RecordBatch, cosines: np.ndarray, layout: "Layout", k: int
    ) -> np.ndarray:
        """Return a mask of the regions each query must search, given its cosine similarity to each centroid."""

    @abstractmethod
    def scan(self, pages: pa.Table, probes: pa.Table, top_k: Leaders) -> None:
        """Scan one cell for a block of queries and merge promising candidates into ``top_k``."""


@dataclass(frozen=True)
class Layout:
    """The row count and covering radius of each region, and the total number of cells."""

    counts: np.ndarray
    radii: np.ndarray
    n_cells: int

    def cells_at(self, regions: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the cell at each row offset within its region, modulo the region size. Regions must not be empty."""
        ends = np.cumsum(self.counts)
        return ((ends - self.counts)[regions] + offsets % self.counts[regions]) // -(
            -ends[-1] // self.n_cells
        )

    def visits(
        self, region_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Expand a query-by-region mask into probes: query index, cell, and the regions to search in that cell."""
        query_indices, regions = np.nonzero(region_mask & (self.counts > 0))
        first_cells = self.cells_at(regions, 0)
        last_cells = self.cells_at(regions, -1)
        pair_ids, cells = expand_ranges(first_cells, last_cells - first_cells + 1)
        keys, starts = np.unique(
            query_indices[pair_ids] * self.n_cells + cells, return_index=True
        )
        region_lists = pa.ListArray.from_arrays(
            np.append(starts, len(pair_ids)), regions[pair_ids].astype(np.int32)
        )
        return keys // self.n_cells, keys % self.n_cells, region_lists


@dataclass(frozen=True)
class VectorIndex:
    """A table of index pages on shared storage, with the metadata needed to route queries to them."""

    method: SearchMethod
    layout: Layout
    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, method: SearchMethod, cell_rows: int = CELL_ROWS
    ) -> "VectorIndex":
        """Build an index from a DataFrame with ``id`` and ``vector`` columns."""

        def assign_regions(batch: pa.Array) -> pa.Array:
            points = method.on_sphere(batch)
            regions = find_nearest_centroids(points, method.centres)
            distances = np.linalg.norm(points - method.centres[regions], axis=1)
            return pa.StructArray.from_arrays(
                [regions, distances], ["region", "distance"]
            )

        assignment = apply_nondeterministic_udf(
            assign_regions, "STRUCT<region: INT, distance: DOUBLE>", "vector"
        )
        assigned = materialize(
            deduplicate_by_id(vectors)
            .withColumn("place", assignment)
            .select("id", "vector", "place.*")
        )
        counts = np.zeros(len(method.centres), np.int64)
        radii = np.zeros(len(method.centres))
        for region, count, radius in (
            assigned.groupBy("region").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[region], radii[region] = count, radius
        layout = Layout(counts, radii, max(1, -(-int(counts.sum()) // cell_rows)))

        def assign_cells(regions: pa.Array, id_hashes: pa.Array) -> pa.Array:
            return pa.array(layout.cells_at(regions.to_numpy(), id_hashes.to_numpy()))

        with_cell = assigned.withColumn(
            "cell",
            apply_nondeterministic_udf(
                assign_cells, "bigint", "region", F.xxhash64("id")
            ),
        )
        by_cell = with_cell.repartition(
            min(layout.n_cells, get_target_parallelism(vectors.sparkSession)), "cell"
        )
        pages = by_cell.groupBy("cell").applyInArrow(
            lambda rows: method.build_pages(rows), method.page_schema
        )
        return cls(method, layout, materialize(pages))

    def save(self, folder: str) -> None:
        """Write the index to a new folder so later jobs can search it without rebuilding it."""
        self.pages.write.parquet(join_path(folder, "pages"))
        for component in (self.layout, self.method):
            save_parameters(
                self.pages.sparkSession,
                vars(component),
                join_path(folder, type(component).__name__),
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, method_type: type[SearchMethod]
    ) -> "VectorIndex":
        """Load the index saved in ``folder``. Fails if it was built with a different search method."""
        components = [
            type_(**load_parameters(spark, join_path(folder, type_.__name__)))
            for type_ in (method_type, Layout)
        ]
        return cls(
            *components,
            spark.read.schema(method_type.page_schema).parquet(
                join_path(escape_glob(folder), "pages")
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1, ties go to the smaller id, and the row with the query's own id is excluded.
        Queries are filtered and deduplicated in the same way as the indexed vectors.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        query_df = deduplicate_by_id(
            filter_valid_vectors(queries, id_col, vector_col)
        ).withColumnRenamed("id", "query_id")
        query_df = query_df.filter(F.lit(bool(self.layout.counts.any()))).withColumn(
            "draw", F.xxhash64("query_id")
        )
        min_score = F.lit(self.method.lowest_score).cast(self.method.score_type)

        first_pass = materialize(
            self._search_pass(
                query_df.withColumn("floor", min_score), k, block_rows, is_first=True
            )
        )
        thresholds = first_pass.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        with_threshold = query_df.join(thresholds, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", min_score)
        )
        candidates = first_pass.union(
            self._search_pass(with_threshold, k, block_rows, is_first=False)
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _search_pass(
        self, queries: DataFrame, k: int, block_rows: int, is_first: bool
    ) -> DataFrame:
        method, layout = self.method, self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries_per_query = (
                len(method.centres) + layout.n_cells * method.centres.shape[1]
            )
            for block in (
                batch[rows]
                for batch in batches
                for rows in iter_row_blocks(len(batch), entries_per_query)
            ):
                cosines = np.where(
                    layout.counts > 0,
                    method.directions(block["vector"]) @ method.centres.T,
                    -2.0,
                )
                nearest_regions = cosines.argmax(axis=1)
                first_pass_cells = layout.cells_at(
                    nearest_regions, block["draw"].to_numpy()
                )
                query_indices, cells, regions = layout.visits(
                    method.regions_to_search(block, cosines, layout, k)
                )
                in_pass = (cells == first_pass_cells[query_indices]) == is_first
                probes = block.take(query_indices[in_pass]).append_column(
                    "cell", pa.array(cells[in_pass])
                )
                yield probes.append_column("regions", regions.filter(in_pass))

        def scan_cell(pages: pa.Table, probes: pa.Table) -> pa.Table:
            top_k = Leaders(
                probes["query_id"].to_numpy(), probes["floor"].to_numpy(), k
            )
            if len(pages):
                method.scan(pages.sort_by("page"), probes, top_k)
            return top_k.table()

        query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
        probes = materialize(
            queries.mapInArrow(
                route_queries, f"{query_schema}, cell BIGINT, regions ARRAY<INT>"
            )
        )
        result_schema = f"query_id BIGINT, vec_id BIGINT, score {method.score_type}"
        return search_cells(self.pages, probes, block_rows, scan_cell, result_schema)
