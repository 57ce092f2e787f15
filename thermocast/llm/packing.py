"""Bin-pack documents into fixed-length training sequences, splitting only those longer than one sequence.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so every pool has a similar
length distribution. Each pool is packed by an island-model genetic algorithm, with one Spark group per island.
Between epochs, a shuffle migrates each island's best individuals to the next island in a ring topology.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.batches import expand_ranges, iter_text_batches
from thermocast.llm.columns import (
    column,
    materialize_with_row_ids,
    text_or_empty,
    unwrap_rows,
)
from thermocast.llm.evolution import Island
from thermocast.llm.vocabulary import Vocabulary
from thermocast.operators.ordering import number_rows_globally
from thermocast.session import get_target_parallelism
from thermocast.settings import SEED

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_POPULATION_SCHEMA = (
    "pool BIGINT, island INT, sizes ARRAY<INT>, packing ARRAY<INT>, cost ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings that control the search budget per pool."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 16
    migrants: int = 1
    seed: int = SEED


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (token ids serialized as ``ID_TYPE``). Null or empty text produces one piece containing only ``end_id``; long
    text is never truncated. Every row is treated as a document, including duplicates and rows with null ids.
    Empty input returns no rows. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"])
        ):
            encoded = vocabulary.encode(sub_batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            doc_indices, piece_indices = expand_ranges(0, -(-doc_lengths // max_tokens))
            starts = piece_indices * max_tokens
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
            byte_offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            id_bytes = pa.Array.from_buffers(
                pa.large_binary(),
                len(piece_indices),
                [None, *map(pa.py_buffer, (byte_offsets, ids))],
            )
            arrays = [
                sub_batch["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                starts,
                lengths,
                id_bytes.cast(pa.binary()),
            ]
            yield pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences are contiguous and hold at most ``max_tokens``.

    No pool uses more sequences than best-fit decreasing would. The result is independent of input order and
    partitioning because ties in length are broken by row hash. Duplicate rows are each placed separately.
    Pieces whose ``length`` is null or outside 1 to ``max_tokens`` get null in both columns. Empty input returns
    no rows. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    materialized = materialize_with_row_ids(pieces, room=max_tokens - F.col("length"))
    valid_pieces = materialized.filter(F.col("room").between(0, max_tokens - 1)).drop(
        "row"
    )
    ranked, n_pieces = number_rows_globally(valid_pieces, ["room", "content", "row_id"])

    # Pieces that fill a whole sequence rank first and can skip the search.
    is_full = F.col("room") == 0
    n_full = ranked.filter(is_full).count()
    n_pools = max(1, -(-(n_pieces - n_full) // config.pool_pieces))
    pooled_pieces = ranked.filter(~is_full).selectExpr(
        "row_id",
        f"int({max_tokens} - room) AS size",
        f"(position - {n_full}) % {n_pools} AS pool",
        f"(position - {n_full}) DIV {n_pools} AS item",
    )
    pools = pooled_pieces.groupBy("pool").agg(
        F.sort_array(F.collect_list("size"), asc=False).alias("sizes")
    )
    bins = _select_best_placements(
        _evolve_populations(pools, n_pools, max_tokens, config)
    )

    pooled_placements = pooled_pieces.join(bins, ["pool", "item"]).withColumn(
        "sequence_id", F.expr(f"{n_full} + bin * {n_pools}L + pool")
    )
    full_placements = ranked.filter(is_full).selectExpr(
        "row_id", "position AS sequence_id", "0L AS offset"
    )
    placements = full_placements.union(
        pooled_placements.select(full_placements.columns)
    )
    return unwrap_rows(
        materialized.join(placements, "row_id", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    boundary_cols = [
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    ]
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids, *boundary_cols)
    )


def _evolve_populations(
    pools: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the final population of every island."""
    n_partitions = min(
        n_pools * config.islands, get_target_parallelism(pools.sparkSession)
    )
    individuals = pools.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _make_island_epoch_fn(epoch, capacity, config), _POPULATION_SCHEMA
        )
    return individuals


def _make_island_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    """Return a function that evolves one island for one epoch. It is seeded so task retries are deterministic."""

    def evolve_island(individuals: pa.Table) -> pa.Table:
        pool_id, island_id, sizes = (
            individuals[name][0] for name in ("pool", "island", "sizes")
        )
        rng = np.random.default_rng(
            [config.seed, pool_id.as_py(), island_id.as_py(), epoch]
        )
        island = Island(sizes.values.to_numpy(), capacity, rng)
        if epoch == 0:
            population = island.founders(config.population)
        else:
            population = [
                packing.values.to_numpy() for packing in individuals["packing"]
            ]
        survivors = island.evolve(
            population, config.children_per_epoch, config.population
        )
        migrants = survivors[: config.migrants]
        target_islands = [island_id.as_py()] * len(survivors) + [
            (island_id.as_py() + 1) % config.islands
        ] * len(migrants)
        return pa.table(
            {
                "pool": pa.repeat(pool_id, len(target_islands)),
                "island": pa.array(target_islands, pa.int32()),
                "sizes": pa.array([sizes.values.to_numpy()] * len(target_islands)),
                "packing": pa.array(
                    [packing.astype(np.int32) for packing in survivors + migrants]
                ),
                "cost": pa.array(
                    [island.cost(packing) for packing in survivors + migrants]
                ),
            }
        )

    return evolve_island


def _select_best_placements(individuals: DataFrame) -> DataFrame:
    """Return the ``bin`` and ``offset`` for each ``pool`` and ``item``, using the pool's lowest-cost packing."""
    best_packings = individuals.groupBy("pool").agg(
        F.min(F.struct("cost", "packing", "sizes")).alias("best")
    )
    items = best_packings.selectExpr(
        "pool", "posexplode(arrays_zip(best.packing, best.sizes)) AS (item, placed)"
    )
    placements = items.selectExpr(
        "pool", "item", "placed.packing AS bin", "placed.sizes AS size"
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    )
    return placements.select(
        "pool", "item", "bin", (cumulative_size - F.col("size")).alias("offset")
    )
