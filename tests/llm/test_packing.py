"""Test that packed sequences contain every token exactly once and that the genetic algorithm beats best fit."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    reference_token_ids,
    make_edge_case_documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from thermocast.llm.evolution import Island
from thermocast.llm.jobs import packed_documents
from thermocast.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from thermocast.llm.vocabulary import Vocabulary


def reference_token_pieces(rows, max_tokens):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def get_sequence_lengths(packed_rows, max_tokens):
    """Return the token count of each sequence, asserting that none has gaps, overlaps or too many tokens."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= max_tokens
    return lengths


def generate_triplet_sizes(n_bins):
    """Generate sizes that exactly fill ``n_bins`` bins of 1000, three per bin, a known hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(0, 99))
@settings(max_examples=60, deadline=None)
def test_offspring_are_valid_packings_and_best_cost_never_increases(sizes, seed):
    island = Island(
        np.array(sorted(sizes, reverse=True)), 100, np.random.default_rng(seed)
    )
    initial_population = island.founders(3)
    final_population = island.evolve(initial_population, 8, 3)
    for packing in [
        *final_population,
        island.cross(initial_population[1], initial_population[2]),
    ]:
        assert packing.min() == 0
        assert 0 < island.fills(packing).min() and island.fills(packing).max() <= 100
    assert island.cost(final_population[0]) <= min(map(island.cost, initial_population))


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    sizes = generate_triplet_sizes(40)
    island = Island(sizes, 1000, np.random.default_rng(0))
    pieces = spark.createDataFrame(
        enumerate(sizes.tolist()), "doc_id BIGINT, length BIGINT"
    )
    packed_rows = pack_pieces(pieces, 1000).collect()
    assert (
        len(get_sequence_lengths(packed_rows, 1000))
        <= 42
        < island.cost(island.founders(1)[0])[0]
    )
    assert sorted(pack_pieces(pieces.repartition(3), 1000).collect()) == sorted(
        packed_rows
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_documents()
    pieces = tokenize_into_pieces(
        add_conflicting_columns(create_documents_df(spark, rows), "ids"),
        Vocabulary(spark),
        max_tokens=100,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces, "offset"), 100, EvolutionConfig(pool_pieces=5)
    ).cache()
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_token_pieces(rows, 100)
    )
    assert get_sequence_lengths(packed_rows, 100) == {
        key: len(sequence.ids) // 4 for key, sequence in sequences.items()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert_conflicting_columns_preserved(packed_rows)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces = spark.createDataFrame([(None,), (0,), (10,), (11,)], "length BIGINT")
    assert set(collect_tuples(pack_pieces(pieces, 10))) == {
        (None, None, None),
        (0, None, None),
        (10, 0, 0),
        (11, None, None),
    }


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), Vocabulary(spark))
        ).collect()
        == []
    )


def test_job_sequence_count_is_near_optimal(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    packed_rows = packed_documents(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_token_pieces(rows, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = get_sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= sum(lengths.values()) / 2048 + 2
