"""Test SimHash fingerprints, similarity edges and duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from thermocast.llm.components import connected_components
from thermocast.llm.jobs import near_duplicates
from thermocast.llm.simhash import (
    ForestConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    spanning_links,
)
from thermocast.llm.vantage_tree import VantageTree


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=4):
    points = np.array(list(fingerprints), np.uint64)
    return points[
        np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    ].tolist()


def reference_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, frozenset([left])) | components.get(
                right, frozenset([right])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(find_close_pairs({fp for _, fp in fingerprints}))
    for doc_id, fp in fingerprints:
        members = [
            other_id
            for other_id, other_fp in fingerprints
            if other_id is not None and other_fp in components[fp]
        ]
        yield doc_id, fp, min(members, default=None)


def make_near_duplicate_documents():
    words = generate_text(7, 1500).split()
    return [
        *make_edge_case_documents(),
        *((100 + n, " ".join(words[3 * n :])) for n in range(30)),
    ]


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    rows = make_near_duplicate_documents()
    groups = find_near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    )
    expected = list(reference_duplicate_groups(rows))
    assert Counter(
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in collect_tuples(groups)
    ) == Counter(expected)
    assert len({fp for _, fp, group_id in expected if group_id == 100}) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_documents()
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == group_id
    }
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(expected)
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize(
    "max_distance, forest",
    [
        (4, ForestConfig(shard_rows=40)),
        (4, ForestConfig(n_trees=1)),
        (7, ForestConfig()),
        (0, ForestConfig()),
    ],
)
def test_spanning_links_preserve_connectivity_across_partition_boundaries(
    spark, max_distance, forest
):
    rng, points = random.Random(max_distance), {0, 2**64 - 1}
    for _ in range(500):
        point = rng.getrandbits(64)
        for _ in range(4):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 8)))
            )
    points |= {rng.getrandbits(11) << 20 for _ in range(600)}
    fingerprints = spark.createDataFrame(
        zip(np.array(list(points), np.uint64).view(np.int64).tolist()), ["fingerprint"]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(spanning_links(fingerprints, max_distance, forest))
    ]
    pairs = [(a, b) for a, b in find_close_pairs(points, max_distance) if a < b]
    assert reference_components(edges) == reference_components(pairs)


def test_vantage_tree_prunes_most_leaves_and_splits_equidistant_points():
    points = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    tree = VantageTree(points, ForestConfig().mask(0), depth=10)
    assert sum(
        len(leaves) for _, leaves in tree.leaves_near(points, 1)
    ) < 0.04 * 2**10 * len(points)
    equidistant = points & ~tree.mask
    assert (
        np.bincount(
            VantageTree(equidistant, ForestConfig().mask(0), depth=4).leaves_of(
                equidistant
            )
        ).max()
        < len(equidistant) / 15
    )


def test_connected_components_resolves_chains_and_stars_over_multiple_passes(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 100)]
        + [(500, 501), (501, 500), (600, 600)]
    )
    roots = dict(
        collect_tuples(
            connected_components(
                spark.createDataFrame(edges, "a BIGINT, b BIGINT"), last_links=25
            )
        )
    )
    components = {
        node: {other for other in roots if roots[other] == roots[node]}
        for node in roots
    }
    assert components == reference_components(edges)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_duplicate_groups(rows)
    ]
    assert sorted(collect_tuples(near_duplicates(spark, sample_dir))) == sorted(
        expected
    )
