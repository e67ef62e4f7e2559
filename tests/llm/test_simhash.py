"""Tests for SimHash fingerprints and pigeonring search against brute-force references."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    replace_random_words,
    sort_null_safe,
    prose,
    read_stored_rows,
)
from waybill.llm.pigeonring import chain_masks, find_spanning_edges
from waybill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprints,
    near_copy_groups,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in columns), 2
    )


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    """Map each node to its connected component in the graph defined by ``edges``."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        larger, smaller = sorted(
            (components[src], components[dst]), key=len, reverse=True
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: frozenset(component) for node, component in components.items()}


def reference_near_duplicate_clusters(
    fingerprints, max_distance: int = 4
) -> dict[int, frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) & ALL_BITS).bit_count() <= max_distance),
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÄ \n ", max_size=30)), st.integers(1, 5))
def test_fingerprint_bits_are_majority_vote_of_shingle_hashes(texts, shingle_size):
    actual = compute_fingerprints(
        pa.array(texts, pa.string()), shingle_size
    ).to_pylist()
    assert [value & ALL_BITS for value in actual] == [
        reference_fingerprint(t, shingle_size) for t in texts
    ]


@settings(deadline=None)
@given(st.integers(0, ALL_BITS), st.sets(st.integers(0, 63), max_size=6))
def test_close_pair_has_a_chain_within_all_thresholds(ring_mask, flipped_bits):
    diff_mask = sum(1 << bit for bit in flipped_bits) & ring_mask
    distance = len(flipped_bits)
    assert any(
        all(
            (diff_mask & int(mask)).bit_count() <= threshold
            for threshold, mask in enumerate(chains)
        )
        and chains[-1] == ring_mask
        for chains in chain_masks(ring_mask, distance)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 4096), (4, 150), (2, 60), (0, 4096)]
)
def test_spanning_edges_give_same_components_as_all_pairs(spark, distance, bucket_rows):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, max_flips in [(500, 9), *[(5, 6)] * 100]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flips = rng.sample(range(0, 64, 2), rng.randint(0, max_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in flips)) - 2**63)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    fingerprints_df = session.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    edges = find_spanning_edges(fingerprints_df, distance, bucket_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_clusters(fingerprints, distance)
    assert len(edges) < 3 * len(fingerprints)


def test_deduplicates_edge_case_rows_and_large_cluster(spark, without_broadcasts):
    near_duplicates = [
        (doc_id, replace_random_words(prose(0, 400), doc_id, doc_id % 4))
        for doc_id in range(100, 300)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = reference_near_duplicate_clusters(fingerprints)
    expected = []
    canonical_rows = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        group = [
            row
            for row, other in zip(rows, fingerprints)
            if other in clusters[fingerprint]
        ]
        canonical_rows[clusters[fingerprint]] = min(
            group, key=lambda row: (row[0] is None, row[0] or 0)
        )
        expected.append((doc_id, canonical_rows[clusters[fingerprint]][0], len(group)))
    docs_df = make_documents_df(spark, rows)
    actual = collect_sorted(
        find_near_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    )
    assert actual == sort_null_safe(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_null_safe(
        canonical_rows.values()
    )
    assert (
        deduplicated_df.columns == docs_df.columns
        and max(size for *_, size in expected) > 100
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_all_pairs_reference(spark, realistic):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_rows(realistic)
    }
    clusters = reference_near_duplicate_clusters(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id, other in fingerprints.items()
                if other in clusters[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    actual = collect_sorted(
        near_copy_groups(spark, realistic), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_null_safe(expected)
