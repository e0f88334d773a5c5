import random

import numpy as np
import pytest
import xxhash

from tablesync.llm import queries
from tablesync.llm.gray_tree import GrayTree, gray_rank
from tablesync.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    build_similarity_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    prose,
    create_docs_df,
    split_words,
)
from tests.support import to_multiset, create_df


def plain_fingerprint(text):
    words = split_words(folded(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def close_pairs(hashes, max_distance):
    return {
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return components


def generate_clustered_hashes(count, num_bits=64):
    rng, hashes = random.Random(count), [0]
    while len(set(hashes)) < count:
        base_hash = (
            rng.choice(hashes) if rng.random() < 0.7 else rng.getrandbits(num_bits)
        )
        flipped_bits = rng.sample(range(num_bits), rng.randint(1, 4))
        hashes.append(base_hash ^ sum(1 << bit for bit in flipped_bits))
    return list(set(hashes))


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1), "x y z " * 25_000]
    rows = compute_fingerprints(documents(spark, texts)).collect()
    actual = {key.doc_id: fingerprint % 2**64 for key, fingerprint in rows}
    assert actual == dict(enumerate(map(plain_fingerprint, texts)))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize(
    "count, distance", [(1, 2), (2, 4), (333, 0), (777, 2), (1500, 3)]
)
def test_gray_tree_finds_each_pair_within_hamming_distance_once(count, distance):
    hashes = generate_clustered_hashes(count)
    tree = GrayTree(np.array(hashes, np.uint64))
    actual = [
        tuple(sorted(pair))
        for left, right in tree.close_pairs(distance)
        for pair in zip(tree.leaves[left].tolist(), tree.leaves[right].tolist())
    ]
    assert sorted(actual) == sorted(close_pairs(hashes, distance))


def test_splitting_skewed_cells_preserves_connected_components(spark):
    # Half of the hashes share two thirds of their bits, so they fall into the same cells.
    skewed_hashes = [
        sum((bits >> i & 1) << 3 * i for i in range(21))
        for bits in generate_clustered_hashes(600, 21)
    ]
    hashes = list({*skewed_hashes, *generate_clustered_hashes(600, 63)})
    fingerprints_df = create_df(
        spark, [(value,) for value in hashes], "fingerprint long"
    )
    edges = build_similarity_edges(fingerprints_df, 2, cell_rows=128).collect()
    assert find_connected_components(edges) == find_connected_components(
        close_pairs(hashes, 2)
    )


def test_sample_corpus_dedup_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(row.text) for doc_id, row in corpus.items()
    }
    components = find_connected_components(close_pairs(set(fingerprints.values()), 2))
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    expected = []
    for doc_id, fingerprint in fingerprints.items():
        canonical_id = min(
            min_doc_ids[other] for other in components.get(fingerprint, [fingerprint])
        )
        expected.append(
            (doc_id, f"{fingerprint:016x}", canonical_id, canonical_id == doc_id)
        )
    assert to_multiset(queries.simhash_near_dedup(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark, each_route):
    long_text, other_text = prose(1, 20_000), prose(2)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, other_text),
        (None, other_text),
    ]
    rows += [(7, None), (7, None), *[(n, "") for n in range(8, 40)]]
    deduped_df = drop_near_duplicates(create_docs_df(spark, rows))
    assert to_multiset(deduped_df) == to_multiset(
        [(3, f"{long_text} more"), (None, other_text), (7, None)]
    )
