from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedsift.llm import plans
from feedsift.llm.simhash import (
    SimHash,
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)


def fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [tokens[i : i + 4] for i in range(max(1, len(tokens) - 3))] if tokens else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], radius: int = 4
) -> list[set[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                other for other in unvisited if (node ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(set(component))
    return components


def brute_force_simhash_clusters(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for cluster in find_connected_components(
        {simhash for _, simhash in doc_fingerprints}
    ):
        doc_ids = [
            doc_id
            for doc_id, simhash in doc_fingerprints
            if simhash in cluster and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(cluster, min(doc_ids, default=None))
    return [
        (doc_id, simhash, min_doc_ids[simhash]) for doc_id, simhash in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = Random(1)
    base_text = generate_text(rng, 700)
    texts = [*EDGE_CASE_TEXTS, "ONE", "É one", "é ONE", generate_text(rng, 400_000)]
    texts += [f"{base_text} {generate_text(rng, length)}" for length in range(40)]
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        rows[0],
        rows[7],
        (4, "twin"),
        (None, base_text),
        *[(None, "alone")] * 2,
    ]


def test_corpus_clusters_match_brute_force(spark, medium_data):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(medium_data, "documents")
    ]
    expected = Counter(
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in brute_force_simhash_clusters(rows)
    )
    assert collect_row_counts(plans.near_duplicates(spark, medium_data)) == expected


def test_edge_case_clusters_match_brute_force(spark, odd_rows):
    result = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, odd_rows))
    ).collect()
    actual = Counter(
        (doc_id, simhash % 2**64, cluster_id) for doc_id, simhash, cluster_id in result
    )
    assert actual == Counter(brute_force_simhash_clusters(odd_rows))


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, odd_rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, odd_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    min_doc_ids = {
        simhash: doc_id for _, simhash, doc_id in brute_force_simhash_clusters(odd_rows)
    }
    actual = [(row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()]
    assert all(doc_id == min_doc_ids[simhash] for doc_id, simhash in actual)
    assert all(
        sum(simhash in cluster for _, simhash in actual) == 1
        for cluster in find_connected_components({*min_doc_ids})
    )


def test_linking_handles_transitive_chains_and_skewed_buckets(spark):
    rng = Random(2)

    def flip_random_bits(value: int, count: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for step in range(300):
        chain.append(flip_random_bits(chain[-1], 5 if step % 100 == 50 else 4))
    fingerprints = {
        *chain,
        *(flip_random_bits(centre, rng.randrange(9), bit_width=30) for _ in range(500)),
    }
    nodes = pa.table({"node": np.array(list(fingerprints), np.uint64).view(np.int64)})
    clusters = {}
    linked_df = link_fingerprints(spark.createDataFrame(nodes), SimHash(tile_rows=8))
    for node, cluster in linked_df.collect():
        clusters.setdefault(cluster, set()).add(node % 2**64)
    expected = [
        cluster
        for cluster in find_connected_components(fingerprints)
        if len(cluster) > 1
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    is_masked_out = [
        differences & np.uint64(mask) == 0 for mask in covering_masks(radius)
    ]
    assert np.any(is_masked_out, axis=0).all()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
