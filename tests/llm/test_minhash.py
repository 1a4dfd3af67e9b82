"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from cardlake.llm import queries
from cardlake.llm.minhash import MinHash, near_duplicates
from cardlake.llm.stars import find_connected_components
from cardlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    apply_random_edits,
    make_docs_df,
    numbered,
    generate_text,
    load_table_as_dict,
    make_docs_with_invalid_ids,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(texts: dict, shingle_size: int) -> dict:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    candidates = (
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 0.79 < len(sets[b]) / len(sets[a]) < 1.27
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    return {
        node: (len(sets[node]), root, node == root)
        for node, root in components(sets, edges).items()
    }


def found(result_df) -> dict:
    return {row[0]: row[1:] for row in result_df.collect()}


def test_matches_brute_force_on_edge_cases_chains_and_long_texts(spark):
    edit_chain = [generate_text(1, 200)]
    for seed in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    long_text = generate_text(2, 40_000)
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "two WORDS",
            "Éa",
            "éa",
            "a " * 50,
            "a " * 7,
            *edit_chain,
            long_text,
            long_text + " x",
        ]
    )
    assert found(near_duplicates(make_docs_df(spark, texts))) == brute_force_clusters(
        texts, 5
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e", 2: "a b c d", 3: "p q r s", 4: "p q r"}
    assert found(
        near_duplicates(make_docs_df(spark, texts), MinHash(shingle_words=1))
    ) == brute_force_clusters(texts, 1)
    assert brute_force_clusters(texts, 1)[2] == (4, 1, False) and brute_force_clusters(
        texts, 1
    )[4] == (3, 4, True)


@pytest.mark.parametrize("tile_documents", [1024, 8])
def test_finds_duplicates_that_do_not_match_first_document_in_bucket(
    spark, no_broadcast, tile_documents
):
    """With one hash per band, all documents share a bucket whose first documents are too dissimilar to match the rest."""
    shared_prefix = generate_text(1, 300)
    base_texts = [f"{shared_prefix} {generate_text(10 + i, 60)}" for i in range(6)]
    texts = dict(
        enumerate(
            base_texts
            + [
                apply_random_edits(text, seed, 1 + seed % 9)
                for text in base_texts
                for seed in range(12)
            ]
        )
    )
    texts |= {
        -1 - seed: f"{shared_prefix} {generate_text(50 + seed, 70)}"
        for seed in range(5)
    }
    minhash = MinHash(bands=40, band_size=1)
    assert found(
        near_duplicates(make_docs_df(spark, texts), minhash, tile_documents)
    ) == brute_force_clusters(texts, 5)


def test_handles_invalid_ids_column_collisions_and_empty_input(spark):
    docs_df = make_docs_with_invalid_ids(
        spark, "a b c d e f", "digest", "kept", "component_id", "_fields"
    )
    assert found(near_duplicates(docs_df)) == {1: (2, 1, True), 2: (2, 1, False)}
    assert near_duplicates(make_docs_df(spark, {})).collect() == []


def test_query_matches_brute_force_on_supplied_documents(spark, supplied_dir):
    assert found(
        queries.near_duplicate_documents(spark, supplied_dir)
    ) == brute_force_clusters(load_table_as_dict(supplied_dir), 4)


def test_connected_components_on_chain_hub_and_random_edges(spark, no_broadcast):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *((nodes[100], node) for node in nodes[101:300]),
    ]
    edges += [rng.sample(nodes[300:], 2) for _ in range(150)]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high long, low long"
    )
    assert dict(find_connected_components(edges_df).collect()) == {
        node: root for node, root in components(nodes, edges).items() if root != node
    }
