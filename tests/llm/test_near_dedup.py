"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import make_corpus, generate_text, rank, sample_docs, tally
from wardwatch.llm import components, darts, near_dedup, steps
from wardwatch.runtime import create_literal_df


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def brute_force_dedup(docs):
    shingle_sets, cluster_ids = [shingles(text) for _, text in docs], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and similarity(shingle_sets[i], shingle_sets[j]) >= 0.8
        ):
            cluster_ids = [
                cluster_ids[i] if cid == cluster_ids[j] else cid for cid in cluster_ids
            ]
    for (doc_id, _), cluster_id in zip(docs, cluster_ids):
        members = [doc[0] for doc, cid in zip(docs, cluster_ids) if cid == cluster_id]
        yield doc_id, min(members, key=rank), len(members)


def mutate_words(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def assert_matches_brute_force(spark, docs):
    actual = near_dedup.cluster_near_duplicates(make_corpus(spark, docs)).collect()
    assert Counter(row[:3] for row in actual) == Counter(brute_force_dedup(docs))
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_signature_match_rate_approximates_weighted_jaccard():
    phrase = generate_text(1, 12) + " "
    body = generate_text(2, 60)
    texts = [
        phrase * 9 + body,
        phrase * 2 + body,
        phrase * 40,
        body,
        generate_text(3, 30_000) + body,
    ]
    shingle_sets = darts.build_shingle_sets(pa.array(texts), 5)
    indices = np.arange(len(texts))
    expected = np.array(
        [[similarity(shingles(a), shingles(b)) for a in texts] for b in texts]
    )
    assert darts.pairwise_weighted_jaccard(
        shingle_sets, indices, indices
    ) == pytest.approx(expected)
    signatures = darts.signatures(shingle_sets, 4000)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        expected, abs=0.03
    )
    unbatched_signature = darts.signatures(
        darts.build_shingle_sets(pa.array(texts[1:2]), 5), 4000
    )
    assert (unbatched_signature == signatures[1]).all()


def test_connected_components_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((leaf, 100) for leaf in range(101, 200))]
    components_df = components.connected_components(
        create_literal_df(spark, edges, components.EDGE_SCHEMA)
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((leaf, 100) for leaf in range(101, 200)),
    ]
    assert tally(components_df) == Counter(expected)


def test_sample_and_edge_case_docs_match_brute_force(spark, sample_dir):
    words = generate_text(5, 14).split()
    threshold_docs = [(7001, " ".join(words)), (7002, " ".join(words[:12]).upper())]
    assert similarity(*(shingles(text) for _, text in threshold_docs)) == 0.8
    assert_matches_brute_force(spark, sample_docs(sample_dir) + threshold_docs)


def test_dedup_keeps_one_row_per_cluster(spark, sample_dir):
    docs = sample_docs(sample_dir)
    # A doc_id that appears with different texts can be the ID of several clusters.
    member_counts = Counter(
        (cluster_id, size) for _, cluster_id, size in brute_force_dedup(docs)
    )
    expected = [
        (cid,)
        for (cid, size), count in member_counts.items()
        for _ in range(count // size)
    ]
    deduped_df = near_dedup.remove_near_duplicates(make_corpus(spark, docs))
    assert tally(deduped_df, "doc_id") == Counter(expected)


@pytest.mark.parametrize("broadcast_bytes", [steps.BROADCAST_GROUP_BYTES, 0])
def test_buckets_exceeding_block_size_preserve_clusters(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(steps, "BROADCAST_GROUP_BYTES", broadcast_bytes)
    monkeypatch.setattr(near_dedup, "SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr(near_dedup, "TEXTS_PER_BLOCK", 8)
    original = generate_text(1, 150)
    prefix = generate_text(2, 100)
    variants = [mutate_words(original, seed % 5, seed) for seed in range(150)]
    indirect_variants = [
        mutate_words(variants[seed], 2, 1000 + seed) for seed in range(4, 150, 5)
    ]
    prefixed_texts = [
        f"{prefix} {generate_text(seed, 8 + seed % 30)}" for seed in range(100, 200)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(variants + indirect_variants + prefixed_texts))
    )


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [])
