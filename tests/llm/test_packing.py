"""Tests that packing plans cover the length histogram with little padding and preserve all tokens."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import make_corpus, sample_docs, tally
from tests.llm.test_bpe import by_tokenizers, packed
from wardwatch.llm import bpe, packing
from wardwatch.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from wardwatch.llm.queries import TRAINING_VOCABULARY


def count_sequences(plan):
    return sum(count for _, count in plan)


def placed_pieces(spark, docs, capacity):
    tokenizer_path = bpe.tokenizer_file(TRAINING_VOCABULARY)
    pieces_df = packing.tokenize_into_pieces(
        make_corpus(spark, docs), tokenizer_path, capacity, end_id=2
    )
    return packing.pack_pieces(pieces_df, capacity)


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 100_000, 64))
    patterns = enumerate_full_patterns(histogram)
    weights = np.append(0, np.ones(64))
    pattern_counts = fit_pattern_counts(patterns, histogram, weights)
    matrix = np.array([np.bincount(pattern, minlength=65)[1:] for pattern in patterns])
    gradient = matrix @ (histogram[1:] - pattern_counts @ matrix)
    assert pattern_counts.min() >= 0
    assert gradient.max() < 2
    assert gradient[pattern_counts > 0] == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize("pieces", [0, 1, 300, 10**5, 10**11])
def test_plan_covers_all_pieces_with_bounded_padding(pieces):
    weights = np.exp(-np.arange(128) / 40)
    histogram = np.append(
        0, np.random.default_rng(2).multinomial(pieces, weights / weights.sum())
    )
    plan = plan_sequences(histogram)
    planned_counts = sum(
        (np.bincount(lengths, minlength=129) * count for lengths, count in plan), 0
    )
    assert (planned_counts == histogram).all()
    assert all(sum(lengths) <= 128 for lengths, _ in plan)
    assert count_sequences(plan) <= 1.01 * (histogram @ np.arange(129)) / 128 + 1


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([40, 30, 30] * 600, minlength=101)
    assert (
        count_sequences(plan_sequences(histogram))
        == 600
        < count_sequences(pack_best_fit_decreasing([], histogram))
    )


def test_sample_and_edge_case_docs_round_trip(spark, sample_dir):
    docs = sample_docs(sample_dir)
    expected = Counter()
    for (doc_id, _), ids in zip(docs, by_tokenizers(text or "" for _, text in docs)):
        ids, ends = [*ids, 2], range(len(ids) + 1, 0, -256)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, packed(ids[start:end])] += 1
    packed_df = placed_pieces(spark, docs, 256)
    assert (
        tally(packed_df, "doc_id", "piece", "start", "length", "token_ids") == expected
    )

    sequences = packing.assemble_sequences(packed_df).collect()
    unpacked = Counter()
    for _, token_ids, doc_ids, offsets in sequences:
        ids = np.frombuffer(token_ids, "<u4")
        assert offsets[0] == 0 and len(ids) <= 256
        unpacked.update(zip(doc_ids, map(packed, np.split(ids, offsets[1:]))))
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected.elements())
    assert len(sequences) <= 1.01 * sum(piece[3] for piece in expected.elements()) / 256


def test_empty_corpus(spark):
    assert placed_pieces(spark, [], 1024).count() == 0
