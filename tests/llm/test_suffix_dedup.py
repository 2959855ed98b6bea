"""Tests for substring deduplication and suffix array construction against brute-force references."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from tests.llm.samples import make_corpus, generate_text, rank, sample_docs
from wardwatch.llm import bwt, suffix_dedup
from wardwatch.llm.arrays import Texts
from wardwatch.llm.fragments import cut_fragments
from wardwatch.llm.steps import open_task_filesystem


def reference_dedup(docs, length):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_rank_by_window = {}
    for doc_id, data in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank(doc_id))
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank(doc_id):
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), sum(removal_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def assert_matches_reference(spark, docs, length=50):
    actual = suffix_dedup.remove_duplicate_substrings(
        make_corpus(spark, docs), length
    ).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept_bytes) for row in actual
    )
    assert actual == Counter(reference_dedup(docs, length))


@pytest.mark.parametrize(
    "alphabet, longest", [(b"ab\0\xff", 12), (bytes(range(256)), 300)]
)
def test_suffix_array_matches_sorted_suffixes(tmp_path, monkeypatch, alphabet, longest):
    monkeypatch.setattr(bwt, "PAGE_ENTRIES", 10 * longest)
    rng = random.Random(1)
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(longest))) for _ in range(40)
    ] * 2
    texts = Texts(pa.array(strings))
    suffix_array, lcp = bwt.build_suffix_array(
        texts, open_task_filesystem(tmp_path.as_uri())
    )
    suffixes = sorted(
        (string[start:], offset + start)
        for string, offset in zip(strings, texts.offsets)
        for start in range(len(string))
    )
    assert suffix_array.tolist() == [position for _, position in suffixes]
    expected_lcp = [
        len(os.path.commonprefix((a, b))) for (a, _), (b, _) in pairwise(suffixes)
    ]
    assert lcp.tolist() == [0, *expected_lcp]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length", [16, 33, 50])
def test_fragments_cover_each_window_once_with_consistent_anchors(length):
    strings = [
        generate_text(1, 9000),
        "short",
        generate_text(2, 7) + generate_text(1, 9000),
        "ab" * 200,
    ]
    texts = Texts(pa.array(strings))
    fragments = cut_fragments(texts, length)
    data = texts.data.tobytes()
    windows = [
        (position, anchor)
        for start, end, anchor in zip(
            fragments.starts, fragments.ends, fragments.hashes
        )
        for position in range(start, end - length + 1)
    ]
    spans = pairwise(texts.offsets)
    expected = [
        position for start, end in spans for position in range(start, end - length + 1)
    ]
    assert [position for position, _ in windows] == expected
    anchor_by_window = {}
    for position, anchor in windows:
        assert (
            anchor_by_window.setdefault(data[position : position + length], anchor)
            == anchor
        )


def test_sample_and_edge_case_docs_match_reference(spark, sample_dir):
    assert_matches_reference(spark, sample_docs(sample_dir))


def test_substrings_near_min_length_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_SURROUNDINGS", 5)
    monkeypatch.setattr(suffix_dedup, "MOST_CROWDED_ANCHORS", 2**40)
    passage = generate_text(0, 30)
    rng = random.Random(2)
    docs = [
        (
            doc_id,
            generate_text(doc_id, 4)
            + passage[rng.randrange(9) : rng.randrange(25, 45)]
            + "|",
        )
        for doc_id in range(1, 300)
    ]
    assert_matches_reference(spark, docs, length=31)


def test_empty_corpus(spark):
    assert_matches_reference(spark, [])
