"""Tests for the counts and digests that the named queries compute from operator output."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.samples import tally
from tests.llm.test_bpe import by_tiktoken, by_tokenizers, packed
from tests.llm.test_exact_dedup import dedup_with_sql
from tests.llm.test_near_dedup import brute_force_dedup
from tests.llm.test_personal_data import REFERENCE_PATTERNS, find_reference_spans
from tests.llm.test_quality_rules import COUNT_COLUMNS, apply_reference_rules
from tests.llm.test_suffix_dedup import reference_dedup
from tests.support import read_input
from wardwatch.llm import queries
from wardwatch.llm.corpus import read_documents


@pytest.fixture(scope="module")
def docs(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_input(sample_dir, "documents")]


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_repeated_passages(spark, sample_dir, docs):
    expected = [
        (*row[:3], len(row[3]), digest(row[4])) for row in reference_dedup(docs, 50)
    ]
    assert tally(queries.repeated_passages(spark, sample_dir)) == Counter(expected)


def test_exact_copies(spark, sample_dir):
    expected = dedup_with_sql(read_documents(spark, sample_dir))
    assert tally(queries.exact_copies(spark, sample_dir)) == expected


def test_near_duplicates(spark, sample_dir, docs):
    actual = tally(
        queries.near_duplicates(spark, sample_dir), "doc_id", "class_id", "class_size"
    )
    assert actual == Counter(brute_force_dedup(docs))


def test_quality_verdicts(spark, sample_dir, docs):
    actual = tally(
        queries.quality_verdicts(spark, sample_dir), *COUNT_COLUMNS, "base_failed"
    )
    assert actual == Counter(apply_reference_rules(*doc)[:-1] for doc in docs)


def test_token_round_trip(spark, sample_dir, docs):
    expected = [
        (doc_id, len(ids), digest(packed(ids)), digest(text.encode()))
        for (doc_id, text), ids in zip(docs, by_tiktoken(text for _, text in docs))
    ]
    assert tally(queries.token_round_trip(spark, sample_dir)) == Counter(expected)


def test_balanced_shards(spark, sample_dir, docs):
    actual = tally(queries.balanced_shards(spark, sample_dir).drop("shard", "slot"))
    encoded = ((doc_id, text.encode()) for doc_id, text in docs)
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert actual == Counter(expected)


def test_packed_pieces(spark, sample_dir, docs):
    tokens_by_doc = {
        doc_id: [*ids, 2]
        for (doc_id, _), ids in zip(docs, by_tokenizers(text for _, text in docs))
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for doc_id, _, start, length, checksum, _, offset in pieces:
        assert checksum == zlib.crc32(
            packed(tokens_by_doc[doc_id][start : start + length])
        )
        assert offset + length <= 1024


def test_personal_data_spans(spark, sample_dir, docs):
    expected = Counter()
    for doc_id, text in docs:
        spans = find_reference_spans(text)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [span[0] for span in spans]
        expected[
            doc_id,
            *map(kinds.count, REFERENCE_PATTERNS),
            digest(serialized.encode()),
            serialized,
        ] += 1
    assert tally(queries.personal_data_spans(spark, sample_dir)) == expected
