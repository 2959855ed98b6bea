"""Test importance resampling against held-out labels, and its Gumbel top-k selection."""

import os
import statistics

import pytest

from tests.llm.samples import make_corpus, labels, edge_case_docs, generate_text
from wardwatch.llm.corpus import read_documents, read_labels
from wardwatch.llm.importance import ResamplingSettings, importance_sample

SMALL = {"bucket_bits": 14}


@pytest.fixture(scope="module")
def larger_dir():
    """Return the path to a sample with enough toxic documents to learn their rarer words."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_drops_low_quality_and_keeps_clean_holdout_documents(spark, study_dir):
    labels_df = read_labels(spark, study_dir)
    result_df = importance_sample(
        read_documents(spark, study_dir), labels_df.filter("doc_id % 4 > 0")
    )
    holdout_rows = result_df.join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    ).collect()
    assert (
        statistics.mean(
            row.kept for row in holdout_rows if row.quality and not row.toxic
        )
        >= 0.98
    )
    assert statistics.mean(row.kept for row in holdout_rows if not row.quality) <= 0.15


def test_drops_long_documents_with_words_absent_from_target(spark):
    # Every fifth text ends in a synthetic toxic word, and the last fifty are unlabelled.
    texts = (
        generate_text(n, 100 if n < 550 else 5000) + " zork" * 2 * (n % 5 == 0)
        for n in range(600)
    )
    labels_df = labels(spark, [(n, 1, int(n % 5 == 0)) for n in range(550)])
    holdout_df = importance_sample(
        make_corpus(spark, enumerate(texts)), labels_df
    ).filter("doc_id >= 550")
    assert {row.doc_id for row in holdout_df.collect() if not row.kept} == set(
        range(550, 600, 5)
    )


def test_drops_toxic_holdout_documents(spark, larger_dir):
    labels_df = read_labels(spark, larger_dir)
    result_df = importance_sample(
        read_documents(spark, larger_dir), labels_df.filter("doc_id % 4 > 0")
    )
    holdout_rows = result_df.join(
        labels_df.filter("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    ).collect()
    assert statistics.mean(row.kept for row in holdout_rows if not row.toxic) >= 0.99
    assert statistics.mean(row.kept for row in holdout_rows if row.toxic) <= 0.1


def test_selects_top_k_by_log_weight_plus_gumbel_noise(spark):
    docs_df = make_corpus(spark, [(n, generate_text(n, 30)) for n in range(3000)])
    labels_df = labels(spark, [(n, 1, 0) for n in range(500)])
    rows = importance_sample(
        docs_df, labels_df, ResamplingSettings(keep=700, max_labels=200, **SMALL)
    ).collect()
    rows.sort(key=lambda row: -row.sampling_key)
    assert [row.kept for row in rows] == [True] * 700 + [False] * 2300
    noise = [row.sampling_key - row.log_weight for row in rows]
    assert statistics.mean(noise) == pytest.approx(0.577, abs=0.08)
    assert statistics.stdev(noise) == pytest.approx(1.283, abs=0.08)


def test_keeps_all_non_blank_documents_when_no_labels_are_usable(spark):
    invalid_labels_df = labels(
        spark, [(None, 0, 0), (9004, 1, None), (9004, 1, None), (9005, None, 1)]
    )
    rows = importance_sample(
        make_corpus(spark, edge_case_docs()),
        invalid_labels_df,
        ResamplingSettings(**SMALL),
    ).collect()
    assert len(rows) == len(edge_case_docs())
    assert {row.doc_id for row in rows if not row.kept} == {9001, 9002, 9003, None}
    assert all(row.kept == (row.log_weight is not None) for row in rows)


def test_empty_corpus(spark):
    assert (
        importance_sample(
            make_corpus(spark, []), labels(spark, []), ResamplingSettings(**SMALL)
        ).count()
        == 0
    )
