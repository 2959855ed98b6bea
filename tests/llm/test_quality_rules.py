"""Tests for text statistics against a pure-Python reference, and for threshold risk bounds."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.samples import make_corpus, labels, generate_text, sample_docs, tally
from wardwatch.llm.quality_rules import apply_quality_rules, clopper_pearson_upper_bound

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_reference_rules(doc_id, text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    counts = len(words), sum(map(len, words)), n_symbols, n_dup_lines, n_repeat_words
    return doc_id, *counts, failed, not failed


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 200), (40, 41)])
def test_binomial_tail_equals_alpha_at_clopper_pearson_bound(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.05)
    terms = (
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(trials)
    )
    assert sum(list(terms)[: failures + 1]) == pytest.approx(0.05)
    assert clopper_pearson_upper_bound(0, 0, 0.05) == 1


def test_only_base_rules_apply_without_usable_labels(spark, sample_dir):
    docs = sample_docs(sample_dir)
    unusable_labels_df = labels(
        spark, [(None, 1, 0), (1, None, None), (9004, 1, 0), (9004, 0, None)]
    )
    actual = tally(
        apply_quality_rules(make_corpus(spark, docs), unusable_labels_df),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert actual == Counter(apply_reference_rules(*doc) for doc in docs)


def test_each_stratum_applies_only_holdout_validated_rules(spark):
    # Odd-numbered documents are synthetic, symbol-heavy junk. In the "code" stratum,
    # a third of the good documents are also symbol-heavy.
    def make_text(n):
        has_symbols = n % 2 or (2000 <= n < 2400 and n % 3 == 0)
        return generate_text(n, 60).replace(" ", " ## " if has_symbols else " ")

    stratum = expr(
        "CASE WHEN doc_id >= 2400 THEN 'rare' WHEN doc_id >= 2000 THEN 'code' END"
    )
    docs_df = make_corpus(spark, [(n, make_text(n)) for n in range(2430)]).withColumn(
        "lang", stratum
    )
    labels_df = labels(spark, [(n, 1 - n % 2, 0) for n in range(2430) if n % 10 > 1])
    rows_by_id = {
        row.doc_id: row for row in apply_quality_rules(docs_df, labels_df).collect()
    }

    unlabelled = [rows_by_id[n] for n in range(2000) if n % 10 < 2]
    assert all(row.kept == (row.doc_id % 2 == 0) for row in unlabelled)
    assert all(row.risk_bound <= 0.05 for row in unlabelled)
    assert "symbols" in rows_by_id[1].failed_rules
    assert all(rows_by_id[n].kept for n in range(2000, 2400, 2))
    assert all(
        rows_by_id[n].kept and rows_by_id[n].risk_bound is None
        for n in range(2400, 2430)
    )


def test_empty_corpus(spark):
    assert apply_quality_rules(make_corpus(spark, []), labels(spark, [])).count() == 0
