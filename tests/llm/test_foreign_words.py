"""Tests for the foreign-word sketch. "zork" is a synthetic placeholder for a toxic word."""

import numpy as np
import pyarrow as pa

from tests.llm.samples import generate_text
from wardwatch.llm.arrays import Texts
from wardwatch.llm.foreign_words import (
    ForeignWords,
    chernoff_exponent,
    select_family_representatives,
    word_cells,
)
from wardwatch.runtime import create_literal_df

CELLS = 4096


def split_words(*texts):
    column = pa.array(texts, pa.string())
    return column, Texts(column).words()


def get_word_cells(word):
    return word_cells(*split_words(word), CELLS)[0].ravel()


def make_rejected_counts(word):
    counts = np.zeros((CELLS, 2), np.uint32)
    counts[get_word_cells(word), 0] = 40
    return counts


def test_counts_word_once_ignoring_case_and_punctuation():
    texts = split_words("a zork", "ZORK!", "zork (Zork) zork", "zorks", "", " \n")
    assert ForeignWords(make_rejected_counts("zork"), 0.75).count_in(
        *texts
    ).tolist() == [1, 1, 1, 0, 0, 0]


def test_single_cell_collision_causes_no_false_negative_or_positive():
    counts = make_rejected_counts("zork")
    counts[get_word_cells("zork")[0]] += np.uint32([3000, 9000])
    counts[get_word_cells("kind")[0], 0] = 40
    assert ForeignWords(counts, 0.75).count_in(
        *split_words("zork", "kind")
    ).tolist() == [1, 0]


def test_exact_and_near_duplicates_yield_few_representatives(spark):
    texts = [generate_text(n, 200) for n in range(20)] + [
        "",
        "",
        "two words",
        "two words",
        "two more",
    ]
    texts += [f"{texts[0]} ending{n % 100}" for n in range(300)]
    rejected_df = create_literal_df(
        spark, enumerate(texts), "order_id long, text string"
    )
    representative_ids = {
        order_id for (order_id,) in select_family_representatives(rejected_df).collect()
    }
    assert representative_ids & set(range(25)) == {*range(21), 22, 24}
    assert len(representative_ids) <= 28


def test_same_foreign_word_count_scores_higher_in_shorter_text(spark):
    rows = [(2, 50), (2, 5000), (1, 5000), (1, 50_000), (0, 50), (0, 0)]
    counts_df = create_literal_df(spark, rows, "n_foreign long, n_words long")
    short, long, single, *rest = (
        score for (score,) in counts_df.select(chernoff_exponent(1e-4)).collect()
    )
    assert short > long > single > 0 and rest == [0, 0, 0]
