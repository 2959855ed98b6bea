"""Word, character and repetition counts used by the text quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardwatch.llm.arrays import Texts, Words, chunk_batches, combine_hashes
from wardwatch.llm.steps import Batches, map_batches

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_DESCRIPTIONS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
    "n_stutters": "words that equal the word before",
}


def with_text_counts(df: DataFrame) -> DataFrame:
    """Replace the `text` column, which must be non-null, with the counts in `COUNT_DESCRIPTIONS`."""
    counts_ddl = ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)
    return map_batches(df, _count, f"{df.drop('text').schema.toDDL()}, {counts_ddl}")


def _count(batches: Batches) -> Batches:
    for batch in chunk_batches(batches):
        texts = Texts(batch["text"])
        data, words = texts.data, texts.words()
        word_bytes = np.bincount(words.owners, words.sizes, len(texts)).astype(np.int64)
        contents = batch["text"].cast(pa.large_binary()).to_pylist()
        lines_per_text = [
            list(filter(bytes.strip, content.split(b"\n"))) for content in contents
        ]
        repeats_previous = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
        counts = {
            "n_words": words.counts,
            "word_chars": word_bytes - texts.count((data & 0xC0) == 0x80),
            "n_symbols": texts.count(
                np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
            ),
            "n_capitals": texts.count((data >= ord("A")) & (data <= ord("Z"))),
            "n_digits": texts.count((data >= ord("0")) & (data <= ord("9"))),
            "n_lines": [len(lines) for lines in lines_per_text],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": np.bincount(
                words.owners[1:][repeats_previous], minlength=len(texts)
            ),
        }
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(passthrough_columns | counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, ngram_starts = words.grams(REPEAT_WINDOW)
    keys = combine_hashes(hashes, words.owners[ngram_starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    ngram_starts = ngram_starts[
        np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    ]
    # Count words only up to the start of the next repeated n-gram to avoid double counting.
    word_counts = np.minimum(
        np.diff(ngram_starts, append=len(words.hashes)), REPEAT_WINDOW
    )
    return np.bincount(
        words.owners[ngram_starts], word_counts, len(words.counts)
    ).astype(np.int64)
