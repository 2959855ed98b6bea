"""Test pre-tokenization against its reference regex and token IDs against tokenizer libraries."""

import base64
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tests.llm.samples import make_corpus, edge_case_docs, sample_docs, tally
from wardwatch.llm import bpe
from wardwatch.llm.arrays import Texts, to_binary_array
from wardwatch.llm.pretokenize import find_slice_bounds
from wardwatch.llm.queries import MULTILINGUAL_VOCABULARY, TRAINING_VOCABULARY
from wardwatch.llm.vocabulary import parse_vocabulary

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def content(name):
    return Path(bpe.tokenizer_file(name)).read_bytes()


@cache
def rank_encoding():
    lines = map(bytes.split, content(MULTILINGUAL_VOCABULARY).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def by_tiktoken(texts):
    return [rank_encoding().encode_ordinary(text) for text in texts]


def by_tokenizers(texts):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(TRAINING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def packed(numbers):
    return np.array(numbers, "<u4").tobytes()


def test_pretokenization_matches_regex_for_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel \n1!é", repeat=length)
    ]
    batch = Texts(pa.array(texts))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert to_binary_array(batch.data, find_slice_bounds(batch)).to_pylist() == expected


@pytest.mark.parametrize(
    "name, library",
    [(MULTILINGUAL_VOCABULARY, by_tiktoken), (TRAINING_VOCABULARY, by_tokenizers)],
)
def test_token_ids_match_library_with_cold_and_warm_cache(name, library):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 101)]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)}"
        for code_point in code_points
    ]
    texts += [
        "<|endoftext|>",
        " " * 500,
        "=-" * 300,
        *(text or "" for _, text in edge_case_docs()),
    ]
    expected = library(texts)
    for _ in range(2):
        ids, offsets = bpe.tokenize(pa.array(texts), parse_vocabulary(content(name)))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(content("word_bpe_49k.json"))


def test_sample_and_edge_case_documents_round_trip_with_offsets(spark, sample_dir):
    docs = sample_docs(sample_dir)
    path = bpe.tokenizer_file(MULTILINGUAL_VOCABULARY)
    encoded_df = bpe.encode(make_corpus(spark, docs), path)
    actual = tally(bpe.decode(encoded_df.withColumn("ids", encoded_df.token_ids), path))
    expected = Counter()
    for (doc_id, text), ids in zip(docs, by_tiktoken(text or "" for _, text in docs)):
        offsets = list(
            accumulate(map(len, rank_encoding().decode_tokens_bytes(ids)), initial=0)
        )
        expected[
            doc_id, len(ids), packed(offsets[:-1]), packed(ids), (text or "").encode()
        ] += 1
    assert actual == expected


def test_empty_corpus(spark):
    path = bpe.tokenizer_file(MULTILINGUAL_VOCABULARY)
    assert bpe.decode(bpe.encode(make_corpus(spark, []), path), path).count() == 0
