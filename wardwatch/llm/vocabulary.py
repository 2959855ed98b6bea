"""Byte-level BPE vocabulary with pair merging vectorized across pre-tokenized slices."""

import base64
import heapq
import json
from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardwatch.llm.arrays import Texts, to_binary_array

TOKEN_DTYPE = np.dtype("<u4")
SLICE_CACHE_SIZE = 200_000
# Vectorized merging is quadratic in slice length, so longer slices use a heap.
MAX_TABLE_SLICE_LENGTH = 48

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens and `merges` of (left id, right id, rank, merged id); lower ranks merge first.

    With `whole_tokens`, a slice that exactly matches a token is encoded as that token, even if no
    sequence of merges produces it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Iterable[tuple[int, ...]],
        whole_tokens: bool,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        left_ids, right_ids, ranks, merged_ids = (
            np.array(list(merges), np.int32).reshape(-1, 4).T
        )
        self._pairs = pd.Index(self._pair_keys(left_ids, right_ids))
        self._pair_ranks = np.append(ranks, np.int32(_NO_MERGE))
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )
        whole_token_ids = np.array(
            list(id_to_token) if whole_tokens else [], TOKEN_DTYPE
        )
        self._cached_slices = self.tokens.take(whole_token_ids)
        self._cached_ids = to_binary_array(
            whole_token_ids, np.arange(len(whole_token_ids) + 1)
        )

    def encode(self, slices: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each slice, merging each distinct uncached slice once."""
        encoded = slices.dictionary_encode()
        codes = encoded.indices.to_numpy()
        lookup_indices = np.array(
            pc.index_in(encoded.dictionary, self._cached_slices).fill_null(-1)
        )
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(self._cached_ids) + np.arange(
            len(cache_misses)
        )
        merged_ids = self._merge(Texts(encoded.dictionary.take(cache_misses)))
        ids = pa.concat_arrays([self._cached_ids, merged_ids])

        remaining_capacity = max(SLICE_CACHE_SIZE - len(self._cached_ids), 0)
        to_cache = cache_misses[np.bincount(codes)[cache_misses] > 1][
            :remaining_capacity
        ]
        new_slices = encoded.dictionary.take(to_cache)
        self._cached_slices = pa.concat_arrays([self._cached_slices, new_slices])
        self._cached_ids = pa.concat_arrays(
            [self._cached_ids, ids.take(lookup_indices[to_cache])]
        )
        return ids.take(lookup_indices[codes])

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * len(self.tokens) + right_ids

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(self._pair_keys(left_ids, right_ids))
        ]

    def _merge(self, slices: Texts) -> pa.BinaryArray:
        """Apply BPE merges to all slices, batching those of equal length into a matrix.

        Each pass merges one pair per row, which moves the row into the next narrower matrix.
        """
        sizes = np.diff(slices.offsets)
        long_indices = np.flatnonzero(sizes > MAX_TABLE_SLICE_LENGTH)
        spans = zip(slices.offsets[long_indices], slices.offsets[long_indices + 1])
        long_ids = [self._merge_long(slices.data[start:end]) for start, end in spans]
        result_indices = [long_indices]
        results = [pa.array(long_ids, pa.binary())]

        max_width = sizes[sizes <= MAX_TABLE_SLICE_LENGTH].max(initial=0)
        active_indices = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            content = slices.data[slices.offsets[new_indices, None] + np.arange(width)]
            initial_ranks = self._byte_ranks[
                content.astype(np.intp) << 8 | np.roll(content, -1)
            ]
            initial_ranks[:, -1] = _NO_MERGE
            active_indices = np.append(active_indices, new_indices)
            ids = np.vstack((ids, self._byte_ids[content]))
            ranks = np.vstack((ranks, initial_ranks))
            columns = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), columns] == _NO_MERGE
            result_indices.append(active_indices[done])
            bounds = width * np.arange(len(result_indices[-1]) + 1)
            results.append(
                to_binary_array(ids[done].astype(TOKEN_DTYPE).ravel(), bounds)
            )
            active_indices = active_indices[~done]
            ids, ranks = self._merge_once(ids[~done], ranks[~done], columns[~done])
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given column of each row.

        `ranks` holds the merge rank of each token paired with the next one.
        """
        num_rows, width = len(ids), ids.shape[1] - 1
        rows = np.arange(num_rows)
        merged_ids = self._merged[ranks[rows, columns]]
        keep_mask = np.ones(ids.shape, bool)
        keep_mask[rows, columns] = False
        ids, ranks = ids[keep_mask], ranks[keep_mask]
        positions = rows * width + columns
        ids[positions] = merged_ids
        changed = np.append(positions[columns > 0] - 1, positions[columns < width - 1])
        ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        return ids.reshape(num_rows, width), ranks.reshape(num_rows, width)

    def _merge_long(self, content: np.ndarray) -> bytes:
        ids = self._byte_ids[content].tolist()
        end = len(content)
        ranks = self._byte_ranks[
            content[:-1].astype(np.intp) << 8 | content[1:]
        ].tolist()
        ranks.append(_NO_MERGE)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                None,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in {pos, max(prev_pos[pos], 0)}:
                right = next_pos[left]
                key = ids[left] * len(self.tokens) + ids[right] if right < end else -1
                ranks[left] = _NO_MERGE
                if key in self._pairs:
                    ranks[left] = int(self._pair_ranks[self._pairs.get_loc(key)])
                    heapq.heappush(heap, (ranks[left], left))
        return np.array(
            [token_id for token_id in ids if token_id is not None], TOKEN_DTYPE
        ).tobytes()


@lru_cache(maxsize=2)
def parse_vocabulary(content: bytes) -> Vocabulary:
    """Parse a `.tiktoken` rank file or a byte-level BPE JSON file from `tokenizers`.

    The result is cached per worker, so the vocabulary and its slice cache are reused across tasks.
    """
    return (
        _parse_json_vocabulary(content)
        if content.lstrip().startswith(b"{")
        else _parse_tiktoken_vocabulary(content)
    )


def _parse_tiktoken_vocabulary(content: bytes) -> Vocabulary:
    lines = filter(None, map(bytes.split, content.splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = (
        (ids[token[:split_pos]], ids[token[split_pos:]], rank, rank)
        for token, rank in ids.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ids and token[split_pos:] in ids
    )
    return Vocabulary(ids, merges, whole_tokens=True)


def _parse_json_vocabulary(content: bytes) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_standard_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE that leaves the text as it is."
        )
    # These files map printable Latin-1 bytes to themselves, and space and the rest to U+0100 onward.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
    vocab = model["vocab"]
    ids = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = (
        (vocab[left], vocab[right], rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    )
    return Vocabulary(ids, merges, whole_tokens=bool(model.get("ignore_merges")))
