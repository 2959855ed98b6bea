"""Deduplicate exact substrings across documents, using suffix arrays built column-wise.

A suffix array of the whole corpus is too large for one task. Suffixes with a long common prefix
also share an anchor (see `fragments`), so the array is built in independent partitions, one per
bucket of anchors:

1. Shuffle all anchor fingerprints to their buckets. One that occurs only once cannot be part of a
   duplicate.
2. Shuffle the fragments around the remaining anchors to the same buckets and deduplicate them,
   keeping the smallest id. `bwt` sorts the suffixes of all entries that share an anchor. Each run
   of suffixes with a long common prefix is one duplicate string, kept in its earliest document.
3. Join the duplicate spans back to their documents and remove them.

Fingerprints are only used for partitioning; matches are decided by comparing bytes. Duplicates are
combined map-side before each shuffle. A hot anchor, one that occurs in too many distinct contexts,
is partitioned by its individual windows to avoid skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm import bwt
from wardwatch.llm.arrays import (
    Texts,
    chunk_batches,
    lists,
    mix64,
    lengths_to_offsets,
    find_run_bounds,
    to_binary_array,
)
from wardwatch.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, doc_id, row_key, text_or_empty
from wardwatch.llm.fragments import MIN_LENGTH, cut_fragments, split_into_windows
from wardwatch.llm.steps import (
    Batches,
    map_batches,
    stored,
    open_task_filesystem,
    compute_num_tasks,
)
from wardwatch.runtime import work_folder
from wardwatch.sources import files

TEXT_BYTES_PER_BUCKET = 16 * 2**20
FRAGMENTS_PER_ARRAY = 2**14
# An anchor is hot if its context count exceeds both this and a millionth of the possible maximum.
CROWDED_SURROUNDINGS = 2**16
MOST_CROWDED_ANCHORS = 2**20

_CHUNK_BYTES = 4 * 2**20
# Records are packed into one row per bucket with one binary column per field, which Spark shuffles
# far faster than one row per record.
_FIELD_TYPES = {
    **dict.fromkeys((*ROW_KEY, "crowded"), np.int64),
    **dict.fromkeys(("fingerprint", "surroundings", "start", "size"), np.int32),
    **dict.fromkeys(("repeated", "covered"), np.bool_),
    "content": np.uint8,
}
_ANCHOR_FIELDS = (*ROW_KEY, "start", "fingerprint", "surroundings", "repeated")
_MARK_FIELDS = (*ROW_KEY, "start", "crowded")
_FRAGMENT_FIELDS = (*ROW_KEY, "start", "size", "fingerprint", "covered", "content")
_SPAN_FIELDS = (*ROW_KEY, "start", "size")
_MATCH_SCHEMA = f"{ROW_KEY_SCHEMA}, found binary, crowded long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,"
    " kept_bytes binary"
)


def remove_duplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as
    byte offsets, and `kept_bytes`. A span boundary may split a multi-byte character; use
    `make_valid_utf8` to convert the bytes to text. Matches are evaluated on the original input and
    never cross document boundaries. Duplicates within a document or among rows with the same id
    are kept, as are texts shorter than `length`. Null text is treated as empty; null ids sort last.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_LENGTH} bytes long.")
    spark = docs.sparkSession
    texts_df = docs.select(
        *row_key(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    buckets = compute_num_tasks(texts_df, F.length("text"), TEXT_BYTES_PER_BUCKET)
    hot_threshold = max(
        CROWDED_SURROUNDINGS, buckets * TEXT_BYTES_PER_BUCKET // MOST_CROWDED_ANCHORS
    )

    def map_and_shuffle(
        df: DataFrame, func: Callable, fields: Sequence[str], *args
    ) -> DataFrame:
        schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])
        packed_df = map_batches(df, func, schema, buckets, *args)
        return packed_df.repartitionById(buckets, "bucket")

    # Sort so that a retried task forms the same chunks and therefore emits the same records.
    anchors_df = map_and_shuffle(
        texts_df.sortWithinPartitions(ROW_KEY), _emit_anchors, _ANCHOR_FIELDS, length
    )
    repeated_df = map_and_shuffle(
        anchors_df, _mark_repeated_anchors, _MARK_FIELDS, hot_threshold
    )
    repeated_df = stored(
        map_batches(repeated_df, _group_by_document, _MATCH_SCHEMA, ["start"]),
        "repeated-anchors",
    )
    hot_anchors = repeated_df.select("crowded").dropna().toArrow()["crowded"].to_numpy()

    fragment_args = length, spark.sparkContext.broadcast(hot_anchors)
    candidates_df = texts_df.join(repeated_df, ROW_KEY).sortWithinPartitions(ROW_KEY)
    fragments_df = map_and_shuffle(
        candidates_df, _emit_fragments, _FRAGMENT_FIELDS, *fragment_args
    )
    folder_uri = files.qualify_path(spark, work_folder(spark, "suffix-arrays"))
    spans_df = map_and_shuffle(
        fragments_df, _find_duplicate_spans, _SPAN_FIELDS, length, folder_uri
    )
    spans_df = stored(
        map_batches(spans_df, _group_by_document, _MATCH_SCHEMA, ["start", "size"]),
        "repeated-spans",
    )
    return map_batches(
        texts_df.join(spans_df, ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's bucket and a fingerprint that identifies it within that bucket."""
    return ((hashes >> 32) % buckets).astype(np.int32), hashes.astype(np.int32)


def _anchor_ids(bucket: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return (bucket.astype(np.int64) << 32) + fingerprints


def _document_hashes(ids: np.ndarray, text_hashes: np.ndarray) -> np.ndarray:
    return mix64((ids + text_hashes).view(np.uint64))


def _pack_by_bucket(
    bucket: np.ndarray, names: Sequence[str], *fields
) -> pa.RecordBatch:
    """Pack records into one row per bucket. Each field holds a number or byte string per record."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = find_run_bounds(bucket[order])

    def pack_field(field: np.ndarray | pa.Array, name: str) -> pa.BinaryArray:
        if isinstance(field, np.ndarray):
            return to_binary_array(
                field.astype(_FIELD_TYPES[name], copy=False)[order], bounds
            )
        strings = Texts(field.take(order))
        return to_binary_array(strings.data, strings.offsets[bounds])

    columns = [bucket[order[bounds[:-1]]], *map(pack_field, fields, names)]
    return pa.record_batch(columns, ["bucket", *names])


def _unpack_fields(
    packed_batches: list[pa.RecordBatch], names: Sequence[str]
) -> list[np.ndarray]:
    def unpack_field(name: str) -> np.ndarray:
        packed = pa.chunked_array(
            [batch[name] for batch in packed_batches], pa.binary()
        )
        return Texts(packed.combine_chunks()).data.view(_FIELD_TYPES[name])

    return list(map(unpack_field, names))


def _group_by_document(batches: Batches, names: Sequence[str]) -> Batches:
    """Yield one row per document, with its records packed in `found`, and one per hot anchor."""
    packed_batches = list(batches)
    ids, text_hashes, *fields = _unpack_fields(packed_batches, [*ROW_KEY, *names])
    order = np.lexsort((text_hashes, ids))
    bounds = find_run_bounds(ids[order], text_hashes[order])
    matches = to_binary_array(
        np.column_stack(fields)[order].ravel(), bounds * len(names)
    )
    keys = ids[order[bounds[:-1]]], text_hashes[order[bounds[:-1]]]
    columns = [*keys, matches, pa.nulls(len(matches), pa.int64())]
    match_batch = pa.record_batch(columns, [*ROW_KEY, "found", "crowded"])
    yield match_batch
    anchor_batches = [
        batch for batch in packed_batches if "crowded" in batch.schema.names
    ]
    (hot_anchors,) = _unpack_fields(anchor_batches, ["crowded"])
    yield pa.RecordBatch.from_pylist(
        [{"crowded": anchor} for anchor in hot_anchors], match_batch.schema
    )


def _unpack_matches(
    batch: pa.RecordBatch, texts: Texts, fields: int
) -> list[np.ndarray]:
    """Unpack `found` into one array per field, converting starts to offsets into `texts.data`."""
    packed = Texts(batch["found"].fill_null(b""))
    starts, *other_fields = packed.data.view(np.int32).reshape(-1, fields).T
    counts = np.diff(packed.offsets) // (4 * fields)
    return [starts + np.repeat(texts.offsets[:-1], counts), *other_fields]


def _deduplicate_rows(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in chunk_batches(batches, chunk_bytes):
        keys = np.column_stack([batch[name].to_numpy() for name in ROW_KEY])
        first_indices = np.unique(keys, axis=0, return_index=True)[1]
        yield batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _emit_anchors(batches: Batches, buckets: int, length: int) -> Batches:
    """Emit each distinct anchor in a chunk to its bucket.

    Further occurrences are already known to be duplicates, so they are partitioned by document.
    """
    for batch in _deduplicate_rows(batches, _CHUNK_BYTES):
        texts = Texts(batch["text"])
        fragments = cut_fragments(texts, length)
        encoded = pa.array(fragments.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        is_repeated = np.bincount(codes)[codes] > 1

        duplicates = fragments.take(~is_first)
        context_hashes = (
            mix64(duplicates.hashes + texts.octets[duplicates.starts])
            + texts.octets[duplicates.ends - 8]
        )
        variant_codes = codes[~is_first][
            np.unique(context_hashes, return_index=True)[1]
        ]
        context_counts = np.zeros(len(codes), np.int32)
        context_counts[is_first] = 1 + np.bincount(
            variant_codes, minlength=len(encoded.dictionary)
        )

        keys = [batch[name].to_numpy()[fragments.owners] for name in ROW_KEY]
        hashes = np.where(is_first, fragments.hashes, _document_hashes(*keys))
        bucket, fingerprints = _assign_buckets(hashes, buckets)
        starts = fragments.anchors - texts.offsets[fragments.owners]
        yield _pack_by_bucket(
            bucket,
            _ANCHOR_FIELDS,
            *keys,
            starts,
            fingerprints,
            context_counts,
            is_repeated,
        )


def _mark_repeated_anchors(batches: Batches, buckets: int, crowd: int) -> Batches:
    """Emit a bucket's repeated anchors by document, then its hot anchors (over `crowd` contexts)."""
    if not (packed_batches := list(batches)):
        return
    *location_fields, fingerprints, context_counts, is_repeated = _unpack_fields(
        packed_batches, _ANCHOR_FIELDS
    )
    distinct, codes, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    is_repeated = is_repeated | (counts[codes] > 1)
    *keys, starts = (field[is_repeated] for field in location_fields)
    bucket, _ = _assign_buckets(_document_hashes(*keys), buckets)
    yield _pack_by_bucket(
        bucket, _MARK_FIELDS, *keys, starts, pa.repeat(b"", len(starts))
    )

    current_bucket = packed_batches[0]["bucket"].to_numpy()[:1]
    hot_anchors = _anchor_ids(
        current_bucket, distinct[np.bincount(codes, context_counts) > crowd]
    )
    hot_anchor_columns = dict.fromkeys(_MARK_FIELDS, [b""]) | {
        "crowded": [hot_anchors.tobytes()]
    }
    yield pa.record_batch({"bucket": current_bucket, **hot_anchor_columns})


def _find_first_occurrences(
    content: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct byte strings, each row's index into them, and each one's smallest id."""
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, codes, ids)
    return encoded.dictionary, codes, first_ids


def _merged(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans of `texts.data` within each text.

    Returns the text index, start and end of each merged span.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    bounds = find_run_bounds(text_indices, np.cumsum(starts > np.roll(ends, 1)))
    return text_indices[bounds[:-1]], starts[bounds[:-1]], ends[bounds[1:] - 1]


def _emit_fragments(
    batches: Batches, buckets: int, length: int, crowded: Broadcast
) -> Batches:
    """Emit the fragments around repeated anchors to their buckets.

    Duplicates of an earlier document in the same chunk are emitted as spans without content.
    """
    for batch in _deduplicate_rows(batches, _CHUNK_BYTES // 4):
        texts = Texts(batch["text"])
        is_repeated_anchor = np.zeros(len(texts.data), bool)
        is_repeated_anchor[_unpack_matches(batch, texts, fields=1)[0]] = True
        fragments = cut_fragments(texts, length)
        fragments = fragments.take(is_repeated_anchor[fragments.anchors])
        is_hot = np.isin(
            _anchor_ids(*_assign_buckets(fragments.hashes, buckets)), crowded.value
        )
        fragments = split_into_windows(texts, fragments, is_hot, length)

        ids = batch["order_id"].to_numpy()[fragments.owners]
        distinct, codes, first_ids = _find_first_occurrences(
            texts.cut(fragments.starts, fragments.ends), ids
        )
        is_duplicate = ids > first_ids[codes]
        candidates = fragments.take(~is_duplicate)
        duplicate_spans = _merged(
            texts, fragments.starts[is_duplicate], fragments.ends[is_duplicate]
        )
        text_indices, starts, ends = map(
            np.concatenate, zip(candidates, duplicate_spans)
        )
        is_covered = np.arange(len(text_indices)) >= len(candidates.owners)
        content = pa.concat_arrays(
            [distinct.take(codes[~is_duplicate]), pa.repeat(b"", is_covered.sum())]
        )

        keys = [batch[name].to_numpy()[text_indices] for name in ROW_KEY]
        hashes = np.append(candidates.hashes, _document_hashes(*keys)[is_covered])
        bucket, fingerprints = _assign_buckets(hashes, buckets)
        spans = starts - texts.offsets[text_indices], ends - starts
        yield _pack_by_bucket(
            bucket, _FRAGMENT_FIELDS, *keys, *spans, fingerprints, is_covered, content
        )


def _find_duplicate_spans(
    batches: Batches, buckets: int, length: int, folder_uri: str
) -> Batches:
    """Emit the span to remove from each fragment in a bucket, partitioned by document."""
    records = _unpack_fields(list(batches), _FRAGMENT_FIELDS)
    ids, text_hashes, starts, sizes, fingerprints, is_covered, content = records
    candidates = np.flatnonzero(~is_covered)
    distinct, codes, first_ids = _find_first_occurrences(
        to_binary_array(content, lengths_to_offsets(sizes[candidates])), ids[candidates]
    )

    anchors = np.empty(len(distinct), np.int32)
    anchors[codes] = fingerprints[candidates]
    _, anchors, fragment_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    to_compare = np.flatnonzero(fragment_counts[anchors] > 1)
    partition_ids = anchors[to_compare] % (len(to_compare) // FRAGMENTS_PER_ARRAY + 1)
    covered_ranges = np.zeros((2, len(distinct)), np.int32)
    file_system = open_task_filesystem(folder_uri)
    for partition_id in np.unique(partition_ids):
        indices = to_compare[partition_ids == partition_id]
        fragments = Texts(distinct.take(indices))
        covered_ranges[:, indices] = _find_covered_ranges(
            fragments, first_ids[indices], length, file_system
        )

    # Later duplicates are removed in full; first occurrences use the range from the suffix array.
    begins, ends = np.zeros_like(sizes), sizes.copy()
    is_first = ids[candidates] == first_ids[codes]
    begins[candidates[is_first]], ends[candidates[is_first]] = covered_ranges[
        :, codes[is_first]
    ]
    spans = [
        field[begins < ends]
        for field in (ids, text_hashes, starts + begins, ends - begins)
    ]
    bucket, _ = _assign_buckets(_document_hashes(*spans[:2]), buckets)
    yield _pack_by_bucket(bucket, _SPAN_FIELDS, *spans)


def _find_covered_ranges(
    fragments: Texts, ids: np.ndarray, length: int, folder: fs.FileSystem
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each fragment covered by windows that also occur under a smaller id.

    All windows of a fragment overlap, so the range is contiguous. Its end is 0 if nothing matches.
    """
    suffixes, lcp = bwt.build_suffix_array(fragments, folder)
    matches_previous = lcp >= length
    in_run = matches_previous | np.roll(matches_previous, -1)
    suffixes = suffixes[in_run]
    is_run_start = ~matches_previous[in_run]
    fragment_indices = np.searchsorted(fragments.offsets, suffixes, "right") - 1
    first_ids = np.minimum.reduceat(ids[fragment_indices], np.flatnonzero(is_run_start))
    is_duplicate = ids[fragment_indices] > first_ids[np.cumsum(is_run_start) - 1]
    fragment_indices, offsets = (
        fragment_indices[is_duplicate],
        (suffixes - fragments.offsets[fragment_indices])[is_duplicate],
    )
    begins = np.diff(fragments.offsets)
    ends = np.zeros(len(fragments), np.int64)
    np.minimum.at(begins, fragment_indices, offsets)
    np.maximum.at(ends, fragment_indices, offsets + length)
    return begins, ends


def _remove_spans(batches: Batches) -> Batches:
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        texts = Texts(batch["text"])
        starts, sizes = _unpack_matches(batch, texts, fields=2)
        text_indices, starts, ends = _merged(texts, starts, starts + sizes)
        edges = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(texts.data)])
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        cumulative_removed = lengths_to_offsets(ends - starts)[bounds]
        spans = [
            starts - texts.offsets[text_indices],
            ends - texts.offsets[text_indices],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": lists(
                    bounds, pa.StructArray.from_arrays(spans, ["start", "end"])
                ),
                "kept_bytes": to_binary_array(
                    texts.data[keep_mask], texts.offsets - cumulative_removed
                ),
            }
        )
