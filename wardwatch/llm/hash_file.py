"""One partition of the text index, stored as an extendible hash table (Fagin et al., 1979).

The file is Parquet. Each bucket is a row group, and the footer holds the directory, which maps the
leading bits of a key to its bucket. Distinct texts with the same key are chained in that bucket.
"""

import json
from collections import deque
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

KEYS_PER_BUCKET = 256
# Buckets are not split beyond this many prefix bits, which bounds the size of the directory.
MAX_DEPTH = 20

_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text": pa.large_binary(),
    }
)


@dataclass
class Entry:
    """A distinct text with the maximum id and row count of its duplicate group."""

    text: bytes
    keep_id: int | None
    group_size: int


@dataclass
class _Bucket:
    prefix: int
    depth: int
    chains: dict[int, list[Entry]] = field(default_factory=dict)
    row_group: int | None = None


class HashFileWriter:
    """Builds the hash table from keys of `bits` bits.

    Keys must be inserted in ascending order so that completed buckets can be flushed from memory.
    """

    def __init__(self, sink: pa.NativeFile, bits: int, capacity: int = KEYS_PER_BUCKET):
        self._file = pq.ParquetWriter(
            sink,
            _SCHEMA,
            compression="zstd",
            use_dictionary=False,
            write_statistics=["key"],
        )
        self._bits, self._capacity = bits, capacity
        self._depth = self._row_groups = 0
        self._directory = [_Bucket(prefix=0, depth=0)]
        self._unwritten = deque(self._directory)

    def insert(self, key: int, entry: Entry) -> None:
        """Merge `entry` into the entry with identical text, or append it to the key's chain."""
        bucket = self._advance_to(key)
        while self._lacks_room(bucket, key):
            self._split(bucket)
            bucket = self._advance_to(key)
        chain = bucket.chains.setdefault(key, [])
        for existing in chain:
            if existing.text == entry.text:
                ids = {existing.keep_id, entry.keep_id} - {None}
                existing.keep_id = max(ids, default=None)
                existing.group_size += entry.group_size
                return
        chain.append(entry)

    def close(self) -> None:
        """Write the remaining buckets and the directory."""
        while self._unwritten:
            self._write(self._unwritten.popleft())
        directory = [bucket.row_group for bucket in self._directory]
        self._file.add_key_value_metadata({"directory": json.dumps(directory)})
        self._file.close()

    def _advance_to(self, key: int) -> _Bucket:
        bucket = self._directory[key >> (self._bits - self._depth)]
        while self._unwritten[0] is not bucket:
            self._write(self._unwritten.popleft())
        return bucket

    def _lacks_room(self, bucket: _Bucket, key: int) -> bool:
        would_overflow = (
            len(bucket.chains) >= self._capacity and key not in bucket.chains
        )
        return would_overflow and bucket.depth < min(self._bits, MAX_DEPTH)

    def _split(self, bucket: _Bucket) -> None:
        if bucket.depth == self._depth:
            self._directory = [slot for slot in self._directory for _ in range(2)]
            self._depth += 1
        depth = bucket.depth + 1
        children = [_Bucket(2 * bucket.prefix + bit, depth) for bit in range(2)]
        for key, chain in bucket.chains.items():
            children[(key >> (self._bits - depth)) & 1].chains[key] = chain
        slots = 1 << (self._depth - depth)
        for child in children:
            self._directory[child.prefix * slots : (child.prefix + 1) * slots] = [
                child
            ] * slots
        self._unwritten.popleft()
        self._unwritten.extendleft(reversed(children))

    def _write(self, bucket: _Bucket) -> None:
        rows = [
            {"key": key, "digest": sha256(entry.text).digest(), **vars(entry)}
            for key, chain in bucket.chains.items()
            for entry in chain
        ]
        if rows:
            self._file.write_table(
                pa.Table.from_pylist(rows, _SCHEMA), row_group_size=len(rows)
            )
            bucket.row_group, bucket.chains = self._row_groups, {}
            self._row_groups += 1


class HashFileReader:
    """Looks up texts by key and SHA-256 digest.

    Each bucket is read only once if keys are looked up in ascending order.
    """

    def __init__(self, source: pa.NativeFile, bits: int):
        self._file = pq.ParquetFile(source)
        self.directory = json.loads(self._file.metadata.metadata[b"directory"])
        self._shift = bits - (len(self.directory).bit_length() - 1)
        self._row_group, self._entries = None, {}

    def find(self, key: int, digest: bytes) -> tuple[int | None, int]:
        """Return `(keep_id, group_size)` for a text, or `(None, 0)` if it is not in the index."""
        row_group = self.directory[key >> self._shift]
        if row_group not in (None, self._row_group):
            columns = ["digest", "keep_id", "group_size"]
            bucket = self._file.read_row_group(row_group, columns, use_threads=False)
            digests, *value_columns = bucket.to_pydict().values()
            self._row_group, self._entries = row_group, dict(
                zip(digests, zip(*value_columns))
            )
        return self._entries.get(digest, (None, 0))
