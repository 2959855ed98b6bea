"""Exact document deduplication using an extendible hash index on shared storage.

Texts are partitioned by the leading bits of their hash. Each partition's task writes one file (see
`hash_file`) and compares texts byte for byte. Duplicates are pre-aggregated before the shuffle, and
any task can read any file afterwards, so no single task has to process a large duplicate group.
"""

import uuid
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lower,
    octet_length,
    sha2,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from wardwatch.llm.arrays import chunk_batches
from wardwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    doc_id,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from wardwatch.llm.hash_file import Entry, HashFileReader, HashFileWriter
from wardwatch.llm.steps import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    open_task_filesystem,
    compute_num_tasks,
)
from wardwatch.runtime import work_folder
from wardwatch.sources import files

BYTES_PER_PARTITION = 256 * 2**20

_ENTRY_BYTES = 64
_ENTRY_SCHEMA = "key long, text binary, keep_id long, group_size long"
_GROUP_SCHEMA = f"{ROW_KEY_SCHEMA}, doc_id long, key long, digest binary, keep_id long, group_size long"


@dataclass(frozen=True)
class TextIndex:
    """An index of a corpus's distinct texts, stored under `uri` with one file per key range."""

    uri: str
    key_bits: int
    owner_bits: int

    @classmethod
    def build(
        cls, docs: DataFrame, index_dir: str | None = None, key_bits: int = 62
    ) -> Self:
        """Index `docs` in a new directory.

        Reducing `key_bits` lengthens collision chains but does not change the results.
        """
        spark = docs.sparkSession
        index_dir = index_dir or work_folder(spark, "text-index")
        if files.exists(spark, index_dir):
            raise FileExistsError(
                f"An index needs a new folder, and {index_dir} exists."
            )
        num_partitions = compute_num_tasks(
            docs, octet_length(text_or_empty()) + _ENTRY_BYTES, BYTES_PER_PARTITION
        )
        layout = {
            "key_bits": key_bits,
            "owner_bits": min((num_partitions - 1).bit_length(), key_bits),
        }
        index = cls(files.qualify_path(spark, index_dir), **layout)

        texts = docs.select(
            index._key(), text_or_empty().cast("binary").alias("text"), doc_id()
        )
        entries = map_batches(texts, _aggregate_duplicates, _ENTRY_SCHEMA)
        partition_id = shiftright("key", index._file_bits).cast("int")
        partitioned = entries.repartitionById(
            2**index.owner_bits, partition_id
        ).sortWithinPartitions("key")
        map_batches(partitioned, index._write_files, "owner long").count()
        files.CommitLog(spark, f"{index_dir}/_layout").add(layout)
        return index

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Open an existing index."""
        layout = files.CommitLog(spark, f"{index_dir}/_layout").latest()
        if layout is None:
            raise FileNotFoundError(f"There is no finished index in {index_dir}.")
        return cls(files.qualify_path(spark, index_dir), **layout)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return `ROW_KEY` and the `find_duplicate_groups` columns for each row of `docs`.

        Texts missing from the index have a `group_size` of 0.
        """
        digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
        probes = docs.select(*row_key(), doc_id(), self._key(), digest)
        # Range partition by key and id so each task reads few files and skewed groups are split.
        num_partitions = max(get_shuffle_partitions(docs), 2**self.owner_bits // 8)
        probes = probes.repartitionByRange(
            num_partitions, "key", "order_id"
        ).sortWithinPartitions("key")
        return map_batches(probes, self._read_files, _GROUP_SCHEMA).select(
            *ROW_KEY,
            "doc_id",
            "keep_id",
            "group_size",
            expr("doc_id <=> keep_id OR group_size = 0").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    @property
    def _file_bits(self) -> int:
        return self.key_bits - self.owner_bits

    def _key(self) -> Column:
        return shiftrightunsigned(xxhash64(text_or_empty()), 64 - self.key_bits).alias(
            "key"
        )

    def _write_files(self, batches: Batches) -> Batches:
        filesystem = open_task_filesystem(self.uri)
        rows = (
            row
            for batch in chunk_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for partition_id, entries in groupby(
            rows, lambda row: row[0] >> self._file_bits
        ):
            # Task retries write the same entries, and only a complete file is renamed into place.
            temp_file = f".draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_file) as sink:
                writer = HashFileWriter(sink, self._file_bits)
                for key, *entry in entries:
                    writer.insert(key % 2**self._file_bits, Entry(*entry))
                writer.close()
            filesystem.move(temp_file, _file_name(partition_id))
            yield pa.record_batch({"owner": [partition_id]})

    def _read_files(self, batches: Batches) -> Batches:
        filesystem = open_task_filesystem(self.uri)
        file_bits = self._file_bits
        for batch in batches:
            groups = []
            rows = zip(batch["key"].to_pylist(), batch["digest"].to_pylist())
            for partition_id, probes in groupby(rows, lambda row: row[0] >> file_bits):
                if not filesystem.get_file_info(_file_name(partition_id)).is_file:
                    groups += [(None, 0) for _ in probes]
                    continue
                with filesystem.open_input_file(_file_name(partition_id)) as source:
                    reader = HashFileReader(source, file_bits)
                    groups += [
                        reader.find(key % 2**file_bits, digest)
                        for key, digest in probes
                    ]
            for name, values in zip(("keep_id", "group_size"), zip(*groups)):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared byte for byte, with null treated as empty. Each group keeps its largest id;
    a null id is kept only if the group has no other. Duplicate rows each count towards
    `group_size`, and are all marked as `kept` if their id is the group's `keep_id`.
    """
    return TextIndex.build(docs).look_up(docs).drop(*ROW_KEY)


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, as selected by `find_duplicate_groups`."""
    return filter_by_row_keys(
        docs, TextIndex.build(docs).look_up(docs).filter("kept"), once=True
    )


def _file_name(partition_id: int) -> str:
    return f"owner-{partition_id:08d}.parquet"


def _aggregate_duplicates(batches: Batches) -> Batches:
    for batch in chunk_batches(batches, 16 * 2**20):
        grouped = pa.table(batch).group_by(["key", "text"], use_threads=False)
        entries = grouped.aggregate([("doc_id", "max"), ([], "count_all")])
        entries = entries.select(["key", "text", "doc_id_max", "count_all"])
        yield from entries.rename_columns(
            ["key", "text", "keep_id", "group_size"]
        ).to_batches()
